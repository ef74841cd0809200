"""Tests for JDBC transfers against an embedded Derby database in the test JVM."""

import uuid
from contextlib import closing
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from tests.clinics import generate_edge_case_clinic
from tests.support import (
    parse_ts,
    to_multiset,
    configured,
    run_reference_query,
    query,
    to_tuples,
    write_tables,
)
from wardlake import schemas
from wardlake.plans.database.transfer import (
    JDBC_CONF_PREFIX,
    database_round_trip,
    extract_database,
    load_strict_database,
)

# Timestamps in the test time zone's DST gap or overlap, either as written or after conversion.
DST_EDGE_TIMESTAMPS = [
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "2024-11-03 05:30",
    "2024-11-03 06:30",
]


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="module")
def valid_dir(tmp_path_factory):
    """Write the edge-case clinic dataset, excluding log rows that violate a foreign key."""
    tables = {
        table: generate_edge_case_clinic()[table] for table in schemas.RELATIONAL_TABLES
    }
    for log_table in schemas.LOG_TABLES:
        for parent in log_table.parents:
            valid_keys, fk_index = {None, *(r[0] for r in tables[parent])}, [
                *log_table.columns
            ].index(parent.key)
            tables[log_table] = [
                row for row in tables[log_table] if row[fk_index] in valid_keys
            ]
    tables[schemas.ACTIVITY_LOG] += [
        (2**62 + n, None, None, parse_ts(ts), "🙂 " * 20_000)
        for n, ts in enumerate(DST_EDGE_TIMESTAMPS)
    ]
    return write_tables(tmp_path_factory.mktemp("valid"), tables)


def test_round_trip_is_lossless_and_idempotent(spark, valid_dir, url, tmp_path):
    # Dummy credentials for this test.
    jdbc_options = {"url": url, "user": "clinic", "password": "not-a-secret"}
    with configured(
        spark, {JDBC_CONF_PREFIX + name: value for name, value in jdbc_options.items()}
    ):
        for _ in range(2):
            log_df = database_round_trip(spark, valid_dir, connections=2)
            assert to_multiset(log_df) == to_multiset(
                run_reference_query("database_round_trip", valid_dir)
            )
        row_counts = dict(
            to_tuples(
                extract_database(spark, str(tmp_path)).groupBy("table_name").count()
            )
        )
    for table in schemas.RELATIONAL_TABLES:
        original = query(valid_dir, f"FROM {table.name}")
        assert to_multiset(query(tmp_path, f"FROM {table.name}")) == to_multiset(
            original
        )
        assert row_counts[table.name] == original.num_rows


def test_foreign_key_violation_raises(spark, odd_dir, url):
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database_round_trip(spark, odd_dir, url, connections=1)


def test_missing_jdbc_url_raises(spark, valid_dir):
    with pytest.raises(ValueError, match="Name the database"):
        database_round_trip(spark, valid_dir)


def execute(spark, url, *statements):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def test_extracts_externally_created_database(spark, url, tmp_path):
    execute(
        spark,
        url,
        "CREATE TABLE Pacientes (genero VARCHAR(20), edad INT, idPaciente INT)",
        'CREATE TABLE "Habitaciones" ("idHabitacion" INT, "nombre" VARCHAR(100))',
        "CREATE TABLE LogActividades (idLogActividad INT, idPaciente INT, idHabitacion INT,"
        " fechaHora TIMESTAMP, actividad VARCHAR(255))",
        "INSERT INTO Pacientes VALUES ('', NULL, 1)",
        """INSERT INTO "Habitaciones" VALUES (7, 'Triaje ')""",
        # Avoid a timestamp literal, which Derby would shift out of the DST gap before storing.
        "INSERT INTO LogActividades (idLogActividad, idPaciente, idHabitacion, fechaHora)"
        " SELECT 3, 99, 7, TIMESTAMP('2024-03-10 02:30:05.000007' || genero) FROM Pacientes",
    )
    with pytest.raises(Py4JJavaError, match="LOGHABITACIONES"):
        extract_database(spark, str(tmp_path), url)
    assert not list(tmp_path.iterdir())

    columns_ddl = "idLogHabitacion INT, idHabitacion INT, fechaHora TIMESTAMP, estado VARCHAR(100)"
    execute(spark, url, f"CREATE TABLE LogHabitaciones ({columns_ddl})")
    expected = [
        ("patients", 1, 1, None, None, None, ""),
        ("rooms", 7, None, 7, None, None, "Triaje "),
        ("activity_log", 3, 99, 7, None, parse_ts("2024-03-10 02:30:05.000007"), None),
    ]
    for _ in range(2):
        assert to_multiset(extract_database(spark, str(tmp_path), url)) == to_multiset(
            expected
        )


def test_strict_load_is_idempotent_and_enforces_constraints(
    spark, odd_dir, url, tmp_path
):
    expected = to_tuples(run_reference_query("load_strict_database", odd_dir))
    for _ in range(2):
        assert to_multiset(
            load_strict_database(spark, odd_dir, url, str(tmp_path))
        ) == to_multiset(expected)
    queries = (
        f"SELECT sheet, src_row, reason FROM {t.name}"
        for t in schemas.RELATIONAL_TABLES
    )
    rejected_rows = [row[:3] for row in expected if row[2] != "loaded"]
    assert to_multiset(
        query(tmp_path / "quarantine", " UNION ALL ".join(queries))
    ) == to_multiset(rejected_rows)

    status_target = (
        "LogHabitaciones (idLogHabitacion, idHabitacion, event_text, estado)"
    )
    for insert_clause, expected_error in [
        ("Pacientes VALUES (-5, 1, 'a'), (-5, 1, 'a')", "duplicate key"),
        ("Pacientes VALUES (-5, NULL, 'a')", "NULL value"),
        (f"Pacientes VALUES (-5, 1, '{'a' * 41}')", "truncation"),
        (f"{status_target} VALUES (-5, -5, '2024-01-01 00:00:00', 'a')", "foreign key"),
    ]:
        with pytest.raises(Py4JJavaError, match=expected_error):
            execute(spark, url, f"INSERT INTO {insert_clause}")


def test_lenient_load_matches_append_delivery(spark, url, tmp_path):
    data_dir = write_tables(
        tmp_path,
        generate_edge_case_clinic() | dict.fromkeys(schemas.RELATIONAL_TABLES, []),
    )
    outcomes_df = load_strict_database(spark, data_dir, url, lenient=True).selectExpr(
        "sheet", "src_row", "outcome", "coalesce(log_id, patient_id, room_id)"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        run_reference_query("append_delivery", data_dir)
    )
