"""Tests for overwriting, splitting, refreshing, importing and exporting document collections."""

import json

import pytest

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
from wardlake import schemas, settings
from wardlake.jobs import JOBS
from wardlake.operators.nesting import DocumentTooLarge, assemble_documents
from wardlake.plans.documents.building import load_patient_docs
from wardlake.plans.documents.exchange import (
    to_external_schema,
    import_collections,
    scan_documents,
)
from wardlake.plans.documents.migration import (
    nest_patients,
    build_room_documents,
    unwind_patient_docs,
)
from wardlake.plans.documents.upkeep import (
    merge_patient_docs,
    refresh_embedded_room_names,
)
from wardlake.sources.tables import read_table

COLLECTION_READERS = [
    "publish_reports_docs",
    "patient_history_summary_docs",
    "unwind_patient_docs",
    "scan_documents",
    "reconcile_stores",
    "merge_patient_docs",
    "sync_stores",
]


@pytest.fixture(scope="module")
def split_and_whole(spark, odd_dir, tmp_path_factory):
    """Write two clinic datasets that differ only in whether documents are split into parts."""
    tables = generate_edge_case_clinic()
    del tables[schemas.PATIENT_DOCS]
    tables[schemas.ROOMS] = [
        (room_id, "Triaje") for room_id, _ in tables[schemas.ROOMS]
    ]
    split_dir = write_tables(tmp_path_factory.mktemp("split"), tables)
    nest_patients(spark, odd_dir, split_dir, part_entries=6)
    tables[schemas.PATIENT_DOCS] = to_tuples(
        run_reference_query("nest_patients", odd_dir)
    )
    return split_dir, write_tables(tmp_path_factory.mktemp("whole"), tables)


def test_parts_have_bounded_size_unique_keys_and_separate_table(
    spark, odd_dir, split_and_whole
):
    split_dir, _ = split_and_whole
    checks_sql = """
        SELECT max(len(activities)), count(*) = count(DISTINCT (patient_id, part_no)),
               bool_and(first_entry = 6 * part_no - 5)
        FROM patient_docs_parts
    """
    assert to_tuples(query(split_dir, checks_sql)) == [(6, True, True)]
    with pytest.raises(ValueError, match="other layout"):
        nest_patients(spark, odd_dir, split_dir)


def test_refresh_and_merge_preserve_split_layout(spark, split_and_whole):
    split_dir, unsplit_dir = split_and_whole
    expected = to_tuples(
        run_reference_query("refresh_embedded_room_names", unsplit_dir)
    )
    refreshed_df = refresh_embedded_room_names(spark, split_dir)
    changes_df = refreshed_df.groupBy("patient_id").sum("changed_entries")
    docs_df = assemble_documents(refreshed_df.drop("changed_entries"), "activities")
    assert to_multiset(docs_df.join(changes_df, "patient_id")) == to_multiset(expected)
    for data_dir in split_dir, unsplit_dir:
        merged_df = assemble_documents(
            merge_patient_docs(spark, data_dir, part_entries=9), "activities"
        )
        assert to_multiset(merged_df) == to_multiset(
            run_reference_query("merge_patient_docs", unsplit_dir)
        )


def test_large_document_is_written_as_single_row_and_json_line(spark, tmp_path):
    num_entries = settings.SORTED_ENTRIES.default + 1
    tables = {
        schemas.PATIENTS: [(1, 40, "Mujer"), (2, None, None)],
        schemas.ROOMS: [],
        schemas.ACTIVITY_LOG: [
            (n, 1, None, None, str(n)) for n in reversed(range(num_entries))
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    nest_patients(spark, data_dir, data_dir)
    stored = query(data_dir, "FROM patient_docs ORDER BY patient_id").to_pydict()
    assert list(stored) == ["patient_id", "age", "gender", "activities"]
    assert stored["patient_id"] == [1, 2]
    assert [entry["activity"] for entry in stored["activities"][0]] == list(
        map(str, range(num_entries))
    )

    scan_documents(spark, data_dir, data_dir)
    files = tmp_path.glob("patient_docs.jsonl/part-*")
    exported_docs = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert sorted((doc["_id"], len(doc["actividades"])) for doc in exported_docs) == [
        (1, num_entries),
        (2, 0),
    ]
    assert {tuple(doc) for doc in exported_docs} == {
        ("_id", "edad", "genero", "actividades")
    }

    with configured(spark, {settings.DOCUMENT_BYTES: 100_000}):
        with pytest.raises(DocumentTooLarge, match="part_entries"):
            nest_patients(spark, data_dir, data_dir)


def test_load_overwrites_collection_and_quarantine(spark, odd_dir, samples, tmp_path):
    for data_dir in str(samples / "sf0.001"), odd_dir:
        load_patient_docs(spark, data_dir, str(tmp_path))
    stored = query(tmp_path, "FROM patient_docs")
    assert to_multiset(stored) == to_multiset(
        run_reference_query("load_patient_docs", odd_dir)
    )

    patient_ids = [row[1] for row in generate_edge_case_clinic()[schemas.PATIENT_SHEET]]
    parse_results = to_tuples(run_reference_query("parse_timestamps", odd_dir))
    reason_counts = query(
        tmp_path / "quarantine", "SELECT reason, count(*) FROM patient_docs GROUP BY 1"
    )
    assert dict(to_tuples(reason_counts)) == {
        "null_key": patient_ids.count(None),
        "duplicate_key": len(patient_ids) - patient_ids.count(None) - stored.num_rows,
        "bad_time": sum(
            row[0] != "status_sheet" and row[3] == "unparsed" for row in parse_results
        ),
    }


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        merged_df = merge_patient_docs(spark, odd_dir, str(tmp_path))
    assert to_multiset(merged_df) == to_multiset(
        run_reference_query("merge_patient_docs", odd_dir)
    )
    reasons = query(
        tmp_path / "quarantine", "SELECT DISTINCT reason FROM patient_docs ORDER BY 1"
    )
    assert to_tuples(reasons) == [("bad_time",), ("null_key",)]


def test_refresh_is_idempotent(spark, odd_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, {schemas.ROOMS: generate_edge_case_clinic()[schemas.ROOMS]}
    )
    first_run = to_tuples(refresh_embedded_room_names(spark, odd_dir, data_dir))
    assert any(changed for *_, changed in first_run)
    assert to_multiset(refresh_embedded_room_names(spark, data_dir)) == to_multiset(
        [(*row[:4], 0) for row in first_run]
    )


def test_unwind_writes_patients_table(spark, odd_dir, tmp_path):
    unwind_patient_docs(spark, odd_dir, str(tmp_path))
    expected = query(odd_dir, "SELECT patient_id, age, gender FROM patient_docs")
    assert to_multiset(query(tmp_path, "FROM patients")) == to_multiset(expected)


def test_export_uses_document_store_field_names(spark, tmp_path):
    document = (
        7,
        None,
        "Niña",
        [(parse_ts("2024-03-10 02:30:00.000001"), "", (1, None))],
    )
    scan_documents(
        spark, write_tables(tmp_path, {schemas.PATIENT_DOCS: [document]}), str(tmp_path)
    )
    (exported_file,) = tmp_path.glob("patient_docs.jsonl/part-*")
    activity = {
        "fechaHora": "2024-03-10T02:30:00.000001",
        "actividad": "",
        "habitacion": {"idHabitacion": 1, "nombre": None},
    }
    expected = {"_id": 7, "edad": None, "genero": "Niña", "actividades": [activity]}
    assert json.loads(exported_file.read_text(encoding="utf-8")) == expected


def test_import_parses_extended_json_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic input lines; most are intentionally malformed.
    malformed_lines = [
        '{"_id": 2, "edad": "old"}',
        '{"_id": 2, "edad": 7.5}',
        '{"_id": 2, "edad": {"$numberLong": "4000000000"}}',
        '{"_id": "2"}',
        '{"_id": 2, "genero": 5}',
        '{"_id": 3, "actividades": [{"fechaHora": "soon"}]}',
        '{"_id": 3, "actividades": [{"fechaHora": {"$date": 9000000000000000000}}]}',
        '{"_id": 4, "actividades": [{"habitacion": 5}]}',
        '{"_id": 1, "genero": "Mu',
        "null",
    ]
    timestamps = [
        '"2024-03-10T02:30:00.25"',
        '{"$date": "2024-03-10T02:30:00.250Z"}',
        '{"$date": "2024-03-10T03:30:00.250+01:00"}',
        '{"$date": {"$numberLong": "1710037800250"}}',
    ]
    entries = ", ".join(f'{{"fechaHora": {ts}, "actividad": "7"}}' for ts in timestamps)
    patient_fields = '"_id": {"$numberLong": "1"}, "edad": {"$numberInt": "7"}'
    valid_line = f'{{{patient_fields}, "actividades": [{entries}]}}'
    lines = [
        valid_line,
        "",
        valid_line,
        '{"edad": 5}',
        '{"_id": 8, "genero": null, "x": 1}',
        *malformed_lines,
    ]
    (tmp_path / "Pacientes.jsonl").write_text("\n".join(lines))
    status = (
        '{"fechaHora": {"$date": {"$numberLong": "-1"}}, "estado": "{\\"$date\\": 1}"}'
    )
    (tmp_path / "room_docs.jsonl").write_text(
        f'{{"_id": 5, "nombre": "", "estados": [{status}]}}'
    )

    output_dir = str(tmp_path / "out")
    ts = parse_ts("2024-03-10 02:30:00.25")
    pre_epoch_ts = parse_ts("1969-12-31 23:59:59.999")
    assert to_multiset(
        import_collections(spark, str(tmp_path), output_dir, patients="Pacientes")
    ) == to_multiset(
        [
            *(
                ("patient_docs", 1, n, 7, None, None, None, ts, "7")
                for n in (1, 2, 3, 4)
            ),
            ("patient_docs", 8, 0, None, None, None, None, None, None),
            ("room_docs", 5, 1, None, None, 5, "", pre_epoch_ts, '{"$date": 1}'),
        ]
    )
    quarantined = query(f"{output_dir}/quarantine", "FROM patient_docs_lines")
    id_errors = [(valid_line, "repeated_id"), ('{"edad": 5}', "missing_id")]
    assert to_multiset(quarantined) == to_multiset(
        [(line, "malformed") for line in malformed_lines] + id_errors
    )
    assert to_tuples(JOBS["busiest_day_docs"](spark, output_dir)) == [("2024-03-10", 1)]


def test_import_supports_custom_input_and_output_formats(spark, odd_dir, tmp_path):
    source_dfs = {
        schemas.PATIENT_DOCS: read_table(spark, odd_dir, schemas.PATIENT_DOCS),
        schemas.ROOM_DOCS: build_room_documents(spark, odd_dir),
    }
    for collection, docs_df in source_dfs.items():
        to_external_schema(docs_df, collection).write.parquet(
            f"{tmp_path}/{collection.name}.parquet"
        )
    output_dir = tmp_path / "out"
    write_options = {"compression": "zlib"}
    import_collections(
        spark, str(tmp_path), str(output_dir), "parquet", {}, "orc", write_options
    )
    for collection, docs_df in source_dfs.items():
        assert list(output_dir.glob(f"{collection.name}.orc/*.zlib.orc"))
        assert to_multiset(
            spark.read.orc(f"{output_dir}/{collection.name}.orc")
        ) == to_multiset(docs_df)
