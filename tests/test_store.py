"""Test exactly-once appends to the store and quarantining of rejected rows."""

import itertools
from pathlib import Path

import pytest

from tests.clinics import generate_edge_case_clinic
from tests.support import (
    parse_ts,
    to_multiset,
    run_reference_query,
    query,
    to_tuples,
    write_tables,
)
from wardlake import schemas
from wardlake.plans.documents.migration import unwind_patient_docs
from wardlake.plans.ingest.admission import DeliveryRejectedError
from wardlake.plans.ingest.appending import (
    append_delivery,
    load_activity_log,
    load_room_log,
)
from wardlake.plans.ingest.merging import merge_new_activities, upsert_patients
from wardlake.plans.quality.constraints import audit_stored_keys
from wardlake.plans.quality.strict_schema import migrate_to_strict_schema
from wardlake.plans.quality.synchronization import sync_stores
from wardlake.runtime import shared_dir
from wardlake.sources.tables import overwrite_table


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def snapshot_tables(data_dir, tables=schemas.RELATIONAL_TABLES):
    return {
        table.name: to_multiset(query(data_dir, f"FROM {table.name}"))
        for table in tables
    }


def generate_sheet_tables(seed):
    return {
        table: rows
        for table, rows in generate_edge_case_clinic(seed).items()
        if "sheet" in table.name
    }


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    return store_dir, to_tuples(append_delivery(spark, odd_dir, store_dir))


def test_append_preserves_existing_rows_and_adds_accepted_rows(loaded, odd_dir):
    store_dir, load_results = loaded
    before = snapshot_tables(odd_dir)
    after = snapshot_tables(store_dir)
    for log_table in ("activity_log", "room_log"):
        assert after[log_table] == before[log_table] + to_multiset(
            run_reference_query(f"load_{log_table}", odd_dir)
        )
    for table, sheet in ("patients", "patient_sheet"), ("rooms", "room_sheet"):
        added_ids = [row[0] for row in (after[table] - before[table]).elements()]
        assert before[table] <= after[table]
        assert sorted(added_ids) == sorted(
            r[3] for r in load_results if r[0] == sheet and r[2] == "loaded"
        )


def test_all_rejected_rows_are_quarantined(loaded):
    store_dir, load_results = loaded
    selects = (
        f"SELECT sheet, src_row, reason FROM {t.name}"
        for t in schemas.RELATIONAL_TABLES
    )
    rejected_rows = [row[:3] for row in load_results if row[2] != "loaded"]
    assert to_multiset(
        query(f"{store_dir}/quarantine", " UNION ALL ".join(selects))
    ) == to_multiset(rejected_rows)
    assert len({reason for _, _, reason in rejected_rows}) == 6


def test_deliveries_load_incrementally_and_duplicate_delivery_is_skipped(
    spark, tmp_path
):
    store_dir = str(tmp_path / "store")
    first_results = to_multiset(
        append_delivery(
            spark, write_tables(tmp_path / "first", generate_sheet_tables(1)), store_dir
        )
    )
    after_first = {
        t: to_tuples(query(store_dir, f"FROM {t.name}"))
        for t in schemas.RELATIONAL_TABLES
    }
    reference_dir = write_tables(
        tmp_path / "copy", after_first | generate_sheet_tables(2)
    )
    expected = run_reference_query("append_delivery", reference_dir)
    second_results_df = append_delivery(
        spark, write_tables(tmp_path / "second", generate_sheet_tables(2)), store_dir
    )
    assert to_multiset(second_results_df) == to_multiset(expected)
    assert {
        row.broken_rows for row in audit_stored_keys(spark, store_dir).collect()
    } == {0}

    after_second = snapshot_tables(store_dir)
    redelivered_sheets = {
        table: rows[::-1] for table, rows in generate_sheet_tables(1).items()
    }
    assert (
        to_multiset(
            append_delivery(
                spark, write_tables(tmp_path / "again", redelivered_sheets), store_dir
            )
        )
        == first_results
    )
    assert snapshot_tables(store_dir) == after_second


def write_small_delivery(data_dir, patient_ids, *activities):
    """Write sheets with room 101, the given patients, and (patient_id, room_id) activities."""
    sheets = {table: [] for table in generate_sheet_tables(1)} | {
        schemas.ROOM_SHEET: [(1, 101, "Triaje")],
        schemas.PATIENT_SHEET: [
            (n, patient_id, "30", "Mujer") for n, patient_id in enumerate(patient_ids)
        ],
        schemas.ACTIVITY_SHEET_1: [
            (n, *ids, None, "Alta") for n, ids in enumerate(activities)
        ],
    }
    return write_tables(data_dir, sheets)


def read_stored_activities(store_dir):
    return to_tuples(
        query(
            store_dir, "SELECT log_id, patient_id, room_id FROM activity_log ORDER BY 1"
        )
    )


def test_deliveries_differing_only_in_null_position_are_distinct(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    append_delivery(
        spark, write_small_delivery(tmp_path / "a", [101], (101, None)), store_dir
    )
    append_delivery(
        spark, write_small_delivery(tmp_path / "b", [101], (None, 101)), store_dir
    )
    assert read_stored_activities(store_dir) == [(1, 101, None), (2, None, 101)]


def test_identical_sheets_reload_only_with_new_delivery_id(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    sheets_dir = write_small_delivery(tmp_path / "a", [1], (1, 101))
    for delivery_id in ("monday", "tuesday", "monday"):
        load_activity_log(spark, sheets_dir, store_dir, delivery_id=delivery_id)
    assert read_stored_activities(store_dir) == [(1, 1, 101), (2, 1, 101)]


@pytest.mark.parametrize("job", [append_delivery, merge_new_activities])
def test_redelivery_with_previously_missing_patient_adds_only_their_rows(
    spark, tmp_path, job
):
    store_dir = str(tmp_path / "store")
    activities = [(2, 101), (1, 101)]
    job(spark, write_small_delivery(tmp_path / "a", [1], *activities), store_dir)
    job(spark, write_small_delivery(tmp_path / "b", [1, 2], *activities), store_dir)
    assert read_stored_activities(store_dir) == [(1, 1, 101), (2, 2, 101)]


def test_parent_tables_can_load_after_activity_log(spark, odd_dir, loaded, tmp_path):
    store_dir, load_results = loaded
    scratch_dirs_before = set(Path(shared_dir(spark)).glob("scratch-*"))
    load_activity_log(spark, odd_dir, str(tmp_path))
    assert to_multiset(append_delivery(spark, odd_dir, str(tmp_path))) == to_multiset(
        load_results
    )
    assert snapshot_tables(tmp_path) == snapshot_tables(store_dir)
    assert set(Path(shared_dir(spark)).glob("scratch-*")) == scratch_dirs_before


def test_overwrite_replaces_table_only_after_successful_write(spark, tmp_path):
    overwrite_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="stopped by the test"):
        failing_df = spark.range(2).selectExpr(
            "if(id = 0, id, raise_error('stopped by the test')) id"
        )
        overwrite_table(failing_df, str(tmp_path), "numbers")
    assert to_tuples(query(tmp_path, "FROM numbers")) == [(0,)]
    overwrite_table(spark.range(5, 6), str(tmp_path), "numbers")
    assert to_tuples(query(tmp_path, "FROM numbers")) == [(5,)]
    assert to_tuples(query(tmp_path, f"FROM '{tmp_path}/_replaced/*/*.parquet'")) == [
        (0,)
    ]


def test_all_or_nothing_fails_before_any_write(spark, odd_dir, tmp_path):
    with pytest.raises(DeliveryRejectedError, match=r"room_log: \d+ bad_time"):
        load_room_log(spark, odd_dir, str(tmp_path), all_or_nothing=True)
    assert not list(tmp_path.iterdir())


def test_plain_table_directory_is_rejected_as_store(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_clinic())
    before = snapshot_tables(data_dir)
    with pytest.raises(ValueError, match="not a table of a store"):
        load_room_log(spark, data_dir, data_dir)
    assert snapshot_tables(data_dir) == before


def test_store_tables_are_append_only(spark, odd_dir, loaded):
    store_dir, _ = loaded
    with pytest.raises(ValueError, match="only be appended to"):
        unwind_patient_docs(spark, odd_dir, store_dir)


def test_merging_overlapping_sheets_adds_no_duplicates(spark, odd_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    assert merge_new_activities(spark, odd_dir, store_dir).count() > 0
    after_merge = snapshot_tables(store_dir, [schemas.ACTIVITY_LOG])
    overlapping_tables = generate_edge_case_clinic()
    del overlapping_tables[schemas.ACTIVITY_SHEET_1][:50]
    assert merge_new_activities(
        spark, write_tables(tmp_path / "overlap", overlapping_tables), store_dir
    ).isEmpty()
    assert snapshot_tables(store_dir, [schemas.ACTIVITY_LOG]) == after_merge


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df = upsert_patients(spark, odd_dir, str(tmp_path))
    rerun_df = upsert_patients(spark, odd_dir, stored_dir=str(tmp_path))
    assert to_multiset(rerun_df) == to_multiset(
        [(*row[:3], "unchanged") for row in to_tuples(first_df)]
    )
    reasons = query(
        tmp_path / "quarantine", "SELECT DISTINCT reason FROM patients ORDER BY 1"
    )
    assert to_tuples(reasons) == [("null_key",), ("too_long",)]
    with pytest.raises(ValueError, match="must differ"):
        upsert_patients(
            spark, odd_dir, out_dir=f"file:{tmp_path}/", stored_dir=str(tmp_path)
        )


def test_strict_migration_accounts_for_all_rows_and_output_passes_revalidation(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        migrate_to_strict_schema(spark, odd_dir, str(tmp_path))
    migrated_tables = {}
    for table in schemas.RELATIONAL_TABLES:
        valid_rows = query(tmp_path, f"FROM {schemas.STRICT_SCHEMA.name(table)}")
        rejected_rows = query(
            Path(tmp_path, "quarantine"), f"SELECT * EXCLUDE reason FROM {table.name}"
        )
        assert valid_rows.column_names == list(
            schemas.STRICT_SCHEMA.columns(table).values()
        )
        assert to_multiset(valid_rows) + to_multiset(rejected_rows) == to_multiset(
            query(odd_dir, f"FROM {table.name}")
        )
        migrated_tables[table] = to_tuples(valid_rows)
    assert migrate_to_strict_schema(
        spark, write_tables(tmp_path / "again", migrated_tables)
    ).isEmpty()


def test_audit_detects_primary_and_foreign_key_violations(spark, tmp_path):
    tables = dict.fromkeys(schemas.RELATIONAL_TABLES, [])
    tables[schemas.ROOMS] = [(1, "a"), (1, "b"), (None, "c"), (2, "d")]
    tables[schemas.ROOM_LOG] = [
        (1, 1, None, None),
        (2, 3, None, None),
        (3, None, None, None),
    ]
    violations_df = audit_stored_keys(spark, write_tables(tmp_path, tables)).filter(
        "broken_rows > 0"
    )
    expected = [
        ("rooms", "room_id", None, 4, 3),
        ("room_log", "room_id", "rooms", 3, 1),
    ]
    assert to_multiset(violations_df) == to_multiset(expected)
