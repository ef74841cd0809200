"""Test matching activity log rows to patient document entries."""

from tests.support import parse_ts, to_multiset, configured, get_final_plan
from wardlake import schemas, settings
from wardlake.plans.quality.synchronization import _match_log_to_entries

NOON = parse_ts("2024-03-01 12:00:00")
LATE = parse_ts("2024-03-01 12:00:00.5")


def history(spark):
    rows = [(log_id, 1, 7, NOON, "a", "Triaje") for log_id in range(10, 40)]
    log_df = spark.createDataFrame(
        rows, f"{schemas.ACTIVITY_LOG.ddl}, room_name string"
    )
    entries = [
        None,
        (LATE, "a", (7, None)),
        (NOON, "b", None),
        (NOON, "a", (7, "Vieja")),
    ]
    documents_df = spark.createDataFrame(
        [(1, 40, "Mujer", entries)], schemas.PATIENT_DOCS.ddl
    )
    expected = [
        (1, log_id, n + 1, entries[n]) for n, log_id in enumerate([None, 10, None, 11])
    ]
    expected += [
        (1, log_id, None, (NOON, "a", (7, "Triaje"))) for log_id in range(12, 40)
    ]
    return log_df, documents_df, to_multiset(expected)


def test_matching_uses_single_shuffle(spark):
    log_df, documents_df, expected = history(spark)
    matched_df = _match_log_to_entries(log_df, documents_df)
    assert to_multiset(matched_df) == expected
    assert get_final_plan(matched_df).count("Exchange") == 1


def test_matching_is_unchanged_when_hot_key_is_split_across_tasks(spark):
    log_df, documents_df, expected = history(spark)
    with configured(spark, {settings.HOT_GROUP_ROWS: 2}):
        assert to_multiset(_match_log_to_entries(log_df, documents_df)) == expected
