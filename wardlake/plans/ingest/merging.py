"""Upsert and deduplication jobs for deliveries that overlap with existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.numbering import number_rows
from wardlake.operators.relational import prepare_skew_join_lookup, union_by_name
from wardlake.plans.ingest.admission import (
    filter_accepted,
    validate_log_rows,
    row_rejection_reason,
    filter_rejected,
)
from wardlake.plans.ingest.appending import get_known_parent_ids, next_log_id
from wardlake.plans.ingest.sheets import sheet_fingerprints, stage_sheets
from wardlake.plans.ingest.staging import last_per_key
from wardlake.runtime import (
    materialize,
    new_output_dir,
    scratch_scope,
    run_concurrently,
)
from wardlake.schemas import ACTIVITY_LOG, PATIENTS, ROOMS, Table
from wardlake.sources.store import StoreAppend, name_for
from wardlake.sources.tables import (
    quarantine_dir,
    read_table,
    overwrite_table,
    require_distinct_dirs,
)

_CONTENT_COLUMNS = ["patient_id", "room_id", "event_ts", "activity"]

# Occurrence counts for merged activities that had duplicates in the delivery.
ACTIVITY_COPIES = Table("activity_copies", {"log_id": "bigint", "copies": "bigint"})


def upsert_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Upsert the patient sheet into the existing patients, using the last valid row per id.

    Existing patients are read from `stored_dir`, which defaults to `data_dir`. The merged table is
    written to `out_dir` and the input is left unchanged, so restarts are idempotent. `action`
    indicates whether each patient was inserted, updated or unchanged.
    """
    stored_dir = stored_dir or data_dir
    out_dir = out_dir or new_output_dir(spark, "patients")
    require_distinct_dirs(spark, stored_dir, out_dir)
    validated = stage_sheets(spark, data_dir, PATIENTS).withColumn(
        "reason", row_rejection_reason(PATIENTS)
    )
    overwrite_table(filter_rejected(validated), quarantine_dir(out_dir), PATIENTS.name)

    attributes = F.struct("age", "gender")
    existing = read_table(spark, stored_dir, PATIENTS).select(
        "patient_id", attributes.alias("old")
    )
    incoming = last_per_key(filter_accepted(validated), PATIENTS).select(
        "patient_id", attributes.alias("new")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("merged").eqNullSafe(F.col("old")), "unchanged")
        .otherwise("updated")
    )
    merged = (
        existing.join(incoming, "patient_id", "full")
        .withColumn("merged", F.coalesce("new", "old"))
        .select("patient_id", "merged.*", action.alias("action"))
    )
    return overwrite_table(merged, out_dir, PATIENTS.name)


def merge_new_activities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming activities and append those not already in the log.

    The deduplication key is patient, room, parsed timestamp and activity text. Returns the
    appended rows with their occurrence count in `copies`. The store is managed as in `appending`,
    but every run revalidates the sheets, so it picks up rows whose patient or room arrived late.
    """
    tables = (PATIENTS, ROOMS, ACTIVITY_LOG)
    delivery_name = name_for(
        "new_activities", *sheet_fingerprints(spark, data_dir, tables).values()
    )
    base_store = StoreAppend(
        spark,
        store_dir or new_output_dir(spark, "store"),
        delivery_name,
        seed_dir=data_dir,
    )
    store = base_store.anew()
    with scratch_scope(spark):
        delivery = {table: stage_sheets(spark, data_dir, table) for table in tables}
        known_ids = get_known_parent_ids(store, delivery, ACTIVITY_LOG)
        validated = materialize(validate_log_rows(delivery[ACTIVITY_LOG], known_ids))
        new_activities = _find_new_activities(
            filter_accepted(validated), store.earlier_rows(ACTIVITY_LOG)
        )
        numbered = number_rows(
            new_activities, ["first_copy"], "log_id", next_log_id(store, ACTIVITY_LOG)
        )

        store.begin()
        store.create_if_absent(ACTIVITY_LOG)
        run_concurrently(
            spark,
            lambda: base_store.quarantine(
                ACTIVITY_LOG.name, filter_rejected(validated)
            ),
            lambda: store.append(ACTIVITY_LOG, numbered),
            lambda: store.append(ACTIVITY_COPIES, numbered.filter(F.col("copies") > 1)),
        )
        store.finish()
    occurrence_counts = store.appended(ACTIVITY_COPIES)
    return (
        store.appended(ACTIVITY_LOG)
        .join(occurrence_counts, "log_id", "left")
        .fillna(1, "copies")
    )


def _find_new_activities(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct activities in `incoming` that are not in `existing`.

    Uses a union and group-by so that partial aggregation collapses duplicates before the shuffle.
    Existing rows are prefiltered by content hash. The hashes of a typical delivery are small
    enough for Spark to broadcast, in which case the existing log is only scanned, not shuffled.
    """
    content_hash = F.xxhash64(*_CONTENT_COLUMNS).alias("digest")
    candidate_matches = existing.select(*_CONTENT_COLUMNS, content_hash).join(
        prepare_skew_join_lookup(incoming.select(content_hash).distinct()),
        "digest",
        "left_semi",
    )
    return (
        union_by_name([incoming, candidate_matches])
        .groupBy(*_CONTENT_COLUMNS)
        .agg(
            F.min(F.struct("src_idx", "src_row")).alias("first_copy"),
            F.count("*").alias("copies"),
            F.count("digest").alias("stored_copies"),
        )
        .filter(F.col("stored_copies") == 0)
    )
