"""Incrementally maintained per-patient tables. Each micro-batch rewrites only the affected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.nesting import nest_children
from wardlake.plans.documents.entries import activity_entry, with_room_name
from wardlake.plans.documents.storage import get_storage_table
from wardlake.plans.usage.visits import VISIT_GAP_HOURS, sessionize_visits
from wardlake.runtime import materialize, new_output_dir
from wardlake.schemas import (
    ACTIVITY_FIELDS,
    ACTIVITY_LOG,
    FIRST_ENTRY,
    PART_NO,
    PATIENT_DOCS,
    PATIENTS,
    ROOMS,
    Table,
)
from wardlake.sources.tables import empty_table, read_table
from wardlake.streaming.live_table import KeyedTable, LiveTable
from wardlake.streaming.micro_batches import require_unchanged, run, stream_table

# Entries retain their `log_id` so that out-of-order rows can be inserted at the correct position.
LIVE_DOCS = Table(
    PATIENT_DOCS.name,
    {
        **PATIENTS.columns,
        "activities": f"array<struct<{ACTIVITY_FIELDS}, log_id: bigint>>",
    },
)
LIVE_VISITS = KeyedTable(
    "patient_visits",
    {
        "patient_id": "bigint",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "activity_count": "bigint",
        "room_ids": "array<bigint>",
    },
    upsert_keys=("patient_id",),
)


def stream_patient_docs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Maintain one document per patient from the activity log, with entries ordered by `log_id`.

    Document reports can read `out_dir` at any time. A patient registered after the first batch
    gets a document when their first activity arrives. If `part_entries` is set, documents are split
    into parts of that many entries, and a batch rewrites only the trailing parts of a long history.
    """
    folder = out_dir or new_output_dir(spark, "stream")
    require_unchanged(spark, folder, "part_entries", part_entries or 0)
    docs_table = LiveTable(
        spark, folder, get_storage_table(LIVE_DOCS, part_entries is not None)
    )

    def build_updated_docs(
        batch_df: DataFrame, existing_df: DataFrame | None
    ) -> DataFrame:
        patients_df, rooms_df = (
            read_table(spark, data_dir, table) for table in (PATIENTS, ROOMS)
        )
        entry = activity_entry().withField("log_id", F.col("log_id"))
        enriched_df = with_room_name(
            batch_df.filter(F.col("patient_id").isNotNull()), rooms_df
        )
        new_entries_df = enriched_df.select(
            "patient_id", "log_id", entry.alias("entry")
        )
        if existing_df is None:
            return _nest_activities(patients_df, new_entries_df, part_entries)
        return _rebuild_changed_parts(
            existing_df, patients_df, new_entries_df, part_entries
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no == 0:
            docs_table.replace(build_updated_docs(batch_df, None), batch_no)
        else:
            docs_table.upsert(
                build_updated_docs(batch_df, docs_table.read(before=batch_no)), batch_no
            )

    docs_table.start_with(build_updated_docs(empty_table(spark, ACTIVITY_LOG), None))
    run(
        stream_table(spark, data_dir, ACTIVITY_LOG),
        process_batch,
        folder,
        LIVE_DOCS.name,
        every,
    )
    return LiveTable(
        spark, folder, get_storage_table(PATIENT_DOCS, part_entries is not None)
    ).read()


def _nest_activities(
    patients_df: DataFrame, entries_df: DataFrame, part_entries: int | None
) -> DataFrame:
    entry = F.col("entry")
    return nest_children(
        patients_df,
        entries_df,
        "patient_id",
        ["log_id"],
        entry,
        "activities",
        part_entries,
    )


def _rebuild_changed_parts(
    existing_df: DataFrame,
    patients_df: DataFrame,
    new_entries_df: DataFrame,
    part_entries: int | None,
) -> DataFrame:
    """Rebuild and return the documents or parts affected by `new_entries_df`.

    Full parts that end before a document's first new entry are not rewritten.
    """
    first_new_ids_df = materialize(
        new_entries_df.groupBy("patient_id").agg(F.min("log_id").alias("first_new"))
    )
    affected_df = existing_df.join(first_new_ids_df, "patient_id")

    def merge_new_entries(docs_df: DataFrame) -> DataFrame:
        exploded_df = docs_df.select(
            "patient_id", F.explode("activities").alias("entry")
        )
        entries_df = exploded_df.withColumn(
            "log_id", F.col("entry.log_id")
        ).unionByName(new_entries_df)
        affected_patients_df = patients_df.join(
            first_new_ids_df, "patient_id", "left_semi"
        )
        return _nest_activities(
            affected_patients_df, materialize(entries_df), part_entries
        )

    if part_entries is None:
        return merge_new_entries(affected_df)
    log_ids = F.col("activities.log_id")
    is_unchanged = (F.array_size(log_ids) == part_entries) & (
        F.array_max(log_ids) < F.col("first_new")
    )
    part_offsets_df = materialize(
        affected_df.filter(is_unchanged).groupBy("patient_id").count()
    )
    rebuilt_df = merge_new_entries(affected_df.filter(~is_unchanged)).join(
        part_offsets_df, "patient_id", "left"
    )
    rebuilt_df = rebuilt_df.withColumn(
        PART_NO, F.col(PART_NO) + F.coalesce("count", F.lit(0))
    ).drop("count")
    return rebuilt_df.withColumn(FIRST_ENTRY, (F.col(PART_NO) - 1) * part_entries + 1)


def stream_patient_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    gap_hours: float = VISIT_GAP_HOURS,
) -> DataFrame:
    """Incrementally sessionize patient visits. A late row can extend a visit or merge two visits.

    Each batch is merged with its patients' stored visits, so earlier activities are not reread.
    """
    visits_table = LiveTable(
        spark, out_dir or new_output_dir(spark, "stream"), LIVE_VISITS
    )
    require_unchanged(spark, visits_table.folder, "gap_hours", float(gap_hours))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        patient_ids_df = batch_df.select("patient_id").distinct()
        existing_df = visits_table.read(before=batch_no).join(
            patient_ids_df, "patient_id", "left_semi"
        )
        room_ids = F.collect_set("room_id").alias("room_ids")
        merged_df = sessionize_visits(
            batch_df, gap_hours, room_ids, materialize(_visits_to_spans(existing_df))
        )
        visits_table.upsert(merged_df.drop("visit_no"), batch_no)

    run(
        stream_table(spark, data_dir, ACTIVITY_LOG),
        process_batch,
        visits_table.folder,
        LIVE_VISITS.name,
        every,
    )
    room_count = F.array_size("room_ids").cast("bigint")
    return visits_table.read().withColumn("room_count", room_count).drop("room_ids")


def _visits_to_spans(visits_df: DataFrame) -> DataFrame:
    """Explode each visit into one span per room. Only the first span holds the activity count."""
    span_activity_count = F.when(F.col("place") > 0, 0).otherwise(
        F.col("activity_count")
    )
    return (
        visits_df.select("*", F.posexplode_outer("room_ids").alias("place", "room_id"))
        .withColumn("activity_count", span_activity_count)
        .drop("room_ids", "place")
    )
