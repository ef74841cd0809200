"""Look up and summarize patient activity histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.nesting import is_chunked
from wardlake.operators.relational import prepare_skew_join_lookup
from wardlake.plans.documents.entries import with_room_name
from wardlake.plans.documents.storage import read_collection
from wardlake.plans.ingest.admission import distinct_ids
from wardlake.plans.ingest.sheets import stage_sheets
from wardlake.schemas import ACTIVITY_LOG, PATIENT_DOCS, PATIENTS, ROOMS
from wardlake.sources.tables import read_table


def lookup_patient_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored activities, with room names, for the patients in the patient sheet."""
    patient_ids = prepare_skew_join_lookup(
        distinct_ids(PATIENTS, stage_sheets(spark, data_dir, PATIENTS))
    )
    log_df = read_table(spark, data_dir, ACTIVITY_LOG).join(
        patient_ids, "patient_id", "left_semi"
    )
    return with_room_name(log_df, read_table(spark, data_dir, ROOMS)).select(
        "log_id", "patient_id", "room_id", "room_name", "event_ts", "activity"
    )


def patient_history_summary_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's activity count, visited rooms, and earliest and latest timestamps.

    Summaries are computed within each stored row, so unchunked documents need no shuffle.
    """
    documents = read_collection(spark, data_dir, PATIENT_DOCS)
    timestamps = F.col("activities.event_ts")
    visited_room_ids = F.array_compact(F.array_distinct("activities.room.room_id"))
    summaries = documents.select(
        "patient_id",
        F.coalesce(F.array_size(timestamps), F.lit(0))
        .cast("bigint")
        .alias("activity_count"),
        F.coalesce(visited_room_ids, F.array()).alias("room_ids"),
        F.array_min(timestamps).alias("first_ts"),
        F.array_max(timestamps).alias("last_ts"),
    )
    return (
        _merge_partial_summaries(summaries) if is_chunked(documents) else summaries
    ).select(
        "patient_id",
        "activity_count",
        F.sort_array("room_ids").alias("room_ids"),
        F.array_size("room_ids").cast("bigint").alias("room_count"),
        "first_ts",
        "last_ts",
    )


def _merge_partial_summaries(summaries: DataFrame) -> DataFrame:
    count_on_first_row = F.when(F.col("place") > 0, 0).otherwise(
        F.col("activity_count")
    )
    return (
        summaries.select("*", F.posexplode_outer("room_ids").alias("place", "room_id"))
        .groupBy("patient_id")
        .agg(
            F.sum(count_on_first_row).alias("activity_count"),
            F.collect_set("room_id").alias("room_ids"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
