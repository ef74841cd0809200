"""Sessionization of patient activities into visits, split on inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import SECONDS_PER_HOUR, epoch_seconds, seconds_between
from wardlake.operators.ordered import OrderedGroups
from wardlake.operators.relational import union_by_name
from wardlake.schemas import ACTIVITY_LOG
from wardlake.sources.tables import read_table

# Maximum inactivity gap within a visit.
VISIT_GAP_HOURS = 4.0


def patient_visits(
    spark: SparkSession, data_dir: str, gap_hours: float = VISIT_GAP_HOURS
) -> DataFrame:
    """Return numbered visits per patient with start, end, activity count and distinct room count."""
    log_df = read_table(spark, data_dir, ACTIVITY_LOG)
    return sessionize_visits(
        log_df, gap_hours, F.count_distinct("room_id").alias("room_count")
    )


def sessionize_visits(
    log_df: DataFrame,
    gap_hours: float,
    room_agg: Column,
    prior_spans_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per visit, aggregating its `room_id` values with `room_agg`.

    `prior_spans_df` has the output schema of `_aggregate_spans` and summarizes activities that are
    no longer available. Its spans merge with those of `log_df` when they overlap or are at most
    `gap_hours` apart.
    """
    valid_df = log_df.filter("patient_id IS NOT NULL AND event_ts IS NOT NULL")
    spans_df = _aggregate_spans(valid_df, gap_hours).withColumn("is_new", F.lit(True))
    sizing_df = valid_df
    if prior_spans_df is not None:
        spans_df = union_by_name([spans_df, prior_spans_df])
        sizing_df = union_by_name([valid_df, prior_spans_df])

    gap_seconds = seconds_between(F.col("ended"), F.col("start_ts"))
    new_visit_flag = F.when(gap_seconds <= gap_hours * SECONDS_PER_HOUR, 0).otherwise(1)
    return (
        OrderedGroups.of(
            spans_df, ["patient_id"], ["start_ts", "room_id", "is_new"], sizing_df
        )
        .with_earlier_max("ended", F.col("end_ts"))
        .with_running_sum("visit_no", new_visit_flag)
        .aggregate(
            ["visit_no"],
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("activity_count").alias("activity_count"),
            room_agg,
        )
        .withColumn("visit_no", F.col("visit_no").cast("int"))
    )


def _aggregate_spans(log_df: DataFrame, gap_hours: float) -> DataFrame:
    """Pre-aggregate the log into spans per patient and room that never cross a visit boundary.

    Time buckets are no wider than the gap, so a patient's rows in one bucket always share a visit.
    They can therefore be aggregated before the shuffle, and only the spans need sorting.
    """
    bucket_seconds = int(gap_hours * SECONDS_PER_HOUR)
    event_ts = F.col("event_ts")
    bucket = (
        F.floor(epoch_seconds(event_ts) / bucket_seconds)
        if bucket_seconds
        else event_ts
    )
    return (
        log_df.groupBy("patient_id", "room_id", bucket.alias("slot"))
        .agg(
            F.min(event_ts).alias("start_ts"),
            F.max(event_ts).alias("end_ts"),
            F.count("*").alias("activity_count"),
        )
        .drop("slot")
    )
