"""Patient flow between rooms.

A patient's route consists of their activities with a non-null room and timestamp, ordered by
`event_ts` and `log_id`. Consecutive activities are linked if they are at most `gap_hours` apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.times import SECONDS_PER_HOUR, to_calendar_date, seconds_between
from wardlake.operators.components import connected_components
from wardlake.operators.ordered import OrderedGroups, Timelines
from wardlake.operators.page_rank import page_rank
from wardlake.operators.quantiles import describe
from wardlake.operators.relational import prepare_skew_join_lookup
from wardlake.plans.usage.visits import VISIT_GAP_HOURS
from wardlake.runtime import materialize_and_clean_up, materialize
from wardlake.schemas import ACTIVITY_LOG
from wardlake.sources.tables import read_table


def room_transitions(
    spark: SparkSession, data_dir: str, gap_hours: float = VISIT_GAP_HOURS
) -> DataFrame:
    """Return the transition count, distinct patient count and mean gap per ordered room pair."""
    return (
        get_room_transitions(read_table(spark, data_dir, ACTIVITY_LOG), gap_hours)
        .groupBy("from_room_id", "to_room_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            F.avg("gap_seconds").alias("avg_gap_seconds"),
        )
    )


def room_stay_times(
    spark: SparkSession, data_dir: str, gap_hours: float = VISIT_GAP_HOURS
) -> DataFrame:
    """Return the mean, median and p90 duration of continuous stays per room, in seconds."""

    def merge_adjacent_spans(
        spans_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("event_ts", "log_id")
        previous_room = F.lag("room_id").over(window)
        next_room = F.lead("room_id").over(window)
        gap_seconds = seconds_between(F.lag("end_ts").over(window), F.col("event_ts"))
        is_same_stay = (previous_room == F.col("room_id")) & (
            gap_seconds <= gap_hours * SECONDS_PER_HOUR
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            spans_df.select(
                "*",
                F.when(is_same_stay & F.col("adjoins"), None)
                .otherwise(F.col("log_id"))
                .alias("opens"),
                previous_room.isNull().alias("is_first"),
                next_room.isNull().alias("is_last"),
            )
            .withColumn(
                "log_id", F.last("opens", ignorenulls=True).over(running_window)
            )
            .groupBy(*partition_cols, "room_id", "log_id")
            .agg(
                F.min("event_ts").alias("event_ts"),
                F.max("end_ts").alias("end_ts"),
                F.bool_or("is_first").alias("is_first"),
                F.bool_or("is_last").alias("is_last"),
            )
        )

    log_df = _filter_complete_events(read_table(spark, data_dir, ACTIVITY_LOG))
    stays_df = _group_events_by_patient(
        log_df.withColumn("end_ts", F.col("event_ts"))
    ).condense(merge_adjacent_spans)
    duration = seconds_between(F.col("event_ts"), F.col("end_ts")).alias("seconds")
    duration_counts_df = materialize(stays_df.groupBy("room_id", duration).count())
    quantiles = {"med_seconds": 0.5, "p90_seconds": 0.9}
    return describe(
        duration_counts_df, ["room_id"], F.col("seconds"), quantiles, F.col("count")
    ).select(
        "room_id",
        F.col("value_count").alias("stay_count"),
        F.col("mean").alias("avg_seconds"),
        *quantiles,
    )


def room_flow_rank(
    spark: SparkSession,
    data_dir: str,
    gap_hours: float = VISIT_GAP_HOURS,
    damping: float = 0.85,
) -> DataFrame:
    """Return each room's PageRank in the transition graph and its incoming transition count."""
    edges_df = (
        get_room_transitions(read_table(spark, data_dir, ACTIVITY_LOG), gap_hours)
        .groupBy(
            F.col("from_room_id").alias("source"), F.col("to_room_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges_df, damping).toDF("room_id", "move_count", "score")


def patient_contact_groups(
    spark: SparkSession, data_dir: str, within_seconds: float = 300.0
) -> DataFrame:
    """Find connected components of patients seen in the same room at most `within_seconds` apart.

    Linking each row only to the previous row in its room gives the same components as linking all
    close pairs, with at most one edge per row. A group's ID is its lowest patient ID.
    """
    is_contact = (
        seconds_between(F.col("before.event_ts"), F.col("event_ts")) <= within_seconds
    )
    contact_id = F.when(is_contact, F.col("before.patient_id")).otherwise(
        F.col("patient_id")
    )
    log_df = _filter_complete_events(read_table(spark, data_dir, ACTIVITY_LOG))
    edges_df = (
        Timelines(
            log_df, ["room_id"], to_calendar_date("event_ts"), ["event_ts", "log_id"]
        )
        .with_previous("before", "patient_id", "event_ts")
        .select(F.col("patient_id").alias("a"), contact_id.alias("b"))
    )
    members_df = materialize_and_clean_up(
        spark, lambda: connected_components(edges_df).toDF("patient_id", "group_id")
    )
    sizes_df = members_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members_df.join(prepare_skew_join_lookup(sizes_df), "group_id").select(
        "patient_id", "group_id", "group_size"
    )


def get_room_transitions(
    log_df: DataFrame, gap_hours: float = VISIT_GAP_HOURS
) -> DataFrame:
    """Return one row per room-to-room transition; `log_id` identifies the earlier event."""
    return (
        _group_events_by_patient(_filter_complete_events(log_df))
        .with_previous("before", "log_id", "room_id", "event_ts")
        .rows()
        .filter(
            (F.col("before.room_id") != F.col("room_id")) & _is_within_gap(gap_hours)
        )
        .select(
            "patient_id",
            "before.log_id",
            F.col("before.room_id").alias("from_room_id"),
            F.col("room_id").alias("to_room_id"),
            F.col("before.event_ts").alias("from_ts"),
            F.col("event_ts").alias("to_ts"),
            _seconds_since_previous().cast("double").alias("gap_seconds"),
        )
    )


def _filter_complete_events(log_df: DataFrame) -> DataFrame:
    is_complete = (
        "patient_id IS NOT NULL AND room_id IS NOT NULL AND event_ts IS NOT NULL"
    )
    return log_df.filter(is_complete).select(
        "log_id", "patient_id", "room_id", "event_ts"
    )


def _group_events_by_patient(events_df: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(events_df, ["patient_id"], ["event_ts", "log_id"])


def _seconds_since_previous() -> Column:
    return seconds_between(F.col("before.event_ts"), F.col("event_ts"))


def _is_within_gap(gap_hours: float) -> Column:
    return _seconds_since_previous() <= gap_hours * SECONDS_PER_HOUR
