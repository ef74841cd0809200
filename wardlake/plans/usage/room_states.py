"""Room status over time. When statuses share a timestamp, the highest `log_id` takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import to_calendar_date, seconds_between
from wardlake.operators.ordered import Timelines
from wardlake.operators.relational import union_by_name
from wardlake.schemas import ACTIVITY_LOG, ROOM_LOG
from wardlake.sources.tables import read_table

_HAS_ROOM_AND_TIMESTAMP = "room_id IS NOT NULL AND event_ts IS NOT NULL"


def room_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of seconds each room spent in each status per day."""
    changes_df = read_table(spark, data_dir, ROOM_LOG).filter(_HAS_ROOM_AND_TIMESTAMP)
    intervals_df = (
        Timelines(
            changes_df,
            ["room_id"],
            to_calendar_date("event_ts"),
            ["event_ts", "log_id"],
        )
        .with_previous("before", "event_ts", "status")
        .selectExpr(
            "room_id", "before.status", "before.event_ts AS since", "event_ts AS until"
        )
        .filter(F.col("since") < F.col("until"))
    )
    max_day_offset = F.datediff(to_calendar_date("until"), to_calendar_date("since"))
    start_ts = F.greatest("since", F.col("status_date").cast("timestamp_ntz"))
    end_ts = F.least("until", F.date_add("status_date", 1).cast("timestamp_ntz"))
    return (
        intervals_df.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), max_day_offset))
        )
        .withColumn("status_date", F.date_add(to_calendar_date("since"), "day_no"))
        .groupBy("room_id", "status_date", "status")
        .agg(F.sum(seconds_between(start_ts, end_ts)).cast("double").alias("seconds"))
        .filter(F.col("seconds") > 0)
    )


def activity_room_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every activity with its room's status at the time of the activity, if any.

    This is an as-of join. Both logs are unioned into one timeline per room and the latest status is
    forward-filled, so each activity matches at most one status.
    """
    activities_df = read_table(spark, data_dir, ACTIVITY_LOG).select(
        "log_id", "room_id", "event_ts", F.lit(True).alias("is_activity")
    )
    statuses_df = read_table(spark, data_dir, ROOM_LOG).withColumn(
        "is_activity", F.lit(False)
    )
    timeline_df = union_by_name([activities_df, statuses_df]).filter(
        _HAS_ROOM_AND_TIMESTAMP
    )
    status = F.struct(
        F.col("log_id").alias("status_log_id"),
        F.col("event_ts").alias("status_ts"),
        "status",
    )
    matched_df = (
        Timelines(
            timeline_df,
            ["room_id"],
            to_calendar_date("event_ts"),
            ["event_ts", "is_activity", "log_id"],
        )
        .with_latest("current", F.when(~F.col("is_activity"), status))
        .filter("is_activity")
    )
    null_key_df = activities_df.filter(f"NOT ({_HAS_ROOM_AND_TIMESTAMP})")
    return union_by_name([matched_df, null_key_df]).select(
        "log_id", "room_id", "event_ts", "current.*"
    )
