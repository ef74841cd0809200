"""Helpers for building and flattening the entries of nested history arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.nesting import unwind
from wardlake.schemas import UNKNOWN_ROOM


def with_room_name(log_df: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add `room_name`, using `UNKNOWN_ROOM` for unmatched rows. Matched null names stay null."""
    room_lookup = rooms.select("room_id", "room_name", F.lit(True).alias("_listed"))
    room_name = F.when(F.col("_listed"), F.col("room_name")).otherwise(UNKNOWN_ROOM)
    return (
        log_df.join(room_lookup, "room_id", "left")
        .withColumn("room_name", room_name)
        .drop("_listed")
    )


def activity_entry() -> Column:
    return F.struct(
        "event_ts", "activity", F.struct("room_id", "room_name").alias("room")
    )


def status_entry() -> Column:
    return F.struct("event_ts", "status")


def flatten_statuses(room_docs: DataFrame) -> DataFrame:
    """Return one row per nested status. A room with no statuses gets one row with `entry_no` 0."""
    entries = unwind(room_docs, "statuses", keep_empty=True)
    return entries.select("room_id", "room_name", "entry_no", "entry.*")
