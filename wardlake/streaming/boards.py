"""Live dashboard tables with one row per room or day, overwritten after every micro-batch.

A stream commits its state while the micro-batch is being read. Each batch is therefore materialized
before any join, which could otherwise read it twice, or skip it if the other side is empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.relational import union_by_name
from wardlake.plans.reports.catalog import largest
from wardlake.plans.usage.attendance import with_visit_date
from wardlake.runtime import materialize, new_output_dir
from wardlake.schemas import ACTIVITY_LOG, ROOM_LOG, ROOMS, Table
from wardlake.sources.tables import read_table
from wardlake.streaming.live_table import LiveTable
from wardlake.streaming.micro_batches import run, stream_table

_COUNT_COLUMNS = {"patient_count": "bigint", "activity_count": "bigint"}
_ROOM_TOTALS = Table("room_totals", {"room_id": "bigint", **_COUNT_COLUMNS})
_DAY_TOTALS = Table("day_totals", {"visit_date": "date", **_COUNT_COLUMNS})

ROOM_PATIENTS = Table("patients_per_room", {**ROOMS.columns, "patient_count": "bigint"})
DAILY_PATIENTS = Table(
    "daily_patients", {**_DAY_TOTALS.columns, "is_busiest": "boolean"}
)
ROOM_STATUS = Table(
    "room_status",
    {
        **ROOMS.columns,
        "status": "string",
        "status_ts": "timestamp_ntz",
        "update_count": "bigint",
    },
)


def stream_patients_per_room(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an exact distinct patient count for each visited room."""

    def with_room_names(counts_df: DataFrame) -> DataFrame:
        return counts_df.join(read_table(spark, data_dir, ROOMS), "room_id")

    activities_df = stream_table(spark, data_dir, ACTIVITY_LOG).filter(
        F.col("room_id").isNotNull()
    )
    output_table = LiveTable(
        spark, out_dir or new_output_dir(spark, "stream"), ROOM_PATIENTS
    )
    return _maintain_running_totals(
        activities_df, _ROOM_TOTALS, output_table, with_room_names, every
    )


def stream_daily_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of activities and distinct patients, and flag the busiest day."""

    def with_busiest_flag(daily_df: DataFrame) -> DataFrame:
        busiest_df = largest(daily_df, 1).select(
            "visit_date", F.lit(True).alias("is_busiest")
        )
        return daily_df.join(busiest_df, "visit_date", "left").fillna(False)

    activities_df = with_visit_date(stream_table(spark, data_dir, ACTIVITY_LOG))
    output_table = LiveTable(
        spark, out_dir or new_output_dir(spark, "stream"), DAILY_PATIENTS
    )
    return _maintain_running_totals(
        activities_df, _DAY_TOTALS, output_table, with_busiest_flag, every
    )


def _maintain_running_totals(
    activities_df: DataFrame,
    totals_table: Table,
    output_table: LiveTable,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> DataFrame:
    """Maintain totals by `totals_table.key`, apply `transform` and write to `output_table`."""
    live_totals = replace(output_table, table=totals_table)
    group_key = totals_table.key

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        is_new_patient = F.col("is_new") & F.col("patient_id").isNotNull()
        updates_df = batch_df.withColumn("patient_count", is_new_patient.cast("bigint"))
        totals_df = (
            union_by_name([live_totals.read(before=batch_no), updates_df])
            .groupBy(group_key)
            .agg(
                F.sum("patient_count").alias("patient_count"),
                # The group-level running count is the maximum across the group's rows.
                F.max("activity_count").alias("activity_count"),
            )
        )
        live_totals.replace(totals_df, batch_no)
        output_table.replace(transform(live_totals.read()), batch_no)

    run(
        _aggregate_patient_state(activities_df, group_key),
        process_batch,
        output_table.folder,
        output_table.table.name,
        every,
        "update",
    )
    return output_table.read()


def _aggregate_patient_state(activities_df: DataFrame, group_key: str) -> DataFrame:
    """Aggregate state per (group, patient), plus a subtotal per group with a null patient.

    `is_new` flags pairs first seen in this batch, and the subtotal counts all rows in the group.
    Unlike `dropDuplicates`, an aggregate combines rows before the shuffle, so a heavily skewed
    (group, patient) key does not send all of its rows to one task.
    """
    patient_id = F.col("patient_id")
    patient_keys = F.when(patient_id.isNull(), F.array(patient_id)).otherwise(
        F.array(patient_id, F.lit(None))
    )
    return (
        # In a stream this is the micro-batch timestamp, which stays the same on replay.
        activities_df.withColumn("batch_ts", F.current_timestamp())
        .withColumn("patient_id", F.explode(patient_keys))
        .groupBy(group_key, "patient_id")
        .agg(
            F.count("*").alias("activity_count"),
            (F.min("batch_ts") == F.max("batch_ts")).alias("is_new"),
        )
    )


def stream_room_current_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each room's latest status. Late rows are counted but never overwrite newer ones."""
    output_table = LiveTable(
        spark, out_dir or new_output_dir(spark, "stream"), ROOM_STATUS
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        rooms_df = read_table(spark, data_dir, ROOMS).join(
            materialize(batch_df), "room_id", "left"
        )
        output_table.replace(rooms_df.fillna(0, "update_count"), batch_no)

    latest_event = F.max(F.struct("event_ts", "log_id", "status"))
    statuses_df = (
        stream_table(spark, data_dir, ROOM_LOG)
        .filter("room_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy("room_id")
        .agg(
            latest_event["status"].alias("status"),
            latest_event["event_ts"].alias("status_ts"),
            F.count("*").alias("update_count"),
        )
    )
    defaults = {
        "status": F.lit(None),
        "status_ts": F.lit(None),
        "update_count": F.lit(0),
    }
    output_table.start_with(read_table(spark, data_dir, ROOMS).withColumns(defaults))
    run(
        statuses_df,
        process_batch,
        output_table.folder,
        output_table.table.name,
        every,
        "complete",
    )
    return output_table.read()
