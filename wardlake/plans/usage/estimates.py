"""Approximate distinct patient counts using HyperLogLog sketches to bound shuffle size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.plans.usage.attendance import with_visit_date
from wardlake.schemas import ACTIVITY_LOG, ROOMS
from wardlake.sources.tables import read_table

# 2^13 registers: at most 8 KB per sketch, and a standard error of 1.2%.
SKETCH_BITS = 13


def approx_patients_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact activity count and estimated distinct patient count per visited room."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", SKETCH_BITS))
    counts_df = (
        read_table(spark, data_dir, ACTIVITY_LOG)
        .groupBy("room_id")
        .agg(F.count("*").alias("activity_count"), estimate.alias("patient_estimate"))
    )
    return read_table(spark, data_dir, ROOMS).join(counts_df, "room_id")


def approx_rolling_patients(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct patients over the trailing `days` days for each room and active date.

    The log is scanned once to build a sketch per room and day, then sketches are merged per window.
    """
    room_window = Window.partitionBy("room_id").orderBy(F.unix_date("visit_date"))
    rolling_window = room_window.rangeBetween(1 - days, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window))
    return (
        with_visit_date(read_table(spark, data_dir, ACTIVITY_LOG))
        .filter("patient_id IS NOT NULL AND room_id IS NOT NULL")
        .groupBy("room_id", "visit_date")
        .agg(F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("sketch"))
        .select("room_id", "visit_date", estimate.alias("patient_estimate"))
    )
