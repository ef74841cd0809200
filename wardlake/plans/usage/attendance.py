"""Attendance time series and breakdowns used by the standard reports.

Each job first aggregates the log to one row per patient and day, room or month. This limits skew:
no patient has more rows than there are days or rooms, regardless of their share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.ages import age_band
from wardlake.functions.times import to_calendar_date, truncate_to_month
from wardlake.operators.ordered import OrderedGroups
from wardlake.plans.reports.catalog import TOP_SIZE
from wardlake.schemas import ACTIVITY_LOG, PATIENTS, ROOMS
from wardlake.sources.tables import read_table


def with_visit_date(log_df: DataFrame) -> DataFrame:
    """Drop rows with a null `event_ts` and add its calendar date as `visit_date`."""
    return log_df.filter(F.col("event_ts").isNotNull()).withColumn(
        "visit_date", to_calendar_date("event_ts")
    )


def read_patients_with_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PATIENTS).withColumn(
        "age_band", age_band(F.col("age"))
    )


def daily_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities, distinct patients and first-time patients per day."""
    first_visit_date = F.min("visit_date").over(Window.partitionBy("patient_id"))
    return (
        with_visit_date(read_table(spark, data_dir, ACTIVITY_LOG))
        .groupBy("visit_date", "patient_id")
        .count()
        .withColumn(
            "is_new",
            F.col("patient_id").isNotNull() & (F.col("visit_date") == first_visit_date),
        )
        .groupBy("visit_date")
        .agg(
            F.sum("count").alias("activity_count"),
            F.count("patient_id").alias("patient_count"),
            F.count_if("is_new").alias("new_patient_count"),
        )
    )


def attended_vs_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered patients and those with any activity, per age band and gender."""
    activity_counts_df = (
        read_table(spark, data_dir, ACTIVITY_LOG).groupBy("patient_id").count()
    )
    return (
        read_patients_with_age_band(spark, data_dir)
        .join(activity_counts_df, "patient_id", "left")
        .groupBy("age_band", "gender")
        .agg(
            F.count("*").alias("registered_count"),
            F.count("count").alias("attended_count"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("activity_count"),
        )
        .withColumn(
            "attended_share", F.col("attended_count") / F.col("registered_count")
        )
    )


def room_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients per room, age band and gender, with subtotals and a grand total.

    A patient has one age band and gender, so counts are additive within a room. The grand total
    counts each patient only under their lowest room ID, avoiding a distinct count at every level.
    """
    min_room_id = F.min("room_id").over(Window.partitionBy("patient_id"))
    grain = (
        F.when(F.grouping("room_id") == 1, "all")
        .when(F.grouping("age_band") == 1, "room")
        .when(F.grouping("gender") == 1, "band")
        .otherwise("gender")
    )
    patient_count = F.when(
        F.grouping("room_id") == 1, F.count_if("is_first")
    ).otherwise(F.count("*"))
    return (
        read_table(spark, data_dir, ACTIVITY_LOG)
        .groupBy("room_id", "patient_id")
        .count()
        .join(read_table(spark, data_dir, ROOMS), "room_id")
        .join(read_patients_with_age_band(spark, data_dir), "patient_id")
        .withColumn("is_first", F.col("room_id") == min_room_id)
        .rollup("room_id", "age_band", "gender")
        .agg(
            grain.alias("grain"),
            patient_count.alias("patient_count"),
            F.sum("count").alias("activity_count"),
        )
        .select(
            "grain", "room_id", "age_band", "gender", "patient_count", "activity_count"
        )
    )


def monthly_top_rooms(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return each month's top `size` rooms by distinct patients. Ties go to the lower room ID."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("patient_count"), "room_id"
    )
    return (
        read_table(spark, data_dir, ACTIVITY_LOG)
        .filter("patient_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy(truncate_to_month("event_ts").alias("month_start"), "room_id")
        .agg(F.count_distinct("patient_id").alias("patient_count"))
        .join(read_table(spark, data_dir, ROOMS), "room_id")
        .withColumn("room_rank", F.row_number().over(rank_window))
        .filter(F.col("room_rank") <= size)
        .select("month_start", "room_rank", "room_id", "room_name", "patient_count")
    )


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent patients and the time it was first reached.

    A patient is present from their first to their last activity of the day, inclusive. Occupancy
    is a running sum over arrival and departure timestamps.
    """
    log_df = with_visit_date(read_table(spark, data_dir, ACTIVITY_LOG)).filter(
        F.col("patient_id").isNotNull()
    )
    presence_df = log_df.groupBy("visit_date", "patient_id").agg(
        F.array(F.min("event_ts"), F.max("event_ts")).alias("ends")
    )
    changes_df = (
        presence_df.select(
            "visit_date", F.posexplode("ends").alias("leaves", "instant")
        )
        .groupBy("visit_date", "instant")
        .agg(F.sum(1 - F.col("leaves")).alias("came"), F.sum("leaves").alias("went"))
    )
    occupancy = F.col("remaining") + F.col("went")
    first_peak_ts = F.min_by("instant", F.struct(-occupancy, "instant"))
    return (
        OrderedGroups.of(changes_df, ["visit_date"], ["instant"], sized_by=log_df)
        .with_running_sum("remaining", F.col("came") - F.col("went"))
        .aggregate(
            [], F.max(occupancy).alias("peak_patients"), first_peak_ts.alias("peak_ts")
        )
    )
