"""Forecast daily patient counts as a per-room level times the clinic-wide weekly seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.times import timestamp_literal
from wardlake.plans.models import CUTOFF_DATE
from wardlake.plans.usage.attendance import with_visit_date
from wardlake.runtime import materialize
from wardlake.schemas import ACTIVITY_LOG, ROOMS
from wardlake.sources.tables import read_table

# A day is an outlier if its total exceeds this multiple of the upper quartile for its weekday.
_SPIKE_FACTOR, _BUSY_QUANTILE = 2.0, 0.75


def forecast_room_patients(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF_DATE,
    days: int = 28,
    half_life_days: float = 180.0,
) -> DataFrame:
    """Return forecast and actual daily patient counts per room for `days` days from `cutoff`.

    Weekday factors are pooled across rooms because per-room estimates are too noisy. A room's
    level is an exponentially weighted average of its history with a half-life of `half_life_days`.
    """
    cutoff_date = F.lit(date.fromisoformat(cutoff))
    rooms = read_table(spark, data_dir, ROOMS).select("room_id")
    daily_counts = materialize(
        with_visit_date(read_table(spark, data_dir, ACTIVITY_LOG))
        .filter(
            F.col("event_ts")
            < timestamp_literal(cutoff) + F.make_dt_interval(F.lit(days))
        )
        .groupBy("room_id", F.datediff("visit_date", cutoff_date).alias("day_no"))
        .agg(F.count_distinct("patient_id").alias("actual_count"))
        .join(rooms, "room_id")
    )
    history = _cap_outliers(daily_counts.filter(F.col("day_no") < 0))
    factors, exposure = _fit_weekly_seasonality(history, half_life_days)
    weight = F.pow(2.0, F.col("day_no") / half_life_days)
    levels = history.groupBy("room_id").agg(
        (F.sum(weight * F.col("count")) / exposure).alias("level")
    )
    return (
        rooms.join(levels, "room_id", "left")
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .join(daily_counts.filter(F.col("day_no") >= 0), ["room_id", "day_no"], "left")
        .fillna(0, ["level", "actual_count"])
        .select(
            "room_id",
            F.date_add(cutoff_date, "day_no").alias("visit_date"),
            "actual_count",
            (F.col("level") * F.get(F.lit(factors), F.pmod("day_no", 7))).alias(
                "forecast"
            ),
        )
    )


def _cap_outliers(history: DataFrame) -> DataFrame:
    """Scale down counts on outlier days, such as campaigns, to the cap for that weekday."""
    upper_quartile = F.percentile("total", _BUSY_QUANTILE).over(
        Window.partitionBy(F.pmod("day_no", 7))
    )
    daily_scales = (
        history.groupBy("day_no")
        .agg(F.sum("actual_count").alias("total"))
        .withColumn(
            "scale",
            F.least(F.lit(1.0), F.try_divide(_SPIKE_FACTOR * upper_quartile, "total")),
        )
    )
    return history.join(daily_scales, "day_no").withColumn(
        "count", F.col("actual_count") * F.col("scale")
    )


def _fit_weekly_seasonality(
    history: DataFrame, half_life_days: float
) -> tuple[list[float], float]:
    """Return seven weekday factors (cutoff weekday first) and the history's weighted day count."""
    weekday_stats = (
        history.groupBy(F.pmod("day_no", 7))
        .agg(F.sum("count"), F.min("day_no"))
        .collect()
    )
    observed = np.zeros(7)
    for weekday, count, _ in weekday_stats:
        observed[weekday] = count
    if not observed.any():
        return [1.0] * 7, 1.0

    day_offsets = np.arange(min(first_day for _, _, first_day in weekday_stats), 0)
    expected = (
        np.bincount(day_offsets % 7, minlength=7) * observed.sum() / len(day_offsets)
    )
    # Add-one smoothing keeps the factor of a rarely observed weekday close to the average.
    factors = (observed + 1) / (expected + 1)
    return factors.tolist(), float(
        np.sum(2 ** (day_offsets / half_life_days) * factors[day_offsets % 7])
    )
