"""Predict each patient's probability of a return visit."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.ages import MIDDLE_AGE_FROM, MIDDLE_AGE_TO
from wardlake.plans.models import CUTOFF_DATE
from wardlake.plans.usage.attendance import with_visit_date
from wardlake.runtime import drop_scratch_table, materialize
from wardlake.schemas import ACTIVITY_LOG, PATIENTS
from wardlake.sources.tables import read_table


def predict_patient_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF_DATE,
    horizon_days: int = 90,
    training_periods: int = 3,
) -> DataFrame:
    """Predict whether each patient seen before `cutoff` returns within the horizon.

    The result includes both the predicted probability and the observed outcome.

    A logistic regression is trained on snapshots of all patients at `training_periods` earlier
    dates, whose labels were known by the cutoff. The features are visit frequency, tenure, recency
    and age. If the log spans less than two horizons, the model is trained on a horizon of half the
    log and extrapolated. With less than a third of a horizon, calibration is unreliable.
    """
    day_no = F.datediff("visit_date", F.lit(date.fromisoformat(cutoff))).alias("day_no")
    visit_days = (
        with_visit_date(read_table(spark, data_dir, ACTIVITY_LOG))
        .select("patient_id", day_no)
        .distinct()
    )
    visit_days = materialize(visit_days)
    # Use a low percentile so that a few misdated rows do not inflate the history length.
    (log_start,) = (
        visit_days.filter("day_no < 0")
        .agg(F.floor(F.percentile("day_no", 0.001)))
        .first()
    )
    history_days = -(log_start or -1)
    training_horizon = min(horizon_days, max(1, history_days // 2))
    step_days = min(
        horizon_days,
        max(1, (history_days - training_horizon) // (training_periods + 1)),
    )
    snapshot_days = range(-training_horizon, -history_days, -step_days)[
        :training_periods
    ]

    patients = read_table(spark, data_dir, PATIENTS).select("patient_id", "age")
    snapshots = _build_snapshots(
        visit_days, {0: horizon_days} | dict.fromkeys(snapshot_days, training_horizon)
    )
    snapshots = materialize(snapshots.join(patients, "patient_id"))
    drop_scratch_table(visit_days)
    examples = snapshots.filter(F.col("as_of") < 0)
    no_return_probability = F.pow(
        1 - _fit_return_probability(examples, -history_days),
        _estimate_hazard_multiplier(examples, training_horizon, horizon_days),
    )
    return snapshots.filter(F.col("as_of") == 0).select(
        "patient_id",
        "prior_days",
        "returned",
        (1 - no_return_probability).alias("return_probability"),
    )


def _build_snapshots(visit_days: DataFrame, horizons: dict[int, int]) -> DataFrame:
    """Aggregate each patient's prior visits per as-of day, with the outcome in its horizon."""
    day_no, as_of = F.col("day_no"), F.col("as_of")
    prior_day = F.when(day_no < as_of, day_no)
    horizon_map = F.map_from_arrays(
        F.lit(list(horizons)), F.lit(list(horizons.values()))
    )
    return (
        visit_days.select("*", F.explode(horizon_map).alias("as_of", "horizon"))
        .filter(day_no < as_of + F.col("horizon"))
        .groupBy("patient_id", "as_of")
        .agg(
            F.count(prior_day).alias("prior_days"),
            F.min(prior_day).alias("first_day"),
            F.max(prior_day).alias("last_day"),
            F.min(F.when(day_no >= as_of, day_no - as_of)).alias("days_waited"),
        )
        .withColumn("returned", F.col("days_waited").isNotNull())
        .filter(F.col("prior_days") > 0)
    )


def _estimate_hazard_multiplier(
    examples: DataFrame, training_horizon: int, target_horizon: int
) -> float:
    """Estimate the cumulative hazard ratio of `target_horizon` to `training_horizon`.

    The return rate declines over time, so the cumulative hazard is modelled as a power of elapsed
    days, as in a Weibull distribution. The shape parameter is estimated by comparing the first
    third of the training horizon with the whole.
    """
    early_horizon = math.ceil(training_horizon / 3)
    total_count, early_count, return_count = examples.agg(
        F.count("*"),
        F.count_if(F.col("days_waited") < early_horizon),
        F.count("days_waited"),
    ).first()
    if return_count in (0, total_count):
        return 1.0
    shape = 1.0
    if 0 < early_count < return_count:
        hazard_ratio = math.log(1 - return_count / total_count) / math.log(
            1 - early_count / total_count
        )
        shape = min(shape, math.log(hazard_ratio, training_horizon / early_horizon))
    return (target_horizon / training_horizon) ** shape


def _build_features(log_start: int) -> list[Column]:
    as_of, age = F.col("as_of"), F.col("age")
    return [
        F.log1p("prior_days"),
        # Control for the observation window: the same visit count over a longer log is a lower rate.
        F.log(as_of - log_start),
        F.log(as_of - F.col("first_day")),
        F.log(as_of - F.col("last_day")),
        F.when(age < MIDDLE_AGE_FROM, 1.0).otherwise(0.0),
        F.when(age > MIDDLE_AGE_TO, 1.0).otherwise(0.0),
    ]


def _fit_return_probability(examples: DataFrame, log_start: int) -> Column:
    """Fit the return probability as a column expression, so scoring needs no model object."""
    total_count, return_count = examples.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if return_count in (0, total_count):
        # With a single class or no examples, fall back to Laplace-smoothed odds per visit day.
        odds = F.col("prior_days") * (
            (return_count + 1) / (total_count - return_count + 1)
        )
        return odds / (1 + odds)

    features = _build_features(log_start)
    training_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("returned").cast("double").alias("label"),
    )
    # Regularisation scales inversely with sample size, so it only matters for small training sets.
    model = LogisticRegression(regParam=10 / total_count, tol=1e-4).fit(training_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
