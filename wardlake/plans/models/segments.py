"""Segment patients by age and clinic usage, as an alternative to fixed age bands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import to_calendar_date
from wardlake.runtime import map_concurrently, materialize
from wardlake.schemas import ACTIVITY_LOG, PATIENTS
from wardlake.sources.tables import read_table

_VALID_AGE_RANGE = (0, 120)
_PROFILE_COLUMNS = ["age", "active_days", "room_count"]
_STARTS, _MAX_STARTS = 3, 21


def patient_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each patient with a valid age a k-means `segment`, numbered by ascending mean age.

    The features are age and the log-transformed counts of active days and rooms, each standardised
    to unit variance. Training runs on distinct profiles weighted by patient count, which gives the
    same optimum from far fewer points.
    """
    usage = (
        read_table(spark, data_dir, ACTIVITY_LOG)
        .groupBy("patient_id")
        .agg(
            F.count_distinct(to_calendar_date("event_ts")).alias("active_days"),
            F.count_distinct("room_id").alias("room_count"),
        )
    )
    patients = materialize(
        read_table(spark, data_dir, PATIENTS)
        .filter(F.col("age").between(*_VALID_AGE_RANGE))
        .join(usage, "patient_id", "left")
        .select("patient_id", *_PROFILE_COLUMNS)
        .fillna(0)
    )
    features = _standardise_features(
        patients, [F.col("age"), F.log1p("active_days"), F.log1p("room_count")]
    )
    profiles = materialize(patients.groupBy(*_PROFILE_COLUMNS).count())
    centroids = _fit_centroids(profiles, features, segments, seed)
    return patients.withColumn("segment", _nearest_centroid(features, centroids))


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    profiles: DataFrame, features: list[Column], segments: int, seed: int
) -> list[list[float]]:
    """Return at most `segments` centroids, with no empty clusters."""
    profile_count, mean_count = profiles.agg(F.count("*"), F.avg("count")).first()
    if profile_count <= segments:
        return sorted(map(list, profiles.select(*features).take(segments)))
    if segments == 1:
        return [[0.0] * len(features)]

    # MLlib ignores weights when initialising centroids, so frequent profiles are split into
    # copies of roughly average weight. This at most doubles the row count.
    num_copies = F.ceil(F.col("count") / mean_count).cast("int")
    training_df = profiles.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.explode(F.array_repeat(F.col("count") / num_copies, num_copies)).alias(
            "weight"
        ),
    )

    def fit_kmeans(run_seed: int) -> KMeansModel:
        k_means = KMeans(
            k=segments, weightCol="weight", maxIter=100, tol=1e-3, seed=run_seed
        )
        return k_means.fit(training_df)

    # A single initialisation can converge to a poor local optimum or, rarely, an empty cluster.
    for batch_seed in range(seed, seed + _MAX_STARTS, _STARTS):
        models = map_concurrently(
            profiles.sparkSession, range(batch_seed, batch_seed + _STARTS), fit_kmeans
        ).values()
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"Found no {segments} non-empty segments in {_MAX_STARTS} starts."
    )


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
