"""Reports computed from the relational tables.

Demographic reports count every registered patient, including those with no visits. Room and daily
usage are distinct patient counts. Rankings break ties by ascending age, room id or date.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans.reports.catalog import TOP_SIZE, largest, smallest
from wardlake.plans.reports.layouts import COUNT_COLUMN, RelationalLayout


def patients_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered patients per age band. A null age counts as geriatric."""
    return RelationalLayout(spark, data_dir).by_age_band()


def patients_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients in each room that has any activity."""
    return RelationalLayout(spark, data_dir).by_room()


def patients_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered patients per gender, using exact string comparison."""
    return RelationalLayout(spark, data_dir).by_gender()


def patients_by_gender_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered patients per gender, ignoring case and accents like many SQL databases.

    Each group is labelled with its minimum original value. Spark's collations would also merge
    whitespace variants and other similar characters, so values are normalised in a Python UDF
    instead. It runs after aggregation, once per distinct value.
    """

    @F.arrow_udf("string")
    def normalise_batch(values: pa.Array) -> pa.Array:
        def fold_case_and_accents(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text.upper().casefold())
            return "".join(
                char for char in decomposed if not unicodedata.combining(char)
            )

        return pa.array(
            [text and fold_case_and_accents(text) for text in values.to_pylist()],
            pa.string(),
        )

    return (
        patients_by_gender(spark, data_dir)
        .withColumn("folded", normalise_batch("gender"))
        .groupBy("folded")
        .agg(F.min("gender").alias("gender"), F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
        .drop("folded")
    )


def most_common_ages(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the ages with the most registered patients."""
    return largest(RelationalLayout(spark, data_dir).by_age(), size)


def least_common_ages(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the ages with the fewest registered patients, among those present in the data."""
    return smallest(RelationalLayout(spark, data_dir).by_age(), size)


def most_used_rooms(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the visited rooms with the most distinct patients."""
    return largest(patients_per_room(spark, data_dir), size)


def most_used_rooms_all(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the rooms with the most distinct patients, counting unused rooms as zero."""
    return largest(RelationalLayout(spark, data_dir).by_room(include_unused=True), size)


def least_used_rooms(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the visited rooms with the fewest distinct patients."""
    return smallest(patients_per_room(spark, data_dir), size)


def least_used_rooms_all(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the rooms with the fewest distinct patients, counting unused rooms as zero."""
    return smallest(
        RelationalLayout(spark, data_dir).by_room(include_unused=True), size
    )


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the most distinct patients."""
    return largest(RelationalLayout(spark, data_dir).by_day(), 1)
