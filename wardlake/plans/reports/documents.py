"""Reports computed from the patient documents alone, without joins.

On consistent data, the results match the relational reports. Rooms are derived from the activity
histories, so unused rooms never appear and entries without a room form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans.reports.catalog import TOP_SIZE, largest, largest_first, smallest
from wardlake.plans.reports.layouts import DocumentLayout


def patients_by_age_band_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per age band. A null age sorts first, so it counts as pediatric."""
    return DocumentLayout(spark, data_dir).by_age_band()


def patients_per_room_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents with an entry in each room, sorted by descending count."""
    return largest_first(DocumentLayout(spark, data_dir).by_room())


def patients_by_gender_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per gender, using exact string comparison."""
    return DocumentLayout(spark, data_dir).by_gender()


def most_common_ages_docs(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the ages with the most documents."""
    return largest(DocumentLayout(spark, data_dir).by_age(), size)


def least_common_ages_docs(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the ages with the fewest documents, among those present in the data."""
    return smallest(DocumentLayout(spark, data_dir).by_age(), size)


def most_used_rooms_docs(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the rooms that occur in the most documents."""
    return largest(DocumentLayout(spark, data_dir).by_room(), size)


def least_used_rooms_docs(
    spark: SparkSession, data_dir: str, size: int = TOP_SIZE
) -> DataFrame:
    """Return the rooms that occur in the fewest documents."""
    return smallest(DocumentLayout(spark, data_dir).by_room(), size)


def busiest_day_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day that occurs in the most documents."""
    return largest(DocumentLayout(spark, data_dir).by_day(), 1)
