"""Publish the reports as JSON, one directory per report."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.relational import union_by_name
from wardlake.plans.reports.catalog import REPORTS
from wardlake.plans.reports.layouts import (
    COUNT_COLUMN,
    DocumentLayout,
    Layout,
    RelationalLayout,
)
from wardlake.runtime import map_concurrently, materialize, new_output_dir
from wardlake.sources.json_lines import overwrite_json


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Publish one named report, or all eight, from the relational tables.

    The names are age_bands, rooms, genders, top_ages, bottom_ages, top_rooms, bottom_rooms and
    busiest_day. Each overwrites the JSON Lines files in `<out_dir>/relational/<name>`.
    """
    return publish(
        RelationalLayout(spark, data_dir),
        out_dir or new_output_dir(spark, "reports"),
        report,
    )


def publish_reports_docs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Publish one named report, or all eight, from the patient documents.

    Accepts the same report names as `publish_reports` and writes to `<out_dir>/document/<name>`.
    """
    return publish(
        DocumentLayout(spark, data_dir),
        out_dir or new_output_dir(spark, "reports"),
        report,
    )


def publish(layout: Layout, out_dir: str, report: str | None = None) -> DataFrame:
    """Overwrite `<out_dir>/<layout>/<report>` for each report and return the published rows."""
    if report is not None and report not in REPORTS:
        raise ValueError(f"Unknown report {report!r}; choose from {', '.join(REPORTS)}")
    spark = layout.spark
    results = compute_reports(layout, [report] if report else list(REPORTS))

    def write_report(name: str) -> DataFrame:
        report_dir = f"{out_dir}/{layout.name}/{name}"
        overwrite_json(results[name], report_dir)
        return to_report_lines(
            name, spark.read.schema(results[name].schema).json(report_dir)
        )

    return union_by_name(map_concurrently(spark, results, write_report).values())


def compute_reports(layout: Layout, names: list[str]) -> dict[str, DataFrame]:
    """Compute the named reports, materializing shared aggregations so that each runs only once."""
    usage_counts = Counter(REPORTS[name].count for name in names)
    counts = map_concurrently(
        layout.spark,
        usage_counts,
        lambda count_fn: (
            materialize(count_fn(layout))
            if usage_counts[count_fn] > 1
            else count_fn(layout)
        ),
    )
    return {name: REPORTS[name].pick(counts[REPORTS[name].count]) for name in names}


def to_report_lines(name: str, report_df: DataFrame) -> DataFrame:
    """Convert a report to the common schema: `report`, `item`, `room_name` and `patient_count`."""
    room_name = F.col("room_name") if "room_name" in report_df.columns else F.lit(None)
    return report_df.select(
        F.lit(name).alias("report"),
        F.col(report_df.columns[0]).cast("string").alias("item"),
        room_name.cast("string").alias("room_name"),
        COUNT_COLUMN,
    )
