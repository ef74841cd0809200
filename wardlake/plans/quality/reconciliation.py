"""Reconcile the relational store with the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import epoch_seconds
from wardlake.operators.nesting import select_parent_rows
from wardlake.operators.relational import union_by_name
from wardlake.plans.documents.storage import read_collection
from wardlake.plans.reports.catalog import REPORTS
from wardlake.plans.reports.layouts import (
    COUNT_COLUMN,
    DocumentLayout,
    RelationalLayout,
)
from wardlake.plans.reports.publishing import compute_reports, to_report_lines
from wardlake.schemas import ACTIVITY_LOG, PATIENT_DOCS, PATIENTS
from wardlake.sources.tables import read_table


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stores contain each patient and how well their attributes and histories match.

    Histories are compared as multisets of room, activity and timestamp. Timestamps are compared to
    the second because the stores use different precisions. Order and room names are ignored.
    """
    documents = read_collection(spark, data_dir, PATIENT_DOCS)
    demographics = F.struct("age", "gender")
    patients = (
        read_table(spark, data_dir, PATIENTS)
        .select("patient_id", demographics.alias("in_table"))
        .join(
            select_parent_rows(documents).select(
                "patient_id", demographics.alias("in_doc")
            ),
            "patient_id",
            "full",
        )
    )
    history_counts = _compare_histories(
        read_table(spark, data_dir, ACTIVITY_LOG), documents
    )

    count_columns = ["log_rows", "doc_entries", "matched"]
    found_in = (
        F.when(F.col("in_doc").isNull(), "relational")
        .when(F.col("in_table").isNull(), "document")
        .otherwise("both")
    )
    # Struct equality treats null fields as equal, but returns null if either struct is null.
    demographics_match = F.col("in_table") == F.col("in_doc")
    histories_match = F.col("matched") == F.greatest("log_rows", "doc_entries")
    return (
        patients.join(history_counts, "patient_id", "left")
        .fillna(0, count_columns)
        .select(
            "patient_id",
            found_in.alias("found_in"),
            demographics_match.alias("same_person"),
            *count_columns,
            (demographics_match.eqNullSafe(True) & histories_match).alias("in_sync"),
        )
    )


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all eight reports row by row across layouts. A missing row has a null count."""
    layouts = [RelationalLayout(spark, data_dir), DocumentLayout(spark, data_dir)]
    report_lines = union_by_name(
        to_report_lines(name, result).withColumnRenamed(COUNT_COLUMN, layout.name)
        for layout in layouts
        for name, result in compute_reports(layout, list(REPORTS)).items()
    )
    return (
        report_lines.groupBy("report", "item")
        .agg(*(F.max(layout.name).alias(f"{layout.name}_count") for layout in layouts))
        .withColumn(
            "agrees", F.col("relational_count").eqNullSafe(F.col("document_count"))
        )
    )


def _compare_histories(activity_log: DataFrame, documents: DataFrame) -> DataFrame:
    """Count log rows, document entries and matches per patient.

    Aggregates a union of both sides, because a join would fan out on duplicate rows.
    """
    entries = documents.select("patient_id", F.inline("activities")).select(
        "*", "room.room_id"
    )
    return (
        union_by_name([activity_log, entries])
        .groupBy("patient_id", epoch_seconds(F.col("event_ts")), "room_id", "activity")
        .agg(
            F.count("log_id").alias("rows"),
            F.count_if(F.isnull("log_id")).alias("entries"),
        )
        .groupBy("patient_id")
        .agg(
            F.sum("rows").alias("log_rows"),
            F.sum("entries").alias("doc_entries"),
            F.sum(F.least("rows", "entries")).alias("matched"),
        )
    )
