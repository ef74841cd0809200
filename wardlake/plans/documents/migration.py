"""Migrate stored data between the relational and document layouts.

Every job overwrites its previous output in `out_dir` and returns the stored data. If
`part_entries` is set, documents are stored in chunks of at most that many entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import truncate_to_month
from wardlake.operators.nesting import (
    collect_entries,
    select_parent_rows,
    nest_children,
    unwind,
)
from wardlake.plans.documents.entries import (
    activity_entry,
    flatten_statuses,
    status_entry,
    with_room_name,
)
from wardlake.plans.documents.storage import read_collection, overwrite_collection
from wardlake.runtime import new_output_dir, scratch_scope
from wardlake.schemas import (
    ACTIVITY_LOG,
    PATIENT_DOCS,
    PATIENTS,
    ROOM_DOCS,
    ROOM_LOG,
    ROOMS,
)
from wardlake.sources.tables import read_table, overwrite_table, require_distinct_dirs


def nest_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Write one document per stored patient, with all their activities nested in `log_id` order."""
    patients = read_table(spark, data_dir, PATIENTS)
    rooms = read_table(spark, data_dir, ROOMS)
    log_df = with_room_name(read_table(spark, data_dir, ACTIVITY_LOG), rooms)
    entry = activity_entry()
    out_dir = out_dir or new_output_dir(spark, "documents")
    with scratch_scope(spark):
        documents = nest_children(
            patients,
            log_df,
            "patient_id",
            ["log_id"],
            entry,
            "activities",
            part_entries,
        )
        return overwrite_collection(documents, out_dir, PATIENT_DOCS.name)


def nest_rooms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Write one document per stored room with all its statuses, and return the result flattened."""
    out_dir = out_dir or new_output_dir(spark, "documents")
    with scratch_scope(spark):
        documents = build_room_documents(spark, data_dir, part_entries)
        return flatten_statuses(
            overwrite_collection(documents, out_dir, ROOM_DOCS.name)
        )


def build_room_documents(
    spark: SparkSession, data_dir: str, part_entries: int | None = None
) -> DataFrame:
    rooms = read_table(spark, data_dir, ROOMS)
    log_df = read_table(spark, data_dir, ROOM_LOG)
    return nest_children(
        rooms, log_df, "room_id", ["log_id"], status_entry(), "statuses", part_entries
    )


def nest_rooms_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Write one document per room and month to avoid unbounded document growth.

    A room's statuses with a null timestamp share one document with a null month. A room with no
    statuses gets a document with a null month and an empty array.
    """
    log_df = read_table(spark, data_dir, ROOM_LOG).filter(F.col("room_id").isNotNull())
    monthly_statuses = collect_entries(
        log_df.withColumn("month_start", truncate_to_month("event_ts")),
        ["room_id", "month_start"],
        ["log_id"],
        status_entry(),
        "statuses",
        part_entries,
    )
    # Unlike an outer join from rooms, this keeps a skewed room's months distributed across tasks.
    rooms = read_table(spark, data_dir, ROOMS)
    unmatched_rooms = rooms.join(
        log_df.select("room_id").distinct(), "room_id", "left_anti"
    )
    documents = monthly_statuses.join(rooms, "room_id").unionByName(
        unmatched_rooms.withColumn("statuses", F.array()), allowMissingColumns=True
    )
    documents = documents.select(
        "room_id", "month_start", "room_name", *monthly_statuses.columns[2:]
    )
    return overwrite_collection(
        documents, out_dir or new_output_dir(spark, "documents"), "room_month_docs"
    )


def unwind_patient_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the documents into `patients` and `patient_activities`, and return the latter."""
    out_dir = out_dir or new_output_dir(spark, "tables")
    require_distinct_dirs(spark, data_dir, out_dir)
    documents = read_collection(spark, data_dir, PATIENT_DOCS)
    overwrite_table(
        select_parent_rows(documents).select(*PATIENTS.columns), out_dir, PATIENTS.name
    )
    activities = unwind(documents, "activities").select(
        "patient_id",
        F.col("entry_no").cast("int"),
        "entry.event_ts",
        "entry.activity",
        "entry.room.*",
    )
    return overwrite_table(activities, out_dir, "patient_activities")
