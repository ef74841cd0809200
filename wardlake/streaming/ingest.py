"""Streaming ingestion of activities from workbooks and sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans.ingest.admission import (
    filter_accepted,
    get_ids_after_append,
    validate_log_rows,
    filter_rejected,
)
from wardlake.plans.ingest.sheets import stage_sheets
from wardlake.plans.ingest.workbooks import (
    is_workbook_for,
    select_staged_rows,
    find_skipped_files,
    parse_typed_rows,
)
from wardlake.runtime import materialize, new_output_dir
from wardlake.schemas import ACTIVITY_LOG, WORKBOOKS, Table
from wardlake.sources.tables import quarantine_dir, read_table
from wardlake.sources.workbooks import (
    BINARY_FILE_DDL,
    as_workbooks,
    decode,
    find_empty_files,
    has_workbook_table,
)
from wardlake.streaming.micro_batches import (
    append_batch,
    build_file_stream_reader,
    read_batches,
    run,
    stream_table,
)

_CONTENT_COLUMNS = {
    name: dtype for name, dtype in ACTIVITY_LOG.columns.items() if name != "log_id"
}
STAGED_ACTIVITIES = Table(
    "staged_activities",
    {"file_path": "string", "src_row": "bigint", **_CONTENT_COLUMNS},
)
LOADED_ACTIVITIES = Table(
    "loaded_activities", {"src_idx": "int", "src_row": "bigint", **_CONTENT_COLUMNS}
)
REJECTED_ACTIVITIES = Table(
    "refused_activities",
    {**LOADED_ACTIVITIES.columns, "time_text": "string", "reason": "string"},
)
UNREADABLE_FILES = Table("unreadable_files", {"file_path": "string", "error": "string"})


def stream_workbook_activities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append typed rows from incoming activity workbooks to `staged_activities`.

    Unreadable files are recorded in quarantine without failing the stream. When reading from a
    directory, move each file into place only once it is fully written: Spark reads it only once.
    Empty files are recorded on the next batch or restart.
    """
    out_dir = out_dir or new_output_dir(spark, "stream")
    is_table_source = has_workbook_table(spark, data_dir)
    if is_table_source:
        workbooks_df = stream_table(spark, data_dir, WORKBOOKS)
    else:
        files_df = (
            build_file_stream_reader(spark, BINARY_FILE_DDL)
            .format("binaryFile")
            .load(data_dir)
        )
        workbooks_df = as_workbooks(files_df, data_dir)

    def quarantine_empty_files() -> None:
        # Empty files never appear in a micro-batch, so they get a dedicated partition.
        if not is_table_source:
            empty_files_df = parse_typed_rows(
                decode(
                    find_empty_files(spark, data_dir).filter(
                        is_workbook_for(ACTIVITY_LOG)
                    )
                )
            )
            append_batch(
                find_skipped_files(empty_files_df),
                quarantine_dir(out_dir),
                UNREADABLE_FILES,
                -1,
            )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        typed_df = materialize(parse_typed_rows(decode(batch_df)))
        staged_df = select_staged_rows(typed_df, ACTIVITY_LOG).withColumnRenamed(
            "sheet", "file_path"
        )
        append_batch(staged_df, out_dir, STAGED_ACTIVITIES, batch_no)
        append_batch(
            find_skipped_files(typed_df),
            quarantine_dir(out_dir),
            UNREADABLE_FILES,
            batch_no,
        )
        quarantine_empty_files()

    quarantine_empty_files()
    run(
        workbooks_df.filter(is_workbook_for(ACTIVITY_LOG)),
        process_batch,
        out_dir,
        STAGED_ACTIVITIES.name,
        every,
    )
    return read_batches(spark, out_dir, STAGED_ACTIVITIES)


def stream_load_activities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load valid activity rows into `loaded_activities`, quarantine the rest and return both."""
    out_dir = out_dir or new_output_dir(spark, "stream")

    def get_parent_ids(parent: Table) -> DataFrame:
        existing_df = read_table(spark, data_dir, parent)
        return get_ids_after_append(
            parent, existing_df, stage_sheets(spark, data_dir, parent)
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Reload the parent tables for each micro-batch, then validate it like any batch load.
        parent_ids = {parent: get_parent_ids(parent) for parent in ACTIVITY_LOG.parents}
        validated_df = materialize(validate_log_rows(batch_df, parent_ids))
        append_batch(
            filter_accepted(validated_df), out_dir, LOADED_ACTIVITIES, batch_no
        )
        append_batch(
            filter_rejected(validated_df),
            quarantine_dir(out_dir),
            REJECTED_ACTIVITIES,
            batch_no,
        )

    staged_df = stage_sheets(spark, data_dir, ACTIVITY_LOG, read=stream_table)
    run(staged_df, process_batch, out_dir, LOADED_ACTIVITIES.name, every)
    loaded_df = read_batches(spark, out_dir, LOADED_ACTIVITIES).withColumn(
        "reason", F.lit("loaded")
    )
    rejected_df = read_batches(
        spark, quarantine_dir(out_dir), REJECTED_ACTIVITIES
    ).drop("time_text")
    return loaded_df.unionByName(rejected_df).withColumnRenamed("reason", "outcome")
