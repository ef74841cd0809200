"""Stage a delivery that arrives as five tabular sheets."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import is_blank, parse_integer
from wardlake.functions.times import parse_time
from wardlake.operators.numbering import number_rows
from wardlake.operators.relational import union_by_name
from wardlake.schemas import (
    ACTIVITY_LOG,
    ACTIVITY_SHEET_1,
    ACTIVITY_SHEET_2,
    LOG_TABLES,
    PATIENT_SHEET,
    PATIENTS,
    ROOM_LOG,
    ROOM_SHEET,
    ROOMS,
    STATUS_SHEET,
    Table,
)
from wardlake.sources.store import fingerprints
from wardlake.sources.tables import read_table

Reader = Callable[[SparkSession, str, Table], DataFrame]

# Source sheets for each table, in union order.
SHEETS_BY_TABLE = {
    PATIENTS: (PATIENT_SHEET,),
    ROOMS: (ROOM_SHEET,),
    ACTIVITY_LOG: (ACTIVITY_SHEET_1, ACTIVITY_SHEET_2),
    ROOM_LOG: (STATUS_SHEET,),
}

# Maps source column names to staged column names.
STAGED_COLUMN_NAMES = {
    "idpaciente": "patient_id",
    "edad": "age_text",
    "genero": "gender",
    "idhabitacion": "room_id",
    "habitacion": "room_name",
    "timestamp_text": "time_text",
    "fechahora": "time_text",
    "actividad": "activity",
    "nota": "remark",
    "status": "status",
}


def stage_sheets(
    spark: SparkSession, data_dir: str, table: Table, read: Reader = read_table
) -> DataFrame:
    """Union the source sheets for `table`, rename columns and parse types. No rows are dropped."""
    staged = union_by_name(
        read(spark, data_dir, sheet)
        .withColumnsRenamed(STAGED_COLUMN_NAMES)
        .select(F.lit(index).alias("src_idx"), F.lit(sheet.name).alias("sheet"), "*")
        for index, sheet in enumerate(SHEETS_BY_TABLE[table], start=1)
    )
    if table is PATIENTS:
        return staged.withColumn("age", parse_integer(F.col("age_text"), "int"))
    if table in LOG_TABLES:
        return staged.withColumn("event_ts", parse_time(F.col("time_text")))
    return staged


def sheet_fingerprints(
    spark: SparkSession, data_dir: str, tables: Collection[Table]
) -> dict[Table, str]:
    """Return a content fingerprint of each table's source sheets."""
    sheets = [sheet for table in tables for sheet in SHEETS_BY_TABLE[table]]
    fingerprint_by_sheet = dict(
        zip(sheets, fingerprints([read_table(spark, data_dir, s) for s in sheets]))
    )
    return {
        table: " ".join(fingerprint_by_sheet[sheet] for sheet in SHEETS_BY_TABLE[table])
        for table in tables
    }


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both activity sheets into one raw log, with a zero-based `row_no` in source order."""
    columns = [
        "src_idx",
        "src_row",
        "patient_id",
        "room_id",
        "time_text",
        "activity",
        "remark",
    ]
    staged = stage_sheets(spark, data_dir, ACTIVITY_LOG).select(*columns)
    return number_rows(staged, ["src_idx", "src_row"], "row_no", start=0).select(
        "row_no", *columns
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input log row's timestamp and label it 'parsed', 'blank' or 'unparsed'."""
    logs = union_by_name(stage_sheets(spark, data_dir, table) for table in LOG_TABLES)
    outcome = (
        F.when(F.col("event_ts").isNotNull(), "parsed")
        .when(is_blank(F.col("time_text")), "blank")
        .otherwise("unparsed")
    )
    return logs.select("sheet", "src_row", "event_ts", outcome.alias("outcome"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the patient sheet to typed rows and label each age 'ok', 'blank' or 'invalid'."""
    outcome = (
        F.when(F.col("age").isNotNull(), "ok")
        .when(is_blank(F.col("age_text")), "blank")
        .otherwise("invalid")
    )
    return stage_sheets(spark, data_dir, PATIENTS).select(
        "src_row", *PATIENTS.columns, outcome.alias("outcome")
    )
