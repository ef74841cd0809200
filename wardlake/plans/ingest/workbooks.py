"""Inspect and stage a delivery that arrives as Excel files.

`data_dir` contains either a `workbooks` table of paths and bytes, or a directory tree of the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import from_excel_serial, parse_time
from wardlake.plans.ingest.staging import SOURCE_ORDER
from wardlake.runtime import materialize, new_output_dir
from wardlake.schemas import (
    ACTIVITY_LOG,
    LOG_TABLES,
    PATIENTS,
    RELATIONAL_TABLES,
    ROOM_LOG,
    ROOMS,
    Table,
)
from wardlake.sources.tables import overwrite_table
from wardlake.sources.workbooks import (
    HEADER_ROW,
    find_cell_by_header,
    parse_integer_cell,
    decode,
    read_workbooks,
)

# Maps each file name (without ".xlsx") to its target table, in source order.
TABLE_BY_WORKBOOK_TYPE = {
    "Pacientes": PATIENTS,
    "Habitaciones": ROOMS,
    "LogActividades1": ACTIVITY_LOG,
    "LogActividades2": ACTIVITY_LOG,
    "LogHabitacion": ROOM_LOG,
}

# Accepted header names for each column.
HEADERS_BY_COLUMN = {
    "patient_id": ("idPaciente",),
    "age": ("edad",),
    "gender": ("genero",),
    "room_id": ("idHabitacion",),
    "room_name": ("habitacion", "nombre"),
    "event_ts": ("timestamp", "fechaHora"),
    "activity": ("actividad",),
    "status": ("status", "estado"),
}


def scan_excel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the typed value and position of each data cell in every workbook's first worksheet.

    Unreadable files are listed with their errors in `unreadable_files` under `out_dir`.
    """
    decoded = materialize(decode(read_workbooks(spark, data_dir)))
    unreadable_files = decoded.filter(F.col("error").isNotNull()).select(
        "file_path", "error"
    )
    overwrite_table(
        unreadable_files, out_dir or new_output_dir(spark, "scan"), "unreadable_files"
    )
    cell = F.col("cell")
    return (
        decoded.filter(F.col("src_row") > HEADER_ROW)
        .withColumn("cell", F.explode("cells"))
        .select(
            "file_path",
            "src_row",
            "cell.col_no",
            "cell.header",
            F.when(cell["number"].isNull(), cell["text"]).alias("text_value"),
            cell["number"].alias("number_value"),
            from_excel_serial(cell["serial"]).alias("time_value"),
        )
    )


def check_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's type, data row count and header validation status without loading it.

    Use this to find files that need to be resent. `verdict` is the first match among
    'unreadable', 'unknown_kind', 'missing_column' and 'extra_column', otherwise 'ok'.
    """
    is_header = F.col("src_row") == HEADER_ROW
    file_stats = (
        decode(read_workbooks(spark, data_dir))
        .groupBy("file_path")
        .agg(
            F.count_if(~is_header).alias("data_rows"),
            F.bool_or(F.col("error").isNotNull()).alias("unreadable"),
            F.bool_or(is_header & _check_by_workbook_type(_has_missing_header)).alias(
                "lacks_header"
            ),
            F.bool_or(is_header & _check_by_workbook_type(_has_extra_header)).alias(
                "has_further_header"
            ),
        )
    )
    validation_status = (
        F.when(F.col("unreadable"), "unreadable")
        .when(_workbook_type().isNull(), "unknown_kind")
        .when(F.col("lacks_header"), "missing_column")
        .when(F.col("has_further_header"), "extra_column")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_path",
        _workbook_type().alias("kind"),
        validation_status.alias("verdict"),
        F.when(~F.col("unreadable"), F.col("data_rows")).alias("data_rows"),
    )


def _workbook_type() -> Column:
    file_name = F.substring_index("file_path", "/", -1)
    is_known_type = file_name.isin(
        [f"{workbook_type}.xlsx" for workbook_type in TABLE_BY_WORKBOOK_TYPE]
    )
    return F.when(is_known_type, F.substring_index(file_name, ".", 1))


def is_workbook_for(table: Table) -> Column:
    """Check whether the file name in `file_path` matches a source workbook for `table`."""
    return _workbook_type().isin(
        [
            workbook_type
            for workbook_type, target in TABLE_BY_WORKBOOK_TYPE.items()
            if target is table
        ]
    )


def _check_by_workbook_type(check: Callable[[Table], Column]) -> Column:
    return F.coalesce(
        *(F.when(is_workbook_for(table), check(table)) for table in RELATIONAL_TABLES)
    )


def _source_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name in HEADERS_BY_COLUMN]


def _has_missing_header(table: Table) -> Column:
    return F.greatest(
        *(
            find_cell_by_header(HEADERS_BY_COLUMN[name]).isNull()
            for name in _source_columns(table)
        )
    )


def _has_extra_header(table: Table) -> Column:
    return F.size("cells") > len(_source_columns(table))


def parse_typed_rows(decoded: DataFrame) -> DataFrame:
    """Parse decoded rows into one typed column per known header, null if the header is absent.

    All workbook types share this schema, so a whole delivery is decoded in a single pass.
    """
    cells = decoded.withColumns(
        {
            name: find_cell_by_header(headers)
            for name, headers in HEADERS_BY_COLUMN.items()
        }
    )
    text_columns = ("gender", "room_name", "activity", "status")
    return cells.select(
        "file_path",
        F.array_position(F.lit(list(TABLE_BY_WORKBOOK_TYPE)), _workbook_type())
        .cast("int")
        .alias("src_idx"),
        "src_row",
        "error",
        "digest",
        parse_integer_cell(F.col("patient_id"), "bigint").alias("patient_id"),
        parse_integer_cell(F.col("room_id"), "bigint").alias("room_id"),
        parse_integer_cell(F.col("age"), "int").alias("age"),
        F.col("event_ts.text").alias("time_text"),
        from_excel_serial(F.col("event_ts.serial")).alias("event_ts"),
        *(F.col(name)["text"].alias(name) for name in text_columns),
    ).withColumn("event_ts", F.coalesce("event_ts", parse_time(F.col("time_text"))))


def select_staged_rows(typed_rows: DataFrame, table: Table) -> DataFrame:
    """Select staged rows for `table` from `parse_typed_rows` output; `sheet` is the file path."""
    source_indexes = [
        index
        for index, target in enumerate(TABLE_BY_WORKBOOK_TYPE.values(), start=1)
        if target is table
    ]
    raw_time_columns = ["time_text"] if table in LOG_TABLES else []
    return (
        typed_rows.filter(
            F.col("src_idx").isin(source_indexes) & (F.col("src_row") > HEADER_ROW)
        )
        .withColumnRenamed("file_path", "sheet")
        .select(*SOURCE_ORDER, *_source_columns(table), *raw_time_columns)
    )


def find_skipped_files(typed_rows: DataFrame) -> DataFrame:
    """Return the files in `parse_typed_rows` output that can't be loaded, with the reason."""
    reason = F.when(F.col("error").isNotNull(), "unreadable").when(
        F.col("src_idx").isNull(), "unknown_kind"
    )
    return (
        typed_rows.filter(F.col("src_row") == HEADER_ROW)
        .select("file_path", reason.alias("reason"), "error")
        .filter(F.col("reason").isNotNull())
    )
