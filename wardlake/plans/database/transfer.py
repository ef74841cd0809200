"""Transfer the four tables to and from a relational database over JDBC.

The JDBC URL comes from `url` or `spark.wardlake.jdbc.url`. Other settings with that prefix, such as
`user` and `password`, become connection properties. Database errors propagate to the caller.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.numbering import number_rows
from wardlake.operators.relational import union_by_name
from wardlake.plans.ingest.admission import (
    filter_accepted,
    validate_log_rows,
    validate_parent_rows,
    reject_orphans,
    filter_rejected,
    strict_rejection_reason,
)
from wardlake.plans.ingest.sheets import stage_sheets
from wardlake.plans.ingest.staging import SOURCE_ORDER, Delivery
from wardlake.runtime import map_concurrently, materialize, new_output_dir
from wardlake.schemas import (
    ACTIVITY_LOG,
    LENIENT_SCHEMA,
    LOG_TABLES,
    PARENT_TABLES,
    PATIENTS,
    RELATIONAL_TABLES,
    STRICT_SCHEMA,
    DatabaseSchema,
    Table,
)
from wardlake.sources.database import Database
from wardlake.sources.store import fingerprints
from wardlake.sources.tables import (
    conform_to_schema,
    quarantine_dir,
    read_table,
    overwrite_table,
    require_distinct_dirs,
)

JDBC_CONF_PREFIX = "spark.wardlake.jdbc."


class TransferMismatch(Exception):
    """Raised when the rows read back from the database differ from the rows written."""


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    out_dir: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Append the four tables to an empty database, and return the activity log as read back.

    The JDBC URL comes from `url` or `spark.wardlake.jdbc.url`. Strings have no length limit. An
    interrupted transfer can be rerun. All four tables are read back into `out_dir`, and any
    mismatch in a table's row count or content raises an error.
    """
    database = open_database(spark, url, connections)
    out_dir = out_dir or new_output_dir(spark, "tables")
    require_distinct_dirs(spark, data_dir, out_dir)
    tables = {table: read_table(spark, data_dir, table) for table in RELATIONAL_TABLES}
    return _write_and_verify(
        database, tables, replace(LENIENT_SCHEMA, max_lengths={}), out_dir
    )[ACTIVITY_LOG]


def extract_database(
    spark: SparkSession, data_dir: str, url: str | None = None, connections: int = 8
) -> DataFrame:
    """Extract a database's four tables to `data_dir` for downstream jobs, and return their rows.

    The JDBC URL comes from `url` or `spark.wardlake.jdbc.url`. Access is read-only and supports
    both the lenient and strict schemas. Any previous extract is overwritten. In the result,
    `text_value` holds each table's only text column, and columns missing from a table are null.
    """
    return union_by_name(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            *_to_common_columns(table),
        )
        for table, df in _extract_tables(
            open_database(spark, url, connections), data_dir
        ).items()
    )


def load_strict_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    out_dir: str | None = None,
    lenient: bool = False,
    connections: int = 8,
) -> DataFrame:
    """Load the five sheets into an empty database with key, NOT NULL and length constraints.

    Returns every input row with its values as read back, and its outcome: 'loaded' or the first
    applicable of 'null_value', 'too_long', 'duplicate_key', 'unknown_patient' and 'unknown_room'.
    If `lenient` is set, the schema and validation rules of `append_delivery` apply instead.
    Rejected rows are quarantined in `out_dir`, alongside the tables as read back. An interrupted
    load can be rerun.
    """
    database = open_database(spark, url, connections)
    out_dir = out_dir or new_output_dir(spark, "tables")
    require_distinct_dirs(spark, data_dir, out_dir)
    validated = _validate_sheets(spark, data_dir, lenient)
    for table, df in validated.items():
        overwrite_table(
            filter_rejected(df).drop("log_id"), quarantine_dir(out_dir), table.name
        )
    accepted = {table: filter_accepted(df) for table, df in validated.items()}
    loaded = _write_and_verify(
        database, accepted, LENIENT_SCHEMA if lenient else STRICT_SCHEMA, out_dir
    )

    def build_load_report(table: Table) -> DataFrame:
        lineage_df = accepted[table].select("sheet", "src_row", table.key)
        rejected_df = filter_rejected(validated[table]).select(
            "sheet", "src_row", "reason"
        )
        report_df = union_by_name(
            [lineage_df.join(loaded[table], table.key), rejected_df]
        )
        outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
        return report_df.select(
            "sheet", "src_row", outcome, *_to_common_columns(table, "log_id")
        )

    return union_by_name(map(build_load_report, RELATIONAL_TABLES))


def open_database(
    spark: SparkSession, url: str | None, connections: int = 8
) -> Database:
    properties = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_CONF_PREFIX)
    }
    configured_url = properties.pop("url", None)
    if not (url or configured_url):
        raise ValueError(f"Name the database, as url or in {JDBC_CONF_PREFIX}url.")
    return Database(spark, url or configured_url, properties, connections)


def _validate_sheets(spark: SparkSession, data_dir: str, lenient: bool) -> Delivery:
    """Add a rejection `reason` column to each table, and number the accepted log rows from 1."""

    def validate_parent(table: Table) -> DataFrame:
        rejection_reason = None if lenient else strict_rejection_reason(table)
        return materialize(
            validate_parent_rows(
                stage_sheets(spark, data_dir, table), table, fault=rejection_reason
            )
        )

    def validate_and_number_log(log_table: Table) -> DataFrame:
        df = stage_sheets(spark, data_dir, log_table)
        accepted_parents = {
            parent: filter_accepted(parents[parent]) for parent in log_table.parents
        }
        if lenient:
            df = validate_log_rows(df, accepted_parents)
        else:
            df = reject_orphans(
                df.withColumn("reason", strict_rejection_reason(log_table)),
                accepted_parents,
                "unknown",
            )
        return number_rows(
            df, SOURCE_ORDER, log_table.key, only=F.col("reason").isNull()
        )

    parents = map_concurrently(spark, PARENT_TABLES, validate_parent)
    return parents | map_concurrently(spark, LOG_TABLES, validate_and_number_log)


def _write_and_verify(
    database: Database,
    tables: Mapping[Table, DataFrame],
    schema: DatabaseSchema,
    out_dir: str,
) -> dict[Table, DataFrame]:
    """Append the tables, parents first, then extract them to `out_dir` and compare fingerprints."""
    for table in RELATIONAL_TABLES:
        database.create_if_absent(table, schema)
        database.append(table, tables[table])
    extracted = _extract_tables(database, out_dir)
    for table, df in extracted.items():
        expected, actual = fingerprints([conform_to_schema(tables[table], table), df])
        if expected != actual:
            raise TransferMismatch(
                f"{table.name}: sent {expected}, found {actual} (rows-checksum)"
            )
    return extracted


def _extract_tables(database: Database, out_dir: str) -> dict[Table, DataFrame]:
    # Resolve all tables before writing, so a missing table leaves the previous extract intact.
    tables = {table: database.read(table) for table in RELATIONAL_TABLES}
    return {
        table: overwrite_table(df, out_dir, table.name) for table, df in tables.items()
    }


def _to_common_columns(table: Table, *extra_cols: str) -> list[Column]:
    """Return expressions that project `table` onto a common schema for all four tables."""
    column_types = ACTIVITY_LOG.columns | PATIENTS.columns
    common_cols = [
        (
            F.col(name)
            if name in table.columns
            else F.lit(None).cast(column_types[name]).alias(name)
        )
        for name in (*extra_cols, "patient_id", "room_id", "age", "event_ts")
    ]
    return [*common_cols, F.col(list(table.columns)[-1]).alias("text_value")]
