"""Read-only constraint checks on incoming deliveries and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.relational import union_by_name
from wardlake.plans.ingest.admission import distinct_ids, find_missing_ids
from wardlake.plans.ingest.sheets import STAGED_COLUMN_NAMES, stage_sheets
from wardlake.runtime import map_concurrently
from wardlake.schemas import (
    LOG_TABLES,
    MAX_LENGTHS,
    PARENT_TABLES,
    RELATIONAL_TABLES,
    STRICT_MAX_LENGTHS,
    Table,
)
from wardlake.sources.tables import read_table

# Report violations under the source column names, since the data provider has to correct them.
_SOURCE_COLUMN_NAMES = {
    staged: source for source, staged in STAGED_COLUMN_NAMES.items()
}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient and room ids that are null or duplicated across stored and staged rows."""

    def read_combined_keys(table: Table) -> DataFrame:
        combined = union_by_name(
            [stage_sheets(spark, data_dir, table), read_table(spark, data_dir, table)]
        )
        return combined.select(
            F.lit(table.name).alias("target"),
            F.col(table.key).alias("key_value"),
            "src_row",
        )

    return (
        union_by_name(map(read_combined_keys, PARENT_TABLES))
        .groupBy("target", "key_value")
        .agg(
            F.count_if(F.col("src_row").isNull()).alias("stored_rows"),
            F.count("src_row").alias("delivered_rows"),
            F.min("src_row").alias("first_src_row"),
        )
        .filter(
            F.col("key_value").isNull()
            | (F.col("stored_rows") + F.col("delivered_rows") > 1)
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged log rows that reference a patient or room that is neither stored nor staged."""

    def find_orphans(parent: Table) -> DataFrame:
        logs = union_by_name(
            stage_sheets(spark, data_dir, t) for t in LOG_TABLES if parent in t.parents
        )
        staged_ids = distinct_ids(parent, stage_sheets(spark, data_dir, parent))
        known_ids = (
            read_table(spark, data_dir, parent).select(parent.key).union(staged_ids)
        )
        return logs.join(find_missing_ids(logs, parent, known_ids), parent.key).select(
            "sheet",
            "src_row",
            F.lit(_SOURCE_COLUMN_NAMES[parent.key]).alias("column_name"),
            F.col(parent.key).alias("missing_id"),
        )

    return union_by_name(map_concurrently(spark, PARENT_TABLES, find_orphans).values())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null in the stored tables, all of which violate the strict schema."""

    def find_nulls(table: Table) -> DataFrame:
        null_columns = [F.when(F.col(name).isNull(), name) for name in table.columns]
        return (
            read_table(spark, data_dir, table)
            .filter(" OR ".join(f"{name} IS NULL" for name in table.columns))
            .select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("row_id"),
                F.explode(F.array(*null_columns)).alias("column_name"),
            )
            .dropna(subset="column_name")
        )

    return union_by_name(map(find_nulls, RELATIONAL_TABLES))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged strings that exceed a length limit, flagging strict-schema-only limits."""

    def find_length_violations(table: Table, column: str) -> DataFrame:
        return (
            stage_sheets(spark, data_dir, table)
            .select(
                "sheet",
                "src_row",
                F.lit(_SOURCE_COLUMN_NAMES[column]).alias("column_name"),
                F.char_length(column).alias("char_count"),
                F.lit(STRICT_MAX_LENGTHS[column]).alias("max_chars"),
                F.lit(column not in MAX_LENGTHS).alias("strict_only"),
            )
            .filter(F.col("char_count") > F.col("max_chars"))
        )

    return union_by_name(
        find_length_violations(table, column)
        for table in RELATIONAL_TABLES
        for column in table.columns
        if column in STRICT_MAX_LENGTHS
    )


def audit_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary and foreign key of the stored tables.

    File storage does not enforce keys, so use this to detect writes that bypassed the loaders.
    `refers_to` is the parent table, or null for a primary key.
    """

    def audit_key(table: Table, parent: Table | None) -> DataFrame:
        column = (parent or table).key
        key_counts = read_table(spark, data_dir, table).groupBy(column).count()
        if parent is None:
            is_violation = F.col(column).isNull() | (F.col("count") > 1)
        else:
            parent_keys = read_table(spark, data_dir, parent).select(column).distinct()
            key_counts = key_counts.join(
                parent_keys.withColumn("listed", F.lit(True)), column, "left"
            )
            is_violation = F.col(column).isNotNull() & F.col("listed").isNull()
        return key_counts.select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent and parent.name).cast("string").alias("refers_to"),
            F.sum("count").alias("checked_rows"),
            F.sum(F.when(is_violation, F.col("count"))).alias("broken_rows"),
        )

    keys = (
        (table, parent)
        for table in RELATIONAL_TABLES
        for parent in (None, *table.parents)
    )
    return union_by_name(audit_key(*key) for key in keys).fillna(0)
