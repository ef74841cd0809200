"""Migrate to the strict schema, where all columns are required and strings have length limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.relational import union_by_name
from wardlake.plans.ingest.admission import (
    filter_accepted,
    reject_orphans,
    filter_rejected,
    strict_rejection_reason,
)
from wardlake.runtime import (
    map_concurrently,
    new_output_dir,
    scratch_scope,
    run_concurrently,
)
from wardlake.schemas import LOG_TABLES, PARENT_TABLES, STRICT_SCHEMA, Table
from wardlake.sources.tables import (
    quarantine_dir,
    read_table,
    overwrite_table,
    require_distinct_dirs,
)


def migrate_to_strict_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the four tables into the strict schema in `out_dir`, and report the rejected rows.

    Rejected rows are quarantined in full with reason 'null_value' or 'too_long'. Rejection cascades
    from a parent to its log rows, with reason 'missing_patient' or 'missing_room'.
    """
    out_dir = out_dir or new_output_dir(spark, "strict")
    require_distinct_dirs(spark, data_dir, out_dir)

    def validate_table(table: Table) -> DataFrame:
        validated = read_table(spark, data_dir, table).withColumn(
            "reason", strict_rejection_reason(table)
        )
        valid_parents = {
            parent: filter_accepted(validate_table(parent)) for parent in table.parents
        }
        return reject_orphans(validated, valid_parents, "missing")

    def migrate_table(table: Table) -> DataFrame:
        validated = validate_table(table)
        name = STRICT_SCHEMA.name(table)
        columns = STRICT_SCHEMA.columns(table).values()
        _, quarantined = run_concurrently(
            spark,
            lambda: overwrite_table(
                filter_accepted(validated).toDF(*columns), out_dir, name
            ),
            lambda: overwrite_table(
                filter_rejected(validated), quarantine_dir(out_dir), table.name
            ),
        )
        return quarantined.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            "reason",
        )

    with scratch_scope(spark):
        rejected_by_table = map_concurrently(
            spark, PARENT_TABLES, migrate_table
        ) | map_concurrently(spark, LOG_TABLES, migrate_table)
    return union_by_name(rejected_by_table.values())
