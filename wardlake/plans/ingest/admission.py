"""Constraint checks for the relational store, since file storage does not enforce constraints.

Validation adds a `reason` column to staged rows: null for a valid row, otherwise the first rule
that the row violates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import any_exceeds_max_length
from wardlake.operators.relational import prepare_skew_join_lookup, union_by_name
from wardlake.plans.ingest.staging import has_bad_time, source_position
from wardlake.runtime import map_concurrently, materialize
from wardlake.schemas import MAX_LENGTHS, STRICT_MAX_LENGTHS, Table


class DeliveryRejectedError(Exception):
    """Raised when a delivery violates constraints in all-or-nothing mode."""


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def row_rejection_reason(
    table: Table, limits: Mapping[str, int] = MAX_LENGTHS
) -> Column:
    """Return a patient or room's row-level rejection reason: 'null_key', 'too_long' or null."""
    return F.when(F.col(table.key).isNull(), "null_key").when(
        any_exceeds_max_length(table.columns, limits), "too_long"
    )


def strict_rejection_reason(table: Table) -> Column:
    """Return the strict schema's row-level rejection reason: 'null_value', 'too_long' or null."""
    any_null = F.greatest(
        *(F.isnull(name) for name in table.columns if name != "log_id")
    )
    return F.when(any_null, "null_value").when(
        any_exceeds_max_length(table.columns, STRICT_MAX_LENGTHS), "too_long"
    )


def validate_parent_rows(
    staged: DataFrame,
    table: Table,
    existing: DataFrame | None = None,
    fault: Column | None = None,
) -> DataFrame:
    """Accept the first valid row per new id, and reject other valid rows as 'duplicate_key'."""
    fault = row_rejection_reason(table) if fault is None else fault
    valid_rows = staged.filter(fault.isNull())
    first_positions = valid_rows.groupBy(table.key).agg(
        F.min(source_position()).alias("_first")
    )
    if existing is not None:
        first_positions = first_positions.join(existing, table.key, "left_anti")
    duplicate_reason = F.when(
        ~source_position().eqNullSafe(F.col("_first")), "duplicate_key"
    )
    return (
        staged.join(prepare_skew_join_lookup(first_positions), table.key, "left")
        .withColumn("reason", F.coalesce(fault, duplicate_reason))
        .drop("_first")
    )


def validate_log_rows(staged: DataFrame, known: Mapping[Table, DataFrame]) -> DataFrame:
    """Flag invalid log rows as 'bad_time', 'unknown_patient' or 'unknown_room'."""
    time_validated = staged.withColumn("reason", F.when(has_bad_time(), "bad_time"))
    return reject_orphans(time_validated, known, "unknown")


def reject_orphans(
    validated: DataFrame, known: Mapping[Table, DataFrame], reason_prefix: str
) -> DataFrame:
    """Flag rows whose non-null foreign key is not in `known`, keeping any existing `reason`."""
    missing_by_parent = map_concurrently(
        validated.sparkSession,
        known,
        lambda p: find_missing_ids(validated, p, known[p]),
    )
    for parent, missing_ids in missing_by_parent.items():
        reason = F.lit(f"{reason_prefix}_{parent.key.removesuffix('_id')}")
        validated = (
            validated.join(
                missing_ids.withColumn("_orphan", reason), parent.key, "left"
            )
            .withColumn("reason", F.coalesce("reason", "_orphan"))
            .select(*validated.columns)
        )
    return validated


def find_missing_ids(log: DataFrame, parent: Table, known: DataFrame) -> DataFrame:
    """Return the `parent` ids that are referenced in `log` but missing from `known`.

    Only distinct ids are shuffled. The result is usually small enough for Spark to broadcast,
    which avoids shuffling the log rows regardless of the number of parents or any key skew.
    """
    return materialize(distinct_ids(parent, log).join(known, parent.key, "left_anti"))


def distinct_ids(table: Table, *dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null ids of `table` across `dfs`."""
    return union_by_name(df.select(table.key) for df in dfs).dropna().distinct()


def get_ids_after_append(
    table: Table, existing: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the ids `table` will have after appending the staged rows. May contain duplicates."""
    valid_rows = staged.filter(row_rejection_reason(table).isNull())
    return existing.select(table.key).union(distinct_ids(table, valid_rows))


def require_no_rejections(validated: Mapping[str, DataFrame]) -> None:
    """Raise `DeliveryRejectedError` with counts per target and reason if any row was rejected."""
    reasons = union_by_name(
        filter_rejected(df).select(F.lit(name).alias("target"), "reason")
        for name, df in validated.items()
    )
    # Safe to collect: at most one row per target and reason.
    rejection_counts = sorted(reasons.groupBy("target", "reason").count().collect())
    if rejection_counts:
        raise DeliveryRejectedError(
            "; ".join(
                f"{target}: {n} {reason}" for target, reason, n in rejection_counts
            )
        )
