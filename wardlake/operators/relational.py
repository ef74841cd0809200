"""Join and union helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare a DataFrame aggregated by key for a join with data that may be skewed on that key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate would prevent this by sharing its shuffle with the join; rebalancing this
    smaller side gives the join its own shuffle.
    """
    return aggregated_df.hint("rebalance")


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether `df` has at most `max_rows` rows, without running a full count."""
    return df.limit(max_rows + 1).count() <= max_rows
