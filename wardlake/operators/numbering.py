"""Assign consecutive, globally ordered row numbers without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.runtime import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    only: Column | None = None,
) -> DataFrame:
    """Add gapless row numbers from `start` as `output_col`, ordered by the unique key `order_by`.

    `only` is an optional predicate that must never be null; non-matching rows get a null number.
    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. The result is materialized, so it is cheap to reuse.
    """
    should_number = F.lit(True) if only is None else only
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(~should_number, *order_by)
        .withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = (
        partitioned_df.filter(should_number)
        .groupBy("_block")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    offsets = [0] * (1 + max((stats[0] for stats in partition_stats), default=0))
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - min_row_id
        start += row_count
    row_number = F.col("_place") + F.get(F.lit(offsets), "_block")
    return partitioned_df.withColumn(
        output_col, F.when(should_number, row_number)
    ).drop("_block", "_place")
