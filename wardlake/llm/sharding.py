"""Uniform random shuffle into exactly sized shards, using a single exchange.

Under a uniform random permutation, the row counts sent from each input partition to each output
partition follow a multivariate hypergeometric distribution. This transfer matrix is sampled first.
Each input partition then permutes its rows and splits them according to its row of the matrix, and
each output partition permutes the rows it receives (Gustedt, "Randomized permutations in a coarse
grained parallel environment", 2003). Rows are not partitioned by a data key, so duplicate rows and
ids can't cause skew.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.frames import select_with_passthrough, restore_passthrough
from wardlake.runtime import shared_dir


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, max_cells: int = 2**22
) -> DataFrame:
    """Assign each row a random zero-based `shard` and a zero-based `slot` within that shard.

    All permutations are equally likely. Shard sizes differ by at most one row, with larger shards
    first; if there are fewer rows than shards, the trailing shards are empty. Assignment ignores
    row values: nulls and long texts get no special handling, and each duplicate gets its own slot.
    The result is sorted by shard and slot, and is deterministic for a given seed and input
    partitioning.

    Large shards are built from slices, one per task. The partition-by-slice transfer matrix is
    broadcast and limited to about `max_cells` entries, so `sqrt(max_cells)` caps the parallelism.
    """
    if not 0 < num_shards <= max_cells:
        raise ValueError("The number of shards must be between 1 and max_cells.")
    spark = df.sparkSession
    checkpointed_df = _materialize_row_origins(
        select_with_passthrough(df).coalesce(
            min(math.isqrt(max_cells), max_cells // num_shards)
        )
    )
    row_counts = dict(checkpointed_df.groupBy("partition").count().collect())
    partition_ids = sorted(row_counts)
    total_rows = sum(row_counts.values())
    slices_per_shard = max(1, math.ceil(len(row_counts) / num_shards))
    matrix = sample_transfer_matrix(
        np.array(
            [row_counts[partition_id] for partition_id in partition_ids], np.int64
        ),
        np.concatenate(
            [
                _split_evenly(size, slices_per_shard)
                for size in _split_evenly(total_rows, num_shards)
            ]
        ),
        np.random.default_rng(seed % 2**64),
    )

    permuted_df = checkpointed_df.sortWithinPartitions(*_random_sort_keys(seed, "send"))
    ranked_df = permuted_df.withColumn(
        "rank", F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    )
    assigned_df = _assign_slices(
        ranked_df,
        _build_cut_points(spark, partition_ids, matrix),
        num_shards * slices_per_shard,
    )

    slice_window = Window.partitionBy("slice").orderBy(
        *_random_sort_keys(seed, "receive")
    )
    shard = F.expr(f"int(slice div {slices_per_shard})")
    shard_size = (shard < total_rows % num_shards).cast(
        "long"
    ) + total_rows // num_shards
    slice_index = F.col("slice") % slices_per_shard
    min_slice_size = F.call_function("div", shard_size, F.lit(slices_per_shard))
    slice_start = slice_index * min_slice_size + F.least(
        slice_index, shard_size % slices_per_shard
    )
    sharded_df = assigned_df.repartitionById(
        num_shards * slices_per_shard, "slice"
    ).withColumns(
        {"shard": shard, "slot": slice_start + F.row_number().over(slice_window) - 1}
    )
    return restore_passthrough(sharded_df, "shard", "slot")


def sample_transfer_matrix(
    input_sizes: np.ndarray, output_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count sent from each input to each output partition, given their sizes."""
    matrix = np.zeros((len(input_sizes), len(output_sizes)), np.int64)
    remaining_capacity = output_sizes.copy()
    for matrix_row, input_size in zip(matrix, input_sizes):
        matrix_row[:] = _sample_without_replacement(remaining_capacity, input_size, rng)
        remaining_capacity -= matrix_row
    return matrix


def _sample_without_replacement(
    population_counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample.

    NumPy's sampler rejects populations of a billion or more. Instead, Bernoulli sampling selects a
    uniform subset of roughly the right size. Any surplus is removed, or shortfall added, in the
    same way, and each iteration reduces the size error to about its square root.
    """
    sample_counts = np.zeros_like(population_counts)
    while shortfall := sample_size - sample_counts.sum():
        pool = population_counts - sample_counts if shortfall > 0 else sample_counts
        sample_counts += np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample_counts


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (
        np.arange(num_parts, dtype=np.int64) < total % num_parts
    )


def _materialize_row_origins(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add `partition` and `origin` (row id), both stable across retries."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint().withColumns(
        {"partition": F.spark_partition_id(), "origin": F.monotonically_increasing_id()}
    )


def _random_sort_keys(seed: int, salt: str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), F.lit(salt), "origin"), F.col("origin")]


def _build_cut_points(
    spark: SparkSession, partition_ids: list[int], matrix: np.ndarray
) -> DataFrame:
    """Return one row per `partition`, with each slice's exclusive upper rank bound in `ends`."""
    cut_points = np.column_stack(
        [np.array(partition_ids, np.int64), matrix.cumsum(axis=1)]
    )
    # Serialize to a single literal, because one expression per entry would overload the planner.
    serialized = ";".join(str(row) for row in cut_points.tolist())
    lines_df = spark.range(1).select(
        F.explode(F.split(F.lit(serialized), ";")).alias("line")
    )
    parsed = F.from_json("line", "array<bigint>")
    ends = F.slice(parsed, 2, matrix.shape[1])
    return lines_df.select(parsed[0].cast("int").alias("partition"), ends.alias("ends"))


def _assign_slices(
    ranked_df: DataFrame, cut_points_df: DataFrame, num_slices: int
) -> DataFrame:
    """Assign each row a `slice` by binary searching the cut points for its rank."""
    df = ranked_df.join(F.broadcast(cut_points_df), "partition").withColumn(
        "slice", F.lit(0)
    )
    for bit in reversed(range(num_slices.bit_length())):
        is_past_end = F.get("ends", F.col("slice") + (2**bit - 1)) <= F.col("rank")
        df = df.withColumn(
            "slice", F.col("slice") + F.when(is_past_end, 2**bit).otherwise(0)
        )
    return df.drop("partition", "rank", "ends")
