"""Exact top-k inner-product search on an impact-ordered index.

Each dimension is treated as a term, and each vector component is quantised to a few bits to give
its impact. A dimension's postings are grouped into segments of equal impact, and a search
accumulates whole segments, largest impacts first (Anh and Moffat, "Pruned query evaluation using
pre-computed impacts", 2006). The error of a partial score is bounded by the query norm times the
norm of the vector's residual. A query terminates early once these bounds leave only a few top-k
candidates, which are then rescored exactly. Quantisation therefore never changes a result.

The index is partitioned by vector. Query blocks are replicated to every shard, and the per-shard
top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.runtime import materialize

_INDEX_SCHEMA = """
    shard bigint, ids array<bigint>, vectors array<bigint>, step double,
    tiers array<struct<
        segments: array<struct<impact: int, dimension: int, postings: array<int>>>,
        unread: array<double>>>
"""
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# A query stops scanning postings once at most this many candidates remain per result.
_RESCORED_PER_RESULT = 16

# Number of queries in a block that share a postings scan. This bounds accumulator memory.
_QUERY_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame, shard_size: int = 4096, impact_bits: int = 5
) -> DataFrame:
    """Index each `vec_id` and its integer `vector` in shards of about `shard_size` vectors.

    Each row is one shard, containing the exact vectors and their segments in descending impact
    order. Segments are grouped into `tiers`, one per power of two. A tier's `unread` field holds
    the residual norm of each vector after that tier. Rows with a null id, vector or component are
    dropped, and identical rows are deduplicated.
    """

    def index_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        exact_vectors = _to_padded_matrix(rows["vector"])
        residuals = exact_vectors.astype(np.float64)
        step = max(1.0, np.abs(residuals).max(initial=0) / (2**impact_bits - 1))
        impacts = np.rint(residuals / step).astype(np.int32)
        tiers = []
        for bit in reversed(range(impact_bits)):
            tier = np.where(np.abs(impacts) >> bit == 1, impacts, 0)
            residuals -= step * tier
            fields = {
                "segments": _build_segments(tier),
                "unread": [np.linalg.norm(residuals, axis=1)],
            }
            tiers.append(pa.record_batch(fields).to_struct_array())
        arrays = [
            rows["vec_id"].combine_chunks(),
            pa.array(exact_vectors.ravel()),
            pa.concat_arrays(tiers),
        ]
        ids, flat_vectors, tiers = map(_to_single_list_array, arrays)
        return pa.table(
            {
                "shard": key,
                "ids": ids,
                "vectors": flat_vectors,
                "step": [step],
                "tiers": tiers,
            }
        )

    vectors, _ = _partition_vectors(vectors, "shard", shard_size)
    return materialize(
        vectors.groupBy("shard").applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top `k` matches by inner product for each query.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. `queries` has the
    same schema and is cleaned the same way as the input to `build_index`. `skip_own` excludes
    vectors with the same id as the query. Ties go to the lower `vec_id`. If there are fewer than
    `k` vectors, all are returned. Shorter or empty vectors are zero-padded. Norms large enough to
    overflow a 64-bit score raise an error. Each task holds one shard and one query block at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        offsets = range(0, len(block) if len(shard) else 0, _QUERY_BATCH_SIZE)
        batches = (block.slice(offset, _QUERY_BATCH_SIZE) for offset in offsets)
        results = (
            top_k
            for batch in batches
            for top_k in _top_k_in_shard(shard, batch, k, skip_own)
        )
        columns = np.concatenate([np.zeros((3, 0), np.int64), *results], axis=1)
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    queries, num_blocks = _partition_vectors(queries, "block", block_size)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    shards = index.withColumn("block", _explode_range(num_blocks - 1)).groupBy(
        "shard", "block"
    )
    queries = queries.withColumn("shard", _explode_range(last_shard)).groupBy(
        "shard", "block"
    )
    matches = shards.cogroup(queries).applyInArrow(search_shard, _MATCH_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _partition_vectors(
    vectors: DataFrame, partition_col: str, size: int
) -> tuple[DataFrame, int]:
    """Hash valid, distinct vectors into partitions of about `size` rows.

    Return the vectors with `partition_col` added, and the number of partitions.
    """
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    vectors = vectors.dropna().filter(F.forall("vector", F.isnotnull)).distinct()
    vectors = materialize(vectors)
    num_partitions = max(1, math.ceil(vectors.count() / size))
    return (
        vectors.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _explode_range(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last)))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector or `min_width`, if larger."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_segments(impacts: np.ndarray) -> pa.Array:
    """Group nonzero entries into posting lists by impact and dimension, largest magnitude first."""
    rows, dimensions = np.int32(np.nonzero(impacts))
    values = impacts[rows, dimensions]
    order = np.lexsort((dimensions, values, -np.abs(values)))
    rows = rows[order]
    dimensions = dimensions[order]
    values = values[order]
    starts = np.flatnonzero(
        np.diff(values, prepend=0) | np.diff(dimensions, prepend=-1)
    )
    postings = pa.ListArray.from_arrays(np.r_[starts, len(rows)], rows)
    fields = {
        "impact": values[starts],
        "dimension": dimensions[starts],
        "postings": postings,
    }
    return _to_single_list_array(pa.record_batch(fields).to_struct_array())


def _top_k_in_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own: bool
) -> Iterator[np.ndarray]:
    """Yield the `query_id`, `vec_id` and `score` of the top-k matches for each query in `block`."""
    ids = shard["ids"][0].values.to_numpy()
    query_ids = block["vec_id"].to_numpy()
    vectors = shard["vectors"][0].values.to_numpy().reshape(len(ids), -1)
    queries = _to_padded_matrix(block["vector"], vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
        >= 2**63
    ):
        raise ValueError(
            "The vectors are so long that their scores might not fit 64 bits."
        )
    excluded = (ids[:, None] == query_ids) & skip_own
    for query_idx, candidates in find_top_k_candidates(shard, queries, excluded, k):
        scores = vectors[candidates] @ queries[query_idx]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        yield np.stack(
            [
                np.full(len(top_k), query_ids[query_idx]),
                ids[candidates[top_k]],
                scores[top_k],
            ]
        )


def find_top_k_candidates(
    shard: pa.Table, queries: np.ndarray, excluded: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and the top-k candidates left after score-at-a-time pruning."""
    tiers = shard["tiers"][0].values
    step = shard["step"][0].as_py()
    active = np.arange(len(queries))
    partial_scores = np.zeros(excluded.shape)
    for tier_number, tier in enumerate(tiers, 1):
        weights = np.ascontiguousarray(step * queries[active].T)
        impacts, dimensions, postings = tier["segments"].values.flatten()
        posting_lists = postings.to_numpy(zero_copy_only=False)
        for impact, dimension, rows in zip(
            impacts.to_numpy(), dimensions.to_numpy(), posting_lists
        ):
            partial_scores[rows] += impact * weights[dimension]

        # A tolerance of 1e-6 quantisation steps far exceeds the rounding error in the scores.
        residual_norms = tier["unread"].values.to_numpy() + step * 1e-6
        max_error = np.outer(residual_norms, np.linalg.norm(queries[active], axis=1))
        lower_bounds = np.where(excluded, -np.inf, partial_scores - max_error).T
        kth = max(len(partial_scores) - k, 0)
        is_candidate = (
            partial_scores + max_error >= np.partition(lower_bounds, kth)[:, kth]
        ) & ~excluded
        is_done = (is_candidate.sum(axis=0) <= _RESCORED_PER_RESULT * k) | (
            tier_number == len(tiers)
        )
        for query_idx, candidate_mask in zip(active[is_done], is_candidate.T[is_done]):
            yield query_idx, np.flatnonzero(candidate_mask)
        if is_done.all():
            return
        active = active[~is_done]
        partial_scores, excluded = (
            np.compress(~is_done, values, axis=1)
            for values in (partial_scores, excluded)
        )
