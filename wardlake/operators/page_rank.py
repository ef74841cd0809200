"""Weighted PageRank by power iteration. Scores of dangling nodes are redistributed to all nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.runtime import drop_scratch_table, materialize
from wardlake.settings import TASK_GRAPH_EDGES


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute PageRank over edges with `source`, `target` and an integer `weight`.

    Returns `node`, `in_weight` and `score`. Scores sum to 1, with a total error of at most
    `tolerance`. Small graphs run in a single task to avoid the overhead of a Spark job per
    iteration; larger graphs use distributed joins.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    max_iterations = math.ceil(math.log(tolerance / 2, damping))
    edges = materialize(edges.select("source", "target", "weight"))
    if edges.count() <= TASK_GRAPH_EDGES.get(edges.sparkSession):
        return _iterate_in_single_task(edges, damping, max_iterations)
    return _iterate_by_joins(edges, damping, max_iterations, tolerance)


def _iterate_in_single_task(
    edges: DataFrame, damping: float, num_iterations: int
) -> DataFrame:
    def compute_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_arrays = [np.column_stack(batch.columns) for batch in batches]
        if not batch_arrays:
            return
        edge_array = np.concatenate(batch_arrays)
        nodes, endpoint_indices = np.unique(edge_array[:, :2], return_inverse=True)
        (source, target), weight, num_nodes = (
            endpoint_indices.reshape(-1, 2).T,
            edge_array[:, 2],
            len(nodes),
        )
        transition_prob = weight / np.bincount(source, weight, num_nodes)[source]
        score = np.full(num_nodes, 1 / num_nodes)
        for _ in range(num_iterations):
            contributions = damping * np.bincount(
                target, score[source] * transition_prob, num_nodes
            )
            score = contributions + (1 - contributions.sum()) / num_nodes
        in_weight = np.bincount(target, weight, num_nodes).astype(np.int64)
        yield pa.record_batch({"node": nodes, "in_weight": in_weight, "score": score})

    return edges.coalesce(1).mapInArrow(
        compute_ranks, "node bigint, in_weight bigint, score double"
    )


def _iterate_by_joins(
    edges: DataFrame, damping: float, max_iterations: int, tolerance: float
) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("got").alias("in_weight"), F.sum("sent").alias("out_weight")
        )
    )
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("out_weight") == 0)
    ).first()
    ranks = materialize(nodes.withColumn("score", F.lit(1 / num_nodes)))
    dangling_mass = num_dangling / num_nodes
    for _ in range(max_iterations):
        contributions = (
            edges.join(ranks.withColumnRenamed("node", "source"), "source")
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.sum(F.col("score") * F.col("weight") / F.col("out_weight")).alias(
                    "inflow"
                )
            )
        )
        score = (
            1 - damping + damping * dangling_mass
        ) / num_nodes + damping * F.coalesce("inflow", F.lit(0))
        updated_ranks = ranks.join(contributions, "node", "left").select(
            *nodes.columns,
            score.alias("score"),
            F.abs(score - F.col("score")).alias("change"),
        )
        previous_ranks = ranks
        ranks = materialize(updated_ranks)
        drop_scratch_table(previous_ranks)
        dangling_score = F.when(F.col("out_weight") == 0, F.col("score")).otherwise(0)
        l1_delta, dangling_mass = ranks.agg(
            F.sum("change"), F.sum(dangling_score)
        ).first()
        if l1_delta * damping / (1 - damping) <= tolerance:
            break
    return ranks.select("node", "in_weight", "score")
