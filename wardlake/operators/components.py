"""Connected components by iterative graph contraction.

Each iteration merges every node into the neighbour with the lowest hash and rewrites the edges to
connect the merged nodes. The graph shrinks by a constant factor in expectation, regardless of its
diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Once the
remaining graph is small enough, it is solved in a single task instead of in further iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.relational import prepare_skew_join_lookup
from wardlake.runtime import materialize
from wardlake.settings import TASK_GRAPH_EDGES


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `component` (the lowest id in it), given undirected edges (`a`, `b`).

    To include an isolated node, pass it as a self-loop.
    """
    max_task_edges = TASK_GRAPH_EDGES.get(raw_edges_df.sparkSession)
    edges_df = materialize(_normalize_edges(raw_edges_df))
    contractions = []
    while not contractions or edges_df.count() > max_task_edges:
        contractions.append(
            materialize(_choose_leaders(edges_df, seed=len(contractions)))
        )
        edges_df = materialize(_contract_edges(edges_df, contractions[-1]))

    # Resolve leaders from the smallest graph back to the original so only the last join is large.
    leaders_df = _solve_in_single_task(edges_df)
    for contraction_df in reversed(contractions):
        roots_df = leaders_df.toDF("leader", "root")
        leaders_df = contraction_df.join(roots_df, "leader", "left").select(
            "node", F.coalesce("root", "leader").alias("leader")
        )
    leaders_df = materialize(leaders_df)
    component_ids_df = leaders_df.groupBy("leader").agg(
        F.min("node").alias("component")
    )
    return leaders_df.join(prepare_skew_join_lookup(component_ids_df), "leader").drop(
        "leader"
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("candidate"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("candidate", "hash").alias("leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = edges_df.withColumnRenamed(endpoint, "node").join(
            leaders_df.toDF("node", endpoint), "node"
        )
        edges_df = edges_df.drop("node")
    return _normalize_edges(edges_df.filter(F.col("a") != F.col("b")))


def _solve_in_single_task(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's leader. The caller must check the graph fits in one task."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        edges = edges.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            edges = parent[edges]
        yield pa.record_batch({"node": nodes, "leader": nodes[parent]})

    return edges_df.coalesce(1).mapInArrow(
        label_components, "node bigint, leader bigint"
    )
