"""Union-find over an edge DataFrame, implemented using only joins and aggregations.

Each iteration attaches every root to its lowest neighbour (union), compresses the resulting paths
by pointer jumping (find), and rewrites the edges to connect the new roots. Any root with edges is
merged within two iterations, so the iteration count is logarithmic and the graph shrinks each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.runtime import materialize_and_clean_up, materialize


def find_roots(raw_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the lowest id in its component, given edges (`a`, `b`).

    Root nodes get no row of their own. Duplicate edges, self-loops and edges with a null endpoint
    are ignored.
    """

    def run_union_find() -> DataFrame:
        edges_df = materialize(_normalize_edges(raw_edges_df))
        roots_df = edges_df.limit(0).toDF("node", "root")
        parent_dfs = []
        while not edges_df.isEmpty():
            parent_dfs.append(
                _compress_paths(
                    edges_df.groupBy("b").agg(F.min("a")).toDF("node", "root")
                )
            )
            edges_df = materialize(
                _normalize_edges(
                    replace_with_root(
                        replace_with_root(edges_df, parent_dfs[-1], "a"),
                        parent_dfs[-1],
                        "b",
                    )
                )
            )
        # Resolve roots from the smallest graph back to the original so only the last join is large.
        for parents_df in reversed(parent_dfs):
            roots_df = replace_with_root(parents_df, roots_df, "root").unionByName(
                roots_df
            )
        return roots_df

    return materialize_and_clean_up(raw_edges_df.sparkSession, run_union_find)


def replace_with_root(df: DataFrame, roots_df: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in `node_col` with its root, using the mapping from `find_roots`."""
    joined_df = df.join(roots_df.toDF(node_col, "found_root"), node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("found_root", node_col)).select(
        *df.columns
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point every node of a forest directly at its root."""
    parents_df = materialize(parents_df)
    while True:
        compressed_df = replace_with_root(parents_df, parents_df, "root").withColumn(
            "before", F.col("root")
        )
        compressed_df = materialize(
            replace_with_root(compressed_df, parents_df, "root")
        )
        parents_df = compressed_df.drop("before")
        if compressed_df.filter(F.col("root") != F.col("before")).isEmpty():
            return parents_df
