"""Tests comparing both execution strategies of the skew-safe operators with brute-force results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import bfs_connected_components, solve_page_rank
from tests.support import to_multiset, configured, get_final_plan, to_tuples
from wardlake import settings
from wardlake.operators.components import connected_components
from wardlake.operators.nesting import (
    assemble_documents,
    select_parent_rows,
    nest_children,
    unwind,
)
from wardlake.operators.numbering import number_rows
from wardlake.operators.page_rank import page_rank
from wardlake.operators.relational import prepare_skew_join_lookup

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def generate_skewed_rows(num_rows=600):
    """Generate (key, place, value) rows in random order, with two hot keys and mostly null values."""
    choice = random.Random(2).choice
    keys = [None] * 8 + [1] * 12 + list(range(2, 9))
    values = [None] * 90 + [-3, 5, 8]
    rows = [
        (choice(keys), position * 7, choice(values)) for position in range(num_rows)
    ]
    return random.Random(3).sample(rows, num_rows)


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(
        generate_skewed_rows(), "key bigint, place bigint, value bigint"
    ).cache()


def test_row_numbers_are_consecutive_and_skip_excluded_rows(spark, skewed):
    with configured(spark, MANY_PARTITIONS):
        numbered_df = number_rows(
            skewed, ["place"], "n", start=2**40, only=F.col("key").isNotNull()
        )
    counter = itertools.count(2**40)
    sorted_rows = sorted(generate_skewed_rows(), key=lambda row: row[1])
    assert to_multiset(numbered_df) == to_multiset(
        [(*r, None if r[0] is None else next(counter)) for r in sorted_rows]
    )


@pytest.mark.parametrize(
    ("limit", "part_entries"), [(20, None), (10_000, None), (10_000, 20)]
)
def test_nesting_preserves_all_entries_in_order(spark, skewed, limit, part_entries):
    parents_df = spark.createDataFrame(
        [(1, "hot"), (2, None), (99, "idle")], ["key", "name"]
    )
    with configured(
        spark, {settings.SORTED_ENTRIES: limit, settings.HOT_GROUP_ROWS: 5}
    ):
        nested_df = nest_children(
            parents_df, skewed, "key", ["place"], F.col("place"), "places", part_entries
        )
    expected = [
        (
            key,
            name,
            sorted(
                position
                for parent_key, position, _ in generate_skewed_rows()
                if parent_key == key
            ),
        )
        for key, name in to_tuples(parents_df)
    ]
    expected_entries = [
        (key, n, position)
        for key, _, positions in expected
        for n, position in enumerate(positions, 1)
    ]
    if part_entries:
        assert max(len(row.places) for row in nested_df.collect()) == part_entries
    else:
        assert to_multiset(nested_df) == to_multiset(expected)
    assert to_multiset(assemble_documents(nested_df, "places")) == to_multiset(expected)
    assert to_multiset(
        select_parent_rows(nested_df).select("key", "name")
    ) == to_multiset(parents_df)
    assert to_multiset(
        unwind(nested_df, "places").select("key", "entry_no", "entry")
    ) == to_multiset(expected_entries)


@pytest.mark.parametrize("task_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, task_edges):
    node_ids = random.Random(5).sample(range(-(2**61), 2**61), 300)
    edges = [
        *zip(node_ids[:149], node_ids[1:150]),
        *((node_ids[150], leaf) for leaf in node_ids[151:250]),
        *((node, node) for node in node_ids[240:]),
        (node_ids[1], node_ids[0]),
    ]
    with configured(spark, {settings.TASK_GRAPH_EDGES: task_edges}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    assert to_multiset(components_df) == to_multiset(
        list(bfs_connected_components(edges).items())
    )


@pytest.mark.parametrize(("task_edges", "damping"), [(0, 0.3), (10_000, 0.85)])
def test_page_rank_matches_reference_solution(spark, task_edges, damping):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 5), (3, 1, 2), (3, 4, 1), (2**60, 1, 1)]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    with configured(spark, {settings.TASK_GRAPH_EDGES: task_edges}):
        ranks = page_rank(edges_df, damping, tolerance=1e-5).collect()
    assert {row.node: row.in_weight for row in ranks} == {
        1: 4,
        2: 3,
        3: 5,
        4: 1,
        2**60: 0,
    }
    expected = solve_page_rank(edges, damping)
    assert {row.node: row.score for row in ranks} == pytest.approx(expected, abs=1e-5)


def test_lookup_join_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.greatest(F.hash("id"), F.lit(0))
    )
    simulated_large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
    }
    with configured(spark, simulated_large_data_conf):
        joined_df = skewed_df.join(
            prepare_skew_join_lookup(skewed_df.groupBy("key").count()), "key", "left"
        )
        assert "skew=true" in get_final_plan(joined_df)
