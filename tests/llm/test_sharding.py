"""Tests for uniformly shuffling rows into shards of exact sizes."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from tests.llm.corpora import (
    clashing_columns_preserved,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from wardlake.llm.sharding import sample_transfer_matrix, shuffle_into_shards


def expected_slots(num_rows, num_shards):
    sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    return [(shard, slot) for shard, size in enumerate(sizes) for slot in range(size)]


def test_transfer_matrix_is_hypergeometric():
    rng = np.random.default_rng(1)
    draws = [
        sample_transfer_matrix(np.array([5, 7]), np.array([4, 8]), rng)[0, 0]
        for _ in range(8000)
    ]
    expected = [comb(4, n) * comb(8, 5 - n) / comb(12, 5) for n in range(5)]
    assert np.bincount(draws) / len(draws) == pytest.approx(expected, abs=0.02)


def test_transfer_matrix_preserves_marginals_for_trillions_of_rows():
    source_sizes = np.array([3 * 10**12, 0, 1, 10**12 - 1])
    target_sizes = np.full(8, 5 * 10**11)
    matrix = sample_transfer_matrix(
        source_sizes, target_sizes, np.random.default_rng(2)
    )
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()
    assert matrix.min() >= 0


@pytest.mark.parametrize(
    ("rows", "partitions", "shards", "max_cells"),
    [
        (1003, 5, 24, 999),
        (1003, 20, 3, 999),
        (1003, 20, 3, 16),
        (5, 8, 24, 999),
        (0, 2, 4, 999),
    ],
)
def test_assigns_each_row_exactly_one_slot(spark, rows, partitions, shards, max_cells):
    df = spark.range(rows, numPartitions=partitions)
    sharded_rows = shuffle_into_shards(df, shards, max_cells=max_cells).collect()
    assert [(row.shard, row.slot) for row in sharded_rows] == expected_slots(
        rows, shards
    )
    assert sorted(row.id for row in sharded_rows) == list(range(rows))


def test_output_order_is_independent_of_input_order(spark):
    df = spark.range(40_000, numPartitions=10)
    shuffled_ids = np.array([row.id for row in shuffle_into_shards(df, 4).collect()])
    bin_counts = np.histogram2d(shuffled_ids, np.arange(len(shuffled_ids)), bins=20)[0]
    assert 270 < ((bin_counts - 100) ** 2 / 100).sum() < 460
    assert (np.diff(shuffled_ids) > 0).mean() == pytest.approx(0.5, abs=0.01)


def test_shuffle_is_deterministic_for_a_given_seed(spark):
    df = spark.range(300, numPartitions=4)
    sharded_df = shuffle_into_shards(df, 5)
    baseline = sharded_df.collect()
    assert sharded_df.filter("id >= 100").collect() == [
        row for row in baseline if row.id >= 100
    ]
    assert shuffle_into_shards(df, 5).collect() == baseline
    assert shuffle_into_shards(df, 5, seed=-1).collect() != baseline


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [(None, None), (1, ""), (2, "long " * 200_000), *[(3, "again")] * 45]
    sharded_rows = shuffle_into_shards(
        with_clashing_columns(documents(spark, rows)), 4
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert [(row.shard, row.slot) for row in sharded_rows] == expected_slots(48, 4)
    assert clashing_columns_preserved(sharded_rows)


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(shuffle_into_shards(spark.range(100), 3))
    assert plan.count("Exchange ") - plan.count("BroadcastExchange ") == 1
    assert "Python" not in plan and "Arrow" not in plan
