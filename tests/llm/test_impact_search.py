"""Tests for the impact-ordered index, checked against brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import to_multiset, table, with_clashing_columns
from tests.support import run_reference_query, to_tuples
from wardlake.llm.impact_search import build_index, find_top_k_candidates, search
from wardlake.llm.jobs import nearest_embeddings


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(rows, queries, k):
    results = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        )
    return results


@pytest.mark.parametrize(("shard_size", "impact_bits"), [(4096, 5), (150, 5), (700, 1)])
def test_search_matches_brute_force(spark, shard_size, impact_bits):
    vectors = np.random.default_rng(0).normal(0, 40, (1200, 16)).astype(int).tolist()
    vectors += [vectors[0]] * 400 + [[0] * 16, [], [7], [10**6] * 20, [-(10**6)] * 3]
    rows = list(enumerate(vectors))
    queries = rows[::40] + rows[-5:]
    index = build_index(make_vectors_df(spark, rows), shard_size, impact_bits)
    result_df = search(
        index, make_vectors_df(spark, queries), 5, skip_own=True, block_size=20
    )
    assert to_multiset(result_df) == brute_force_top_k(rows, dict(queries).items(), 5)


def test_segments_are_sorted_by_descending_impact_and_prune_candidates(spark):
    vectors = np.random.default_rng(1).normal(0, 32, (3000, 64)).astype(int)
    shard = build_index(make_vectors_df(spark, enumerate(vectors.tolist()))).toArrow()
    tiers = shard["tiers"][0].as_py()
    impacts = [abs(segment["impact"]) for tier in tiers for segment in tier["segments"]]
    assert impacts == sorted(impacts, reverse=True) and (impacts[0], impacts[-1]) == (
        31,
        1,
    )
    candidates = dict(
        find_top_k_candidates(shard, vectors[:50], np.zeros((3000, 50), bool), 5)
    )
    assert len(candidates) == 50 and max(map(len, candidates.values())) < 150


def test_job_matches_reference_query(spark, samples):
    sf_dir = str(samples / "sf0.1")
    expected = to_tuples(run_reference_query("nearest_embeddings", sf_dir))
    assert to_multiset(nearest_embeddings(spark, sf_dir)) == Counter(expected)


def test_handles_invalid_and_duplicate_embeddings(spark, tmp_path):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [0.25, 0.999]),
        (2, [0.25, 0.999]),
        (-50, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (50, None),
        (100, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 0.0]),
    ]
    rows = [*valid_rows, valid_rows[1], *invalid_rows, (None, [1.0, 1.0])]
    df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    with_clashing_columns(df).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = nearest_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(to_multiset(result_df).elements()) == [
        (-50, 1, 1, -16384),
        (-50, 2, 2, -16384),
        (-50, 3, 0, -32768),
        (0, 1, 1, 7937),
        (0, 2, 2, 7937),
        (0, 3, -50, -32768),
    ]


def test_handles_empty_and_single_vector_inputs(spark):
    single_df, empty_df, empty_vector_df = (
        make_vectors_df(spark, rows) for rows in ([(1, [2])], [], [(2, [])])
    )
    assert search(build_index(empty_df), single_df, 3).count() == 0
    assert search(build_index(single_df), empty_df, 3).count() == 0
    assert search(build_index(single_df), single_df, 3, skip_own=True).count() == 0
    assert to_multiset(search(build_index(single_df), single_df, 3)) == {
        (1, 1, 1, 4): 1
    }
    assert to_multiset(search(build_index(empty_vector_df), single_df, 3)) == {
        (1, 1, 2, 0): 1
    }


def test_raises_when_scores_could_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="might not fit 64 bits"):
        search(build_index(large_values_df), large_values_df, 1).collect()
