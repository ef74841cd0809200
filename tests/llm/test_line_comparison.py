"""Tests for exact line comparison, checked against Python set operations."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import prose, replace_words
from tests.llm.test_line_dedup import SHINGLE_SIZE, shingles
from wardlake.llm import line_shingles_native
from wardlake.llm.line_dedup import _find_cross_component_edges


def test_pivot_diff_counts_distinct_shingles(spark):
    line = prose("line", 40)
    texts = [
        "a",
        "=" * 90,
        "é😀" * 40,
        line,
        f"{line} {line}",
        replace_words(line, {0, 20}),
    ]
    pairs = [(text, pivot_text) for text in texts for pivot_text in texts]
    pairs_df = spark.createDataFrame(pairs, "line string, pivot_line string")
    result_rows = line_shingles_native.compare(pairs_df, SHINGLE_SIZE).collect()
    assert len(result_rows) == len(pairs)
    for row in result_rows:
        line_shingles = shingles(row.line)
        pivot_shingles = shingles(row.pivot_line)
        assert (len(row.added), len(row.missing)) == (
            len(line_shingles - pivot_shingles),
            len(pivot_shingles - line_shingles),
        )
        assert row.pivot_size == len(pivot_shingles)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_all_edges_between_lines_sharing_a_pivot(spark, threshold):
    rng = random.Random(0)
    pivot_shingles = set(range(100, 106))
    rows, shingle_sets = [], []
    for node in range(200):
        added = rng.sample(range(-5, 5), rng.randint(0, 10))
        missing = rng.sample(sorted(pivot_shingles), rng.randint(0, 3))
        rows.append(
            (-1, node, node, False, 1, 1, 1, len(pivot_shingles), added, missing)
        )
        shingle_sets.append(pivot_shingles.difference(missing).union(added))
    schema = """
        pivot long, node long, root long, inside boolean, slices long, open_slices long,
        bands long, pivot_size int, added array<long>, missing array<long>
    """
    pairs = combinations(enumerate(shingle_sets), 2)
    similarities = {(m, n): len(a & b) / len(a | b) for (m, a), (n, b) in pairs}
    assert threshold in similarities.values()
    edges = _find_cross_component_edges(
        spark.createDataFrame(rows, schema), threshold
    ).collect()
    assert sorted(edges) == [
        pair for pair, jaccard in similarities.items() if jaccard >= threshold
    ]
