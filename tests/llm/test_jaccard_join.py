"""Tests for the n-gram Jaccard join, LSH banding and union-find, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    clashing_columns_preserved,
    documents,
    brute_force_similar_pairs,
    brute_force_components,
    prose,
    replace_words,
    table,
    with_clashing_columns,
)
from wardlake.llm.banding import Banding, choose_banding
from wardlake.llm.jaccard_join import (
    NgramSimilarity,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_documents,
)
from wardlake.llm.shingles import band_hashes, shingle_sets
from wardlake.llm.union_find import find_roots


def ngrams(text):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


@pytest.fixture(scope="module")
def texts():
    rng, base = random.Random(0), prose("base", 150)
    variants = [
        replace_words(base, rng.sample(range(150), rng.randint(0, 5)))
        for _ in range(90)
    ]
    chain_words = prose("chain", 400).split()
    boundary_words = prose("edge", 104).split()
    corpus = [
        *variants,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(boundary_words[:length]) for length in (104, 84, 67)),
        *(prose(n, 60) + " " + prose("shared passage", 60) for n in range(30)),
        *[base] * 20,
        base.upper().replace(" ", " \n "),
        *(
            None,
            None,
            "",
            " \n",
            "short one",
            "Short  one",
            "short two",
            "a b c d e",
            "ab c d e",
        ),
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus))


@pytest.mark.parametrize("block_size", [1_000_000, 15_000])
def test_clusters_and_degrees_match_brute_force(spark, texts, block_size):
    edges = brute_force_similar_pairs(
        {doc_id: ngrams(text) for doc_id, text in texts.items()}, 0.8
    )
    roots = brute_force_components(texts, edges)
    degrees = Counter(node for edge in edges for node in edge)
    similarity = NgramSimilarity(block_size=block_size)
    clusters_df = cluster_documents(documents(spark, texts.items()), similarity)
    assert to_multiset(clusters_df) == Counter(
        (doc_id, roots[doc_id], degrees[doc_id]) for doc_id in texts
    )
    deduped_df = drop_near_duplicates(documents(spark, texts.items()), similarity)
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in set(roots.values())
    )


def test_similar_pairs_of_distinct_ngram_sets_match_brute_force(spark, texts):
    min_id_by_ngrams = {
        ngrams(text): doc_id for doc_id, text in reversed(texts.items())
    }
    expected_pairs = brute_force_similar_pairs(
        {n: ngrams(texts[n]) for n in sorted(min_id_by_ngrams.values())}, 0.8
    )
    assert 0.8 in expected_pairs.values()
    pairs_df = find_similar_pairs(documents(spark, texts.items()))
    assert to_multiset(pairs_df) == Counter(
        (*pair, jaccard) for pair, jaccard in expected_pairs.items()
    )


def test_keeps_one_row_per_cluster(spark):
    text, long_text = prose(1, 50), prose(2, 60_000)
    expected_rows = [
        (None, text),
        (2, long_text),
        (4, "twice"),
        (4, "same id"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicate_rows = [
        (1, text),
        (3, replace_words(long_text, {59_000})),
        (4, "twice"),
        (5, None),
    ]
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicate_rows + expected_rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(
        expected_rows
    )
    assert clashing_columns_preserved(deduped_rows)


def test_handles_empty_input_and_blank_text(spark):
    assert cluster_documents(documents(spark, [])).count() == 0
    clusters_df = cluster_documents(documents(spark, [(1, None), (2, " ")]))
    assert to_multiset(clusters_df) == Counter([(1, 1, 0), (2, 2, 0)])


def test_banding_uses_longest_bands_that_meet_target_recall():
    assert choose_banding(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 and Banding(27, 7).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="can't reach"):
        choose_banding(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    full_texts = [prose(n, 104) for n in range(500)]
    prefixes = [" ".join(text.split()[:84]) for text in full_texts]
    ngram_sets = shingle_sets(pa.array(full_texts + prefixes), 5)
    end_offsets = np.cumsum([len(ngram_set) for ngram_set in ngram_sets])
    bands = band_hashes(
        np.concatenate(ngram_sets),
        np.r_[0, end_offsets[:-1]],
        end_offsets,
        Banding(31, 6),
    )
    assert (bands[:500] == bands[500:]).mean() == pytest.approx(0.8**6, abs=0.015)


def test_union_find_matches_brute_force_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    edges += [(n, n + 1) for n in range(1000, 1060)] + [
        (n, 3000) for n in range(2000, 2100)
    ]
    expected_roots = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_roots(table(spark, [*edges, (5, None)], a=pa.int64(), b=pa.int64()))
    assert to_multiset(roots_df) == Counter(
        (node, root) for node, root in expected_roots.items() if node != root
    )
