"""Tests for fuzzy line deduplication, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    to_multiset,
    clashing_columns_preserved,
    documents,
    brute_force_similar_pairs,
    brute_force_components,
    prose,
    replace_words,
    with_clashing_columns,
)
from wardlake.llm.line_dedup import LineSimilarity, dedup_lines

SHINGLE_SIZE = LineSimilarity().shingle

pytestmark = pytest.mark.parametrize("native", [False, True])


def shingles(line):
    return {
        line[n : n + SHINGLE_SIZE]
        for n in range(max(len(line) - SHINGLE_SIZE + 1, bool(line)))
    }


def brute_force_dedup(texts):
    lines_by_doc = [text.split("\n") for text in texts]
    lines = {
        (d, n): line
        for d, doc_lines in enumerate(lines_by_doc)
        for n, line in enumerate(doc_lines)
    }
    edges = brute_force_similar_pairs(
        {position: shingles(line.strip()) for position, line in lines.items()}, 0.8
    )
    first_positions = sorted(set(brute_force_components(lines, edges).values()))
    return [
        "\n".join(lines[position] for position in first_positions if position[0] == d)
        for d in range(len(texts))
    ]


def test_dedup_matches_brute_force(spark, native):
    rng = random.Random(0)
    chain_text = prose("chain", 300)
    lines = [chain_text[start : start + 200] for start in range(0, 600, 15)]
    for num_words in (8, 15, 30, 90):
        edits = (
            rng.sample(range(num_words), rng.randint(0, 1 + num_words // 9))
            for _ in range(60)
        )
        lines += [replace_words(prose(num_words, num_words), edit) for edit in edits]
    lines += [prose(n, 12) for n in range(100, 160)] + [
        "Home",
        "Home",
        "Homes",
        "",
        " ",
        "",
    ]
    lines += [f"{prose('loop', 5)} " * repeats + "end" for repeats in (2, 3, 40)]
    lines += ["=" * 20, "=" * 900]
    lines += [
        "".join(map(chr, range(0x1F600, 0x1F600 + length))) for length in (40, 42, 20)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::40]) for start in range(40)]

    high_recall_config = LineSimilarity(recall=0.99999, max_hashes=96)
    deduped_df = dedup_lines(
        documents(spark, enumerate(texts)), high_recall_config, native
    )
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        enumerate(brute_force_dedup(texts))
    )


def test_meets_target_recall_at_similarity_threshold(spark, native):
    def make_line_pair(seed, num_shared, num_total):
        line = prose(seed, num_total).replace(" ", "_")
        return f"{line[: num_total + SHINGLE_SIZE - 1]}\n{line[: num_shared + SHINGLE_SIZE - 1]}"

    shingle_counts = [(8, 10), (40, 50), (480, 600), (39, 50)]
    docs = documents(
        spark, [(n, make_line_pair(n, *shingle_counts[n % 4])) for n in range(4000)]
    )
    deduped_rows = dedup_lines(docs, native=native).filter("n_removed = 1").collect()
    removed_counts = Counter(row.doc_id % 4 for row in deduped_rows)
    assert (
        min(removed_counts[0], removed_counts[1], removed_counts[2]) >= 980
        and removed_counts[3] == 0
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, native):
    long_text = prose("long", 30_000)
    cases = [
        (None, "first of all\n\nfirst of all", "first of all\n", 3, 1),
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, "  first of all\r\n", "", 2, 1),
        *[(4, "a repeated row\nok\nok", "a repeated row\nok", 3, 1)] * 2,
        (4, "the same id", "the same id", 1, 0),
        (5, long_text, long_text, 1, 0),
        (6, replace_words(long_text, {29_000}), "", 1, 1),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    rows = dedup_lines(docs, native=native).collect()
    actual = Counter((row.doc_id, row.text, row.n_lines, row.n_removed) for row in rows)
    assert actual == Counter((doc_id, *expected) for doc_id, _, *expected in cases)
    assert clashing_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows, native):
    deduped_df = dedup_lines(documents(spark, rows), native=native)
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(rows)
