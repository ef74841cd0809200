"""Tests for Unigram token counts, checked against a reference tokenizer with the same vocabulary."""

import os
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from wardlake.llm.token_counts import PreTokenTrie, count_tokens, load_pieces


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


@pytest.fixture(scope="module")
def count_by_tokenizing(pieces):
    min_score = min(pieces.values())
    special_pieces = [
        (name, min_score)
        for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram([*special_pieces, *pieces.items()], 0, byte_fallback=True)
    )
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", "▁"))) if text else 0
    )


@pytest.mark.parametrize("max_nodes", [1_000_000, 50])
def test_counts_match_reference_tokenizer(
    spark, pieces, count_by_tokenizing, max_nodes
):
    texts = [
        *(prose(n, 200) for n in range(20)),
        "The internationalization of international internships.",
        "  two   runs of spaces, a\ttab\nand a line ",
        "日本語 \U0001f9ec\U0010fffd \0 naïve",
        *(None, "", " ", "x" * 50_000, prose("long", 40_000)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = with_clashing_columns(documents(spark, rows))
    result_rows = count_tokens(docs, pieces, max_nodes).collect()
    expected = Counter((doc_id, count_by_tokenizing(text)) for doc_id, text in rows)
    assert Counter((row.doc_id, row.n_tokens) for row in result_rows) == expected
    assert clashing_columns_preserved(result_rows)


def test_segmentation_maximizes_score_and_prefers_longer_piece_on_ties():
    char_pieces = {"▁": -1.0, "a": -1.0, "b": -1.0}
    assert PreTokenTrie(char_pieces | {"ab": -2.5}, 100).count("ab") == 3
    assert PreTokenTrie(char_pieces | {"ab": -2.0}, 100).count("ab") == 2
    assert PreTokenTrie(char_pieces, 100).count("aé") == 4


def test_shared_prefix_is_scored_once(pieces):
    trie = PreTokenTrie(pieces, 100)
    trie.count("token tokens token tokenize to")
    assert trie.nodes == 1 + len("▁token") + len("s") + len("ize")


def test_handles_empty_input(spark, pieces):
    assert count_tokens(documents(spark, []), pieces).collect() == []
