"""Token counting for a unigram tokenizer, with caching to avoid re-tokenizing repeated words.

A unigram tokenizer segments a pre-token into the pieces with the highest total log probability
(Kudo, "Subword regularization", 2018). The best score of a prefix doesn't depend on what follows,
so each task caches its distinct pre-tokens in a trie. Each node stores the forward score and token
count of its prefix, computed once for all pre-tokens that share it. Later occurrences of a
pre-token reuse the count at its final node. No text is shuffled.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator, Mapping

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import (
    select_with_passthrough,
    restore_passthrough,
    sanitize_text,
)

# The whitespace marker used in SentencePiece vocabularies.
_SPACE = "▁"
_PRE_TOKEN = re.compile(f"{_SPACE}+[^{_SPACE}]*")


def load_pieces(path: str) -> dict[str, float]:
    """Load the non-special pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities directly. BPE models only store integer rank scores, so
    their probabilities are derived from Zipf's law. Token counts then come from the best unigram
    segmentation over that vocabulary, and only approximate the counts from BPE merging.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(
    docs_df: DataFrame, piece_scores: Mapping[str, float], max_nodes: int = 1_000_000
) -> DataFrame:
    """Add `n_tokens`, the token count of the best segmentation of `text` under `piece_scores`.

    A pre-token is a run of spaces plus everything up to the next space. The text is prefixed with
    a space but not otherwise normalised. Out-of-vocabulary characters fall back to one token per
    UTF-8 byte. Ties between segmentations go to the longer final piece. Null or empty text has zero
    tokens, and duplicate rows are each counted. Each task resets its trie on reaching `max_nodes`
    nodes, which bounds memory use without affecting the counts.
    """
    broadcast_scores = docs_df.sparkSession.sparkContext.broadcast(dict(piece_scores))

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PreTokenTrie(broadcast_scores.value, max_nodes)
        for texts in batches:
            yield pa.array([trie.count(text.as_py()) for text in texts], pa.int64())

    return restore_passthrough(
        select_with_passthrough(
            docs_df, count_tokens_udf(sanitize_text("text")).alias("n_tokens")
        ),
        "n_tokens",
    )


class PreTokenTrie(dict):
    """Trie-backed cache of token counts by pre-token. A miss computes and stores the count."""

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int) -> None:
        # Index every suffix of every piece so that the backward search can stop early.
        suffixes = (
            piece[start:] for piece in piece_scores for start in range(len(piece))
        )
        self._endings = dict.fromkeys(suffixes, -math.inf) | dict(piece_scores)
        self._unknown_score = min(piece_scores.values(), default=0.0) - 10
        self._max_nodes = max_nodes
        self._reset()

    def count(self, text: str) -> int:
        pre_tokens = (
            _PRE_TOKEN.findall(_SPACE + text.replace(" ", _SPACE)) if text else ()
        )
        return sum(map(self.__getitem__, pre_tokens))

    @property
    def nodes(self) -> int:
        return len(self._scores)

    def _reset(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0]), array("q", [0])

    def __missing__(self, pre_token: str) -> int:
        if self.nodes >= self._max_nodes:
            self._reset()
        children, path, node = self._children, [0], 0
        for character in pre_token:
            edge_key = node << 21 | ord(character)
            node = children.get(edge_key)
            if node is None:
                node = children[edge_key] = self._add_node(pre_token, path)
            path.append(node)
        count = self[pre_token] = self._counts[node]
        return count

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Add the node that follows `path` using one Viterbi forward step, and return its id."""
        scores = self._scores
        suffix_scores = self._endings
        end = len(path)
        best_score = -math.inf
        prev_node = path[-1]
        added_tokens = 1
        if suffix_scores.get(pre_token[end - 1], -math.inf) == -math.inf:
            best_score = scores[prev_node] + self._unknown_score
            added_tokens = len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(pre_token[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                prev_node = path[start]
                added_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[prev_node] + added_tokens)
        return len(scores) - 1
