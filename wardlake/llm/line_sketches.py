"""b-bit MinHash sketches: a few bits per signature value, enough to filter out unrelated lines."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.llm.banding import Banding
from wardlake.llm.shingles import mix64

_BITS_PER_VALUE = 5
_VALUES_PER_WORD = 64 // _BITS_PER_VALUE

# Probability that the sketch filter rejects a pair of lines exactly at the similarity threshold.
_FALSE_NEGATIVE_RATE = 1e-9


def words(banding: Banding) -> list[str]:
    """Return the names of the 64-bit columns that hold a sketch."""
    return [f"sketch_{n}" for n in range(math.ceil(banding.hashes / _VALUES_PER_WORD))]


def from_columns(minhash_cols: Sequence[str], banding: Banding) -> list[Column]:
    """Build the sketch columns from the signature stored in `minhash_cols`."""

    def pack_word(n: int) -> Column:
        indexed_cols = enumerate(
            minhash_cols[n * _VALUES_PER_WORD : (n + 1) * _VALUES_PER_WORD]
        )
        fields = (
            f"((xxhash64({name}) & {2**_BITS_PER_VALUE - 1}) << {_BITS_PER_VALUE * i})"
            for i, name in indexed_cols
        )
        return F.expr(" | ".join(fields))

    return [pack_word(n).alias(name) for n, name in enumerate(words(banding))]


def from_matrix(minhashes: np.ndarray, banding: Banding) -> dict[str, np.ndarray]:
    """Build sketches from the signatures returned by `shingles.min_hashes`."""
    fields = mix64(minhashes.reshape(banding.hashes, -1).astype(np.uint64)) >> (
        64 - _BITS_PER_VALUE
    )
    fields <<= (
        _BITS_PER_VALUE
        * (np.arange(banding.hashes, dtype=np.uint64) % _VALUES_PER_WORD)[:, None]
    )
    packed = np.bitwise_or.reduceat(fields, range(0, banding.hashes, _VALUES_PER_WORD))
    return dict(zip(words(banding), packed.view(np.int64)))


def hamming_distance(banding: Banding) -> Column:
    """Count the values that differ between two sketches, in columns suffixed `_a` and `_b`."""
    low_bit_mask = sum(1 << _BITS_PER_VALUE * i for i in range(_VALUES_PER_WORD))

    def count_mismatches(word: str) -> Column:
        folded_xor = " | ".join(
            f"(({word}_a ^ {word}_b) >> {bit})" for bit in range(_BITS_PER_VALUE)
        )
        return F.expr(f"bit_count(({folded_xor}) & {low_bit_mask}L)")

    return sum(map(count_mismatches, words(banding)))


def max_hamming_distance(banding: Banding, threshold: float) -> int:
    """Return the `hamming_distance` cutoff for lines in the same bucket.

    Similar lines exceed it with probability at most `_FALSE_NEGATIVE_RATE`.
    """
    trials = banding.hashes - banding.rows
    tail_prob = 0.0
    for distance in range(trials, 0, -1):
        tail_prob += (
            math.comb(trials, distance)
            * (1 - threshold) ** distance
            * threshold ** (trials - distance)
        )
        if tail_prob > _FALSE_NEGATIVE_RATE:
            return distance
    return 0
