"""Hashed word shingles and MinHash LSH bands for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wardlake.llm.banding import Banding
from wardlake.llm.batches import distinct, split_words

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `size`-word shingles.

    A text with fewer than `size` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad between texts so that a short text's shingle doesn't include words from the next.
    padded_hashes = np.zeros(len(words.codes) + size * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.codes)) + size * words.rows] = word_hashes[
        words.codes
    ]
    shingle_hashes = np.zeros(len(padded_hashes) - size + 1, np.uint64)
    for offset in range(size):
        shingle_hashes = mix64(
            shingle_hashes + padded_hashes[offset : offset + len(shingle_hashes)]
        )

    word_counts = np.bincount(words.rows, minlength=len(texts))
    starts = np.cumsum(word_counts + size) - word_counts - size
    ends = starts + np.maximum(word_counts - size + 1, word_counts > 0)
    return [distinct(shingle_hashes[start:end]) for start, end in zip(starts, ends)]


def band_hashes(
    shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    banding: Banding,
    seed: int = 0,
) -> np.ndarray:
    """Return a matrix of MinHash band hashes, with one row per range of `shingles`."""
    return hash_bands(min_hashes(shingles, starts, ends, banding, seed))


def min_hashes(
    shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    banding: Banding,
    seed: int = 0,
) -> np.ndarray:
    """Compute MinHash signatures for ranges of `shingles`, with shape (bands, rows, ranges)."""
    shingles = np.append(shingles >> 32, np.uint64(0)).astype(np.uint32)
    bounds = np.column_stack([starts, ends]).ravel()
    # The hashes are already well mixed, so a random odd multiplier serves as a permutation.
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=banding, dtype=np.uint32) | 1
    )
    permuted = np.empty_like(shingles)
    signatures = np.empty((*banding, len(bounds)), np.uint32)
    for index, multiplier in np.ndenumerate(multipliers):
        np.multiply(shingles, multiplier, out=permuted)
        np.minimum.reduceat(permuted, bounds, out=signatures[index])
    return signatures[:, :, ::2]


def hash_bands(signatures: np.ndarray) -> np.ndarray:
    """Hash each band of the signatures from `min_hashes`, returning one row per signature."""
    hashes = mix64(np.arange(1, len(signatures) + 1, dtype=np.uint64))[:, None]
    for row in range(signatures.shape[1]):
        hashes = mix64(hashes + signatures[:, row])
    return hashes.view(np.int64).T


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in `left` and those in `right`."""
    sizes = np.array([*map(len, left), *([] if right is left else map(len, right))])
    shingles = np.concatenate(left if right is left else left + right)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]

    # Only shared shingles affect intersections. Each becomes a column of a binary incidence matrix.
    is_duplicate = shingles[1:] == shingles[:-1]
    is_shared = np.r_[is_duplicate, False] | np.r_[False, is_duplicate]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(np.r_[True, ~is_duplicate][is_shared]) - 1
    num_columns = columns[-1] + 1 if len(columns) else 0
    chunk_size = max(1, 2**22 // len(sizes))
    intersections = np.zeros((len(left), len(right)), np.int64)
    for chunk_start in range(0, num_columns, chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_columns - chunk_start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - chunk_start] = 1
        intersections += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int64
        )
    if right is left:
        np.fill_diagonal(intersections, sizes)
    return intersections


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values in place."""
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> 31
        values *= np.uint64(multiplier)
    return values
