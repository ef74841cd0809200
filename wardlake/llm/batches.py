"""Helpers for the Arrow batches of text that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """The words of some texts in reading order, as positions in a list of the distinct ones."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each piece holds about `size` bytes of `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        piece = np.cumsum(sizes, dtype=np.int64) // size
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(piece, prepend=-1)), len(piece)]
        ):
            yield batch.slice(start, stop - start)
    # Workers outlive their tasks, and Arrow would keep the memory of their peak.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower the case of `texts`, which hold no null, and split them at white space."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = split.flatten()
    encoded = words.dictionary_encode()
    filled = pc.binary_length(words).to_numpy() > 0
    rows = pc.list_parent_indices(split).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[filled], rows[filled]
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order. On large arrays, sorting beats a hash table."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return ordered[new]
