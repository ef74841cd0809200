"""NumPy implementation of the per-character steps of line dedup: MinHash and shingle comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm import line_sketches
from wardlake.llm.banding import Banding
from wardlake.llm.batches import to_list_array, distinct, split_batches
from wardlake.llm.shingles import hash_bands, min_hashes, mix64

# Base of the polynomial shingle hash: the odd number nearest 2^64 / golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Text per chunk, small enough for its hashes to stay in the CPU cache while they are permuted.
_CHUNK_BYTES = 2**17


def sign(lines: DataFrame, size: int, banding: Banding) -> DataFrame:
    """Return each distinct line's `node`, `length`, `copies`, sketch and `buckets` (one per band)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_minhashes = [
                min_hashes(*chunk, banding)
                for chunk in _hash_shingles(batch["line"], size)
            ]
            minhashes = np.concatenate(chunk_minhashes, axis=2)
            columns = {name: batch[name] for name in ("node", "length")}
            columns["buckets"] = to_list_array(hash_bands(minhashes))
            yield pa.record_batch(
                columns | line_sketches.from_matrix(minhashes, banding)
            )

    sketch_schema = ", ".join(f"{word} long" for word in line_sketches.words(banding))
    lines = lines.select("node", F.octet_length("line").alias("length"), "line")
    signatures = lines.mapInArrow(
        compute_signatures,
        f"node long, length int, buckets array<long>, {sketch_schema}",
    )
    return signatures.groupBy(*signatures.columns).agg(F.count("*").alias("copies"))


def compare(pairs: DataFrame, size: int) -> DataFrame:
    """Add `pivot_size` and the shingles `added` or `missing` in `line` relative to `pivot_line`."""

    def iter_shingle_sets(lines: pa.Array) -> Iterator[np.ndarray]:
        for hashes, starts, ends in _hash_shingles(lines, size):
            for start, end in zip(starts, ends):
                yield distinct(hashes[start:end].view(np.int64))

    @F.arrow_udf("struct<added: array<long>, missing: array<long>, pivot_size: long>")
    def diff_shingles(lines: pa.Array, pivot_lines: pa.Array) -> pa.Array:
        added, missing, pivot_sizes = [], [], []
        for shingles, pivot_shingles in zip(
            iter_shingle_sets(lines), iter_shingle_sets(pivot_lines)
        ):
            added.append(_sorted_difference(shingles, pivot_shingles))
            missing.append(_sorted_difference(pivot_shingles, shingles))
            pivot_sizes.append(len(pivot_shingles))
        columns = {"added": added, "missing": missing, "pivot_size": pivot_sizes}
        return pa.record_batch(columns).to_struct_array()

    diffs = pairs.withColumn("difference", diff_shingles("line", "pivot_line"))
    return diffs.select(*pairs.columns, "difference.*")


def _hash_shingles(
    lines: pa.Array, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingle hashes of each chunk of lines, with per-line start and end offsets."""
    for chunk in split_batches(
        [pa.record_batch({"line": lines})], "line", _CHUNK_BYTES
    ):
        # Lines never contain line feeds, so padding a short line with them gives a unique shingle.
        encoded = chunk["line"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        padded = [line.decode(errors="replace").ljust(size, "\n") for line in encoded]
        lengths = np.fromiter(map(len, padded), np.int64)
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        hashes = code_points.copy()
        for offset in range(1, size):
            hashes *= _HASH_BASE
            hashes[:-offset] += code_points[offset:]
        ends = np.cumsum(lengths)
        yield mix64(hashes), ends - lengths, ends - size + 1


def _sorted_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the set difference `left - right` of two sorted arrays."""
    return left[right.take(right.searchsorted(left), mode="clip") != left]
