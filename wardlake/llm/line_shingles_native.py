"""The steps of `line_shingles` in built-in functions, so that no task runs Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import line_sketches
from wardlake.llm.banding import Banding
from wardlake.llm.frames import apply_bloom_filter
from wardlake.runtime import materialize

# One row hashes this many shingles, which spreads the cost of updating a signature's minima.
_SHINGLES_PER_ROW = 12

# When skimming, a line is expected to have at least this many low values in each permutation.
_LOW_VALUES = 7

# The permutations that are taken from one 64-bit hash. The last still has 29 of its bits.
_SHIFTS = 36


def sign(
    lines: DataFrame, size: int, banding: Banding, skim: bool = False
) -> DataFrame:
    """Per distinct line: its `node`, `length`, `copies`, sketch, and one of `buckets` per band.

    Shifting a hash to the left puts other bits in front, which orders the shingles anew. So one
    hash gives many permutations, each for a single instruction.

    With `skim`, a minimum is sought only in the rows that hold a low value, which is exact if there
    is one. The few lines that lack one are not `settled`, and are left to `complete`.
    """
    characters = F.col("characters")
    places = range(_SHINGLES_PER_ROW)
    # Copies are hashed once, and as lines now lie by `node`, their minima need no shuffle.
    # With `skim` as a column, `complete` runs the same code, which is compiled only once.
    rows = lines.groupBy("node").agg(
        F.count("*").alias("copies"),
        F.first("line").alias("line"),
        F.max(F.lit(skim)).alias("skim"),
    )
    rows = rows.withColumns(
        {"length": F.octet_length("line"), "characters": _encode_fixed_width("line")}
    )
    rows = rows.withColumn("last", _last_shingle_start(characters, size))
    rows = rows.withColumn(
        "zeros", F.expr(f"if(skim, int(log2(last / {4 * _LOW_VALUES})) - 1, 0)")
    )
    steps = {
        f"step_{n}": F.expr(f"greatest(least(zeros - {n}, {n}), 0)") for n in (1, 2, 4)
    }
    rows = rows.withColumns(steps)
    rows = rows.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "last", F.lit(4 * len(places))))
    )
    for family in range(math.ceil(banding.hashes / _SHIFTS)):
        names = [f"hash_{family}_{place}" for place in places]
        starts = (F.least(F.col("start") + 4 * place, "last") for place in places)
        hashes = (
            _hash_shingle(characters, start, size, *[F.lit(0)] * family)
            for start in starts
        )
        rows = _add_low_hash_mask(
            rows.withColumns(dict(zip(names, hashes))), names, steps, f"low_{family}"
        )

    def minimum(permutation: int) -> Column:
        family, shift = divmod(permutation, _SHIFTS)
        values = ", ".join(f"hash_{family}_{place} << {shift}" for place in places)
        return F.expr(
            f"min(least({values})) FILTER (WHERE (low_{family} << {shift}) < 0)"
        )

    minima = [f"least_{n}" for n in range(banding.hashes)]
    signed = rows.groupBy("node").agg(
        *(F.max(name).alias(name) for name in ("length", "copies")),
        *(minimum(n).alias(name) for n, name in enumerate(minima)),
    )
    bands = (
        F.xxhash64(F.lit(n), *minima[n :: banding.bands]) for n in range(banding.bands)
    )
    buckets = F.array(*bands).alias("buckets")
    sketch = line_sketches.from_columns(minima, banding)
    settled = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in minima)).alias(
        "settled"
    )
    return signed.select("node", "length", "copies", buckets, *sketch, settled)


def complete(
    skimmed: DataFrame, lines: DataFrame, size: int, banding: Banding
) -> DataFrame:
    """The signatures of all `lines`: the `skimmed` ones that are settled, and the rest in full."""
    rest = skimmed.filter("NOT settled").select("node")
    signed = sign(apply_bloom_filter(lines, rest, ["node"]), size, banding)
    signed = materialize(materialize(signed).join(rest, "node", "left_semi"))
    return skimmed.filter("settled").unionByName(signed)


def compare(pairs: DataFrame, size: int) -> DataFrame:
    """Add `pivot_size`, and the shingles `added` or `missing` in `line` against `pivot_line`."""

    def shingles(characters: Column) -> Column:
        starts = F.sequence(F.lit(1), _last_shingle_start(characters, size), F.lit(4))
        return F.transform(starts, lambda start: _hash_shingle(characters, start, size))

    def shingles_of(line: str) -> Column:
        # As a lambda's argument the bytes are encoded once; a column is copied at every use.
        return F.transform(F.array(_encode_fixed_width(line)), shingles)[0]

    sets = pairs.withColumns(
        {"own": shingles_of("line"), "other": shingles_of("pivot_line")}
    )
    # One set both counts the pivot's shingles and finds the added ones. The empty shingle, which no
    # line has, parts the two.
    border = F.xxhash64(F.lit(b""))
    sets = sets.withColumn(
        "both", F.array_distinct(F.concat("other", F.array(border), "own"))
    )
    sets = sets.withColumn(
        "pivot_size", F.array_position("both", border).cast("int") - 1
    )
    return sets.select(
        *pairs.columns,
        F.slice("both", F.col("pivot_size") + 2, F.size("both")).alias("added"),
        F.array_except("other", "own").alias("missing"),
        "pivot_size",
    )


def _add_low_hash_mask(
    rows: DataFrame, hashes: Sequence[str], steps: Iterable[str], name: str
) -> DataFrame:
    """Add the column `name`, with a bit for each shift that makes one of the `hashes` low.

    A low value begins with the sign bit and `zeros` zeros, or 8 if that is less. Smearing a hash to
    the left by the columns `steps` finds such runs for all shifts at once. In a short line, where
    most rows would have one anyway, every value counts as low.
    """
    smears = {f"smear_{hashed}": hashed for hashed in hashes}
    rows = rows.withColumns(
        {smear: F.shiftleft(hashed, 1) for smear, hashed in smears.items()}
    )
    for step in steps:
        rows = rows.withColumns(
            {bits: F.expr(f"{bits} | ({bits} << {step})") for bits in smears}
        )
    runs = " | ".join(f"({hashed} & ~{smear})" for smear, hashed in smears.items())
    return rows.withColumn(name, F.expr(f"if(zeros < 3, -1L, {runs})")).drop(*smears)


def _encode_fixed_width(line: str) -> Column:
    """A line with four bytes to each character, so that a shingle is found without a search."""
    return F.encode(line, "UTF-32")


def _last_shingle_start(characters: Column, size: int) -> Column:
    return F.greatest(F.length(characters) - 4 * size + 1, F.lit(1))


def _hash_shingle(
    characters: Column, start: Column, size: int, *salt: Column
) -> Column:
    return F.xxhash64(F.substring(characters, start, 4 * size), *salt)
