"""Build candidate groups for exact comparison from the MinHash signatures of lines.

Unrelated lines collide in LSH buckets by chance, increasingly so as the corpus grows. Comparing
sketches filters out these false positives, so texts and shingles are fetched only for likely matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import line_sketches
from wardlake.llm.banding import Banding
from wardlake.llm.frames import apply_bloom_filter, build_pass_filters
from wardlake.operators.relational import prepare_skew_join_lookup, union_by_name
from wardlake.runtime import (
    drop_scratch_table,
    materialize_and_clean_up,
    materialize,
    shuffle_partitions,
)

# A bucket's sketches are compared in slices of this size to spread the work across tasks.
_SLICE_SIZE = 4096

# Approximate number of tables and shuffles that hold a bucket entry at the same time.
_REPLICATION_FACTOR = 4


def gather_around_pivots(
    signatures: DataFrame, banding: Banding, threshold: float, room: int
) -> DataFrame:
    """Return one row per candidate (`node`, `pivot`) pair, with a bitmask of their shared `bands`.

    If two lines in a bucket may be similar, one is the other's pivot or they share a pivot.
    `length` is the pair's combined length, and `distance` is the fraction of sketch values that
    differ. Buckets are processed in enough passes to keep scratch space near `room` bytes.
    """
    spark = signatures.sparkSession
    sketch = line_sketches.words(banding)
    buckets = F.posexplode("buckets").alias("band", "bucket")
    entries = signatures.select("node", "copies", *sketch, buckets)
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    num_values = (shared_buckets.agg(F.sum("count")).first()[0] or 0) * len(
        entries.columns
    )
    hamming_distance = line_sketches.hamming_distance(banding)
    is_candidate = hamming_distance <= line_sketches.max_hamming_distance(
        banding, threshold
    )
    assignments = []
    for pass_filter in build_pass_filters(
        "bucket", 8 * num_values * _REPLICATION_FACTOR, room
    ):
        members = apply_bloom_filter(
            entries.filter(pass_filter), shared_buckets.filter(pass_filter), ["bucket"]
        )
        assignments.append(
            materialize_and_clean_up(
                spark, partial(_assign_pivots, members, sketch, is_candidate)
            )
        )

    pairs = (
        union_by_name(assignments)
        .groupBy("node", "pivot")
        .agg(F.expr("bit_or(1L << band) AS bands"))
    )
    # One Bloom filter for both endpoints lets the two joins reuse the signature scan and shuffle.
    endpoints = union_by_name(assignments).select(
        F.explode(F.array("node", "pivot")).alias("node")
    )
    lines = apply_bloom_filter(signatures, endpoints, ["node"])
    for join_key, suffix in ("node", "a"), ("pivot", "b"):
        suffixed_cols = (
            F.col(name).alias(f"{name}_{suffix}") for name in ("length", *sketch)
        )
        pairs = pairs.join(
            lines.select(F.col("node").alias(join_key), *suffixed_cols), join_key
        )
    length = F.expr("length_a + length_b AS length")
    distance = hamming_distance / banding.hashes
    return pairs.select("node", "pivot", "bands", length, distance.alias("distance"))


def pairs_in_tiles(
    members: DataFrame, group_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Pair each non-`inside` member with its whole group, suffixing `value_cols` with `_a` and `_b`.

    The self-join is tiled: a group is split into `slices`, and its non-`inside` members into
    `open_slices`.
    """

    def build_join_side(
        df: DataFrame, suffix: str, slice_col: str, other_slice_col: str
    ) -> DataFrame:
        # Assign each line to one slice on its own side and replicate it to every slice of the other.
        df = df.withColumn(slice_col, F.pmod("node", slice_col))
        df = df.withColumn(
            other_slice_col, F.explode(F.sequence(F.lit(0), F.col(other_slice_col) - 1))
        )
        df = df.select(
            *tile_keys, *(F.col(name).alias(f"{name}_{suffix}") for name in value_cols)
        )
        return df.repartition(shuffle_partitions(df.sparkSession), *tile_keys)

    tile_keys = [group_col, "open_slices", "slices"]
    outside_members = build_join_side(
        members.filter(~F.col("inside")), "a", "open_slices", "slices"
    )
    return outside_members.join(
        build_join_side(members, "b", "slices", "open_slices"), tile_keys
    )


def _assign_pivots(
    members: DataFrame, sketch: Sequence[str], resemble: Column
) -> DataFrame:
    """Return (`node`, `pivot`, `band`) assignments for the lines in each bucket.

    A bucket's primary pivot is its most frequent line. Lines that match it under the `resemble`
    predicate are marked `inside` and assigned to it.
    """
    filtered = materialize(members)
    # Break ties consistently across buckets so that each line gets few distinct pivots.
    members = filtered.withColumn("rank", F.col("copies") + F.col("node") / 2.0**64)
    primary_pivots = members.groupBy("bucket").agg(
        F.max_by("node", "rank").alias("pivot"),
        *(F.max_by(word, "rank").alias(f"{word}_b") for word in sketch),
        F.count("*").alias("size"),
    )
    members = materialize(
        members.join(
            prepare_skew_join_lookup(primary_pivots.filter("size > 1")), "bucket"
        )
        .withColumns({f"{word}_a": F.col(word) for word in sketch})
        .withColumn("inside", resemble)
        .filter("node != pivot AND (inside OR size > 2)")
        .select("bucket", "band", "node", "rank", "pivot", "inside", *sketch)
    )
    drop_scratch_table(filtered)
    primary_assignments = members.filter("inside").select("node", "pivot", "band")
    return primary_assignments.union(
        _assign_secondary_pivots(members, sketch, resemble)
    )


def _assign_secondary_pivots(
    members: DataFrame, sketch: Sequence[str], resemble: Column
) -> DataFrame:
    """Assign pivots to the non-`inside` lines. Most match no other line and get no pivot.

    A line's own pivot is the highest-ranked among itself and its matches. It is also assigned to
    its matches' pivots, so it shares a group with every match without listing each pair.
    """
    slice_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / _SLICE_SIZE).alias("slices"),
        F.ceil(F.count_if(~F.col("inside")) / _SLICE_SIZE).alias("open_slices"),
    )
    members = materialize(
        members.join(
            prepare_skew_join_lookup(slice_counts.filter("open_slices > 0")), "bucket"
        )
    )

    def find_candidate_pairs(df: DataFrame, *extra_cols: str) -> DataFrame:
        return pairs_in_tiles(df, "bucket", ["node", *extra_cols, *sketch]).filter(
            resemble
        )

    own_pivots = find_candidate_pairs(members, "rank").groupBy(
        "bucket", F.col("node_a").alias("node")
    )
    own_pivots = own_pivots.agg(
        F.max_by("node_b", "rank_b").alias("own"), F.count("*").alias("found")
    )
    own_pivots = materialize(own_pivots.filter("found > 1").drop("found"))
    members = apply_bloom_filter(members, own_pivots, ["bucket"]).join(
        own_pivots, ["bucket", "node"], "left"
    )
    members = members.filter("inside OR own IS NOT NULL")
    members = materialize(members.withColumn("pivot", F.coalesce("own", "pivot")))
    # When two lines could each be assigned to the other's pivot, one direction is enough.
    pairs = find_candidate_pairs(members, "pivot", "inside", "band").filter(
        "inside_b OR pivot_a <= pivot_b"
    )
    return (
        pairs.filter("node_a != pivot_b")
        .select("node_a", "pivot_b", "band_a")
        .distinct()
    )
