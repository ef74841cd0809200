"""Remove exact and near-duplicate lines across a corpus.

Each distinct line gets a MinHash signature of its character shingles, and lines that match in a
band share an LSH bucket. The rest of the signature filters out chance collisions, and the remaining
candidates are verified by exact Jaccard similarity. Union-find merges the resulting edges into
connected components, and one line per component is kept.

Only the components matter, so a bucket is not expanded into all its pairs. Its lines are compared
with its most frequent line, the pivot, which connects most of them. The remaining lines are compared
with the bucket's lines in other components, using only the few shingles in which each differs from
the pivot. This produces the same components as an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import line_shingles, line_shingles_native
from wardlake.llm.banding import choose_banding
from wardlake.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    passthrough_col,
    shared_codegen_cache,
    doc_key_columns,
    restore_passthrough,
    setting,
    eager_shuffle_cleanup,
    apply_bloom_filter,
    build_pass_filters,
)
from wardlake.llm.line_buckets import gather_around_pivots, pairs_in_tiles
from wardlake.llm.union_find import find_roots, replace_with_root
from wardlake.operators.relational import prepare_skew_join_lookup
from wardlake.runtime import drop_scratch_table, materialize_and_clean_up, materialize
from wardlake.settings import Limit

# Scratch budget per pass over the candidates. Half the text size is used instead if that is larger.
BYTES_PER_PASS = Limit("spark.wardlake.turnBytes", 2**27)

# Approximate number of copies of a line's shingle diff against its pivot that exist at once.
_REPLICATION_FACTOR = 2

# A pivot's lines are compared in slices of this size to spread the work across tasks.
_SLICE_SIZE = 512

# Up to this many comparisons, checking two short arrays pairwise is cheaper than building a set.
_COMPARISON_THRESHOLD = 10_000


@dataclass(frozen=True)
class LineSimilarity:
    """Settings for near-duplicate line detection.

    Lines match if the Jaccard similarity of their `shingle`-character n-grams reaches `threshold`.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Raising `max_hashes` makes signatures slower to compute but yields fewer
    candidates, which pays off on larger corpora.
    """

    shingle: int = 7
    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 36


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity(), native: bool = True
) -> DataFrame:
    """Remove duplicate lines from `docs`, adding `n_lines` (the original count) and `n_removed`.

    Each component of similar lines keeps its first line in the document with the lowest `doc_id`
    (nulls first). Text is split on line feeds, and lines are compared without surrounding spaces
    or a trailing carriage return. Blank lines are always kept, and lines shorter than a shingle
    match only exact duplicates. Null text stays null and has zero lines; text that loses every
    line becomes empty. Duplicate rows count as one document and all get the same result.

    With `native`, no Python runs on the executors. Otherwise shingles are hashed in NumPy, which
    uses less CPU time.
    """
    spark = docs.sparkSession
    # The intermediate data is almost all hashes, which don't benefit from dictionary encoding.
    no_dictionary = setting(spark, "parquet.enable.dictionary", "false")
    with eager_shuffle_cleanup(spark), shared_codegen_cache(spark), no_dictionary:
        removals = materialize_and_clean_up(
            spark, lambda: _find_lines_to_remove(docs, similarity, native)
        )

    joined = join_on_doc_key(docs, removals, "left").withColumn(
        "lines", F.split(passthrough_col("text"), "\n")
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda index: F.col("lines")[index]), "\n"
    )
    cleaned = joined.withColumns(
        {
            "text": F.when(
                F.col("removed").isNull(), passthrough_col("text")
            ).otherwise(deduped_text),
            "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
            "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)),
        }
    )
    return restore_passthrough(cleaned, "text", "n_lines", "n_removed")


def _find_lines_to_remove(
    docs: DataFrame, similarity: LineSimilarity, native: bool
) -> DataFrame:
    """Return the indices of each document's duplicate lines in a `removed` array."""
    lines = _explode_lines(docs)
    backend = line_shingles_native if native else line_shingles
    banding = choose_banding(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    if native:
        initial_signatures = materialize(
            backend.sign(lines, similarity.shingle, banding, skim=True)
        )
        signatures = backend.complete(
            initial_signatures, lines, similarity.shingle, banding
        )
    else:
        signatures = initial_signatures = materialize(
            backend.sign(lines, similarity.shingle, banding)
        )
    spark = docs.sparkSession
    threshold = similarity.threshold
    budget_bytes = max(
        BYTES_PER_PASS.get(spark),
        (signatures.agg(F.sum("length")).first()[0] or 0) // 2,
    )
    members = materialize_and_clean_up(
        spark,
        partial(gather_around_pivots, signatures, banding, threshold, budget_bytes),
    )

    # Exact duplicates need only their positions. Keep the text only for near-duplicate candidates.
    candidates = members.select(F.explode(F.array("node", "pivot")).alias("node"))
    possible_duplicates = candidates.union(
        signatures.filter(F.col("copies") > 1).select("node")
    )
    filtered = materialize(
        apply_bloom_filter(lines, possible_duplicates, ["node"]).withColumn(
            "check", F.crc32("line")
        )
    )
    drop_scratch_table(initial_signatures)
    lines = materialize(filtered.drop("line"))
    texts = apply_bloom_filter(filtered, candidates, ["node"]).select(
        "node", "check", "line"
    )
    texts = materialize(texts.dropDuplicates(["node"]))
    drop_scratch_table(filtered)
    compare = partial(backend.compare, size=similarity.shingle)

    # So far lines were keyed by one hash. To guard against collisions, the checksum must match too.
    roots = texts.select("node", "check", F.col("node").alias("root"))
    roots = replace_with_root(
        roots,
        _find_components(members, texts, compare, threshold, budget_bytes),
        "root",
    )
    lines = lines.join(roots, ["node", "check"], "left").select(
        F.struct(*DOC_KEY_COLUMNS, "number").alias("place"),
        F.coalesce("root", "node").alias("root"),
        F.when(F.col("root").isNull(), F.col("check")).otherwise(-1).alias("check"),
    )
    lines = materialize(lines)
    first_occurrences = materialize(
        lines.groupBy("root", "check").agg(F.min("place").alias("first"))
    )
    duplicates = lines.join(first_occurrences, ["root", "check"]).filter(
        F.col("place") != F.col("first")
    )
    return (
        duplicates.select("place.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("number").alias("removed"))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank `line` with its index in the document (`number`) and hash (`node`)."""
    exploded = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = docs.select(*doc_key_columns(), "text").select(*DOC_KEY_COLUMNS, exploded)
    line = F.col("line")
    line = F.trim(
        F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)
    )
    lines = lines.withColumn("line", line).filter(F.col("line") != "")
    return lines.withColumn("node", F.xxhash64("line"))


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    threshold: float,
    budget_bytes: int,
) -> DataFrame:
    """Return each linked `node`'s `root`, processing pivots in passes of about `budget_bytes`."""

    def run_pass(pass_members: DataFrame, previous_roots: DataFrame) -> DataFrame:
        pairs = pass_members
        for key, text_col in ("node", "line"), ("pivot", "pivot_line"):
            pairs = pairs.join(
                apply_bloom_filter(
                    texts.drop("check").toDF(key, text_col), pass_members, [key]
                ),
                key,
            )
        return _merge_components(
            compare(pairs).drop("line", "pivot_line"), previous_roots, threshold
        )

    # Each pair stores both texts, plus eight bytes per shingle in their symmetric difference.
    estimated_bytes = F.expr(
        f"sum(length * (1 + {8 * _REPLICATION_FACTOR} * distance / (2 - distance)))"
    )
    roots = members.select("node", F.col("pivot").alias("root")).limit(0)
    for pass_filter in build_pass_filters(
        "pivot", members.agg(estimated_bytes).first()[0] or 0, budget_bytes
    ):
        pass_members = members.filter(pass_filter).select("node", "pivot", "bands")
        roots = materialize_and_clean_up(
            members.sparkSession, partial(run_pass, pass_members, roots)
        )
    return roots


def _merge_components(
    diffs: DataFrame, previous_roots: DataFrame, threshold: float
) -> DataFrame:
    """Update `previous_roots` by linking each `node` to matching pivots and lines in its buckets."""
    pivot_similarity = (F.col("pivot_size") - F.size("missing")) / (
        F.col("pivot_size") + F.size("added")
    )
    diffs = materialize(diffs.withColumn("linked", pivot_similarity >= threshold))
    edges = diffs.filter("linked").select("node", "pivot").union(previous_roots)
    roots = find_roots(edges.toDF("a", "b"))
    unmerged = _find_unmerged_members(diffs.select("node", "pivot"), roots)
    join_keys = ["node", "pivot"]
    unmerged = materialize(
        unmerged.join(apply_bloom_filter(diffs, unmerged, ["pivot"]), join_keys)
    )
    drop_scratch_table(diffs)
    merged_roots = find_roots(_find_cross_component_edges(unmerged, threshold))
    return replace_with_root(roots, merged_roots, "root").unionByName(merged_roots)


def _find_unmerged_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of pivot groups that span multiple components, each with its `root`.

    `inside` marks members of the group's largest component. `slices` is the slice count for the
    whole group, and `open_slices` is the count for members outside that component.
    """
    members = materialize(
        replace_with_root(members.withColumn("root", F.col("node")), roots, "root")
    )
    pivot_stats = members.groupBy("pivot", "root").count().groupBy("pivot")
    pivot_stats = pivot_stats.agg(
        F.max_by("root", "count").alias("largest"),
        F.ceil(F.sum("count") / _SLICE_SIZE).alias("slices"),
        F.ceil((F.sum("count") - F.max("count")) / _SLICE_SIZE).alias("open_slices"),
    )
    members = members.join(
        prepare_skew_join_lookup(pivot_stats.filter("open_slices > 0")), "pivot"
    )
    return materialize(members.withColumn("inside", F.col("root") == F.col("largest")))


def _find_cross_component_edges(members: DataFrame, threshold: float) -> DataFrame:
    """Return root pairs (`a`, `b`) of similar lines that share a bucket but not yet a component.

    At least one line of each such pair is outside its pivot group's largest component, so only
    those lines probe for matches. A bucket that is already fully merged needs no comparisons.
    """
    value_cols = ("inside", "root", "bands", "pivot_size", "added", "missing")
    pairs = pairs_in_tiles(members, "pivot", value_cols)
    is_candidate = F.expr("(inside_b OR root_a < root_b) AND bands_a & bands_b != 0")
    return (
        pairs.filter(is_candidate & _is_similar(threshold))
        .select("root_a", "root_b")
        .toDF("a", "b")
    )


def _is_similar(threshold: float) -> Column:
    """Check whether two lines reach the Jaccard threshold, using their diffs against one pivot."""
    added_cols = ("added_a", "added_b")
    missing_cols = ("missing_a", "missing_b")
    base_intersection = (
        F.col("pivot_size_a") - F.size(missing_cols[0]) - F.size(missing_cols[1])
    )
    base_union = F.col("pivot_size_a") + F.size(added_cols[0]) + F.size(added_cols[1])

    def meets_threshold(num_shared: Column) -> Column:
        # Each difference the two lines share grows their intersection and shrinks their union.
        return (base_intersection + num_shared) / (base_union - num_shared) >= threshold

    shared_added, shared_missing = (
        F.size(F.array_intersect(*cols)) for cols in (added_cols, missing_cols)
    )
    max_shared_added, max_shared_missing = (
        F.least(*map(F.size, cols)) for cols in (added_cols, missing_cols)
    )
    is_small = (
        F.size(added_cols[0]).cast("long") * F.size(added_cols[1])
        <= _COMPARISON_THRESHOLD
    )
    fast_shared_added = F.when(is_small & ~F.arrays_overlap(*added_cols), 0).otherwise(
        shared_added
    )
    # The last check is exact. The first two are cheaper upper bounds that usually short-circuit it.
    return (
        meets_threshold(max_shared_added + max_shared_missing)
        & meets_threshold(fast_shared_added + max_shared_missing)
        & meets_threshold(shared_added + shared_missing)
    )
