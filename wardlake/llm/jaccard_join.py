"""Self-join documents on the Jaccard similarity of their word n-grams.

Documents with identical n-gram sets are deduplicated first. The distinct sets are shuffled on the
band hashes of their MinHash signatures, and every pair that shares an LSH bucket is verified against
the full sets. Candidate pairs are never materialized as rows:

- A bucket's leader is its lowest node id. Buckets with the same leader are verified together, so
  each text is shuffled once per leader rather than once per band or candidate pair.
- Each pair is assigned to its first matching band, so it is counted exactly once.
- Large groups are split into blocks of bounded size, and each pair of blocks forms a tile that can
  be processed independently. Counting the edges among n distinct near-duplicates is O(n^2).
- When only clusters are needed, each block is first compared with itself and with the leader. Nodes
  connected in that pass are not compared again, so the work on near-duplicates is O(n).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardlake.llm.banding import choose_banding
from wardlake.llm.batches import to_list_array, split_batches
from wardlake.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    broadcast_if_small,
    doc_key_columns,
    restore_passthrough,
    eager_shuffle_cleanup,
    apply_bloom_filter,
    small_arrow_batches,
    sanitize_text,
)
from wardlake.llm.shingles import band_hashes, intersection_sizes, shingle_sets
from wardlake.llm.union_find import find_roots, replace_with_root
from wardlake.operators.relational import prepare_skew_join_lookup, null_safe_join
from wardlake.runtime import materialize_and_clean_up, materialize

# Per-text overhead added to the n-gram count when sizing blocks. This bounds the pairs per tile.
_TEXT_WEIGHT = 1_000


@dataclass(frozen=True)
class NgramSimilarity:
    """Settings for matching texts whose word n-gram sets reach the Jaccard `threshold`.

    `words` is the n-gram length. Text is split on whitespace and lowercased. A text shorter than
    that forms a single n-gram; null or blank text has none and never matches. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.
    Each block holds about `block_size` n-grams.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_size: int = 1_000_000
    seed: int = 0


def cluster_documents(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Return each document's `doc_id`, cluster (`class_id`) and number of matches (`n_links`).

    A cluster is a connected component of the similarity graph, identified by its lowest document
    id. Exact duplicates match like any other similar documents. Repeated rows count as one
    document. Null ids sort first.
    """
    clusters = _compute_clusters(docs, similarity, all_links=True)
    return clusters.select("doc_id", F.col("first.doc_id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Keep only the row with the lowest id, unchanged, from each `cluster_documents` cluster."""
    duplicates = _compute_clusters(docs, similarity, all_links=False).select(
        *DOC_KEY_COLUMNS,
        "rows",
        F.struct(*DOC_KEY_COLUMNS).eqNullSafe(F.col("first")).alias("stays"),
    )
    duplicates = broadcast_if_small(
        duplicates.filter(~F.col("stays") | (F.col("rows") > 1))
    )
    unique_docs = restore_passthrough(join_on_doc_key(docs, duplicates, "left_anti"))
    repeated_keys = duplicates.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        restore_passthrough(
            join_on_doc_key(docs, repeated_keys, "left_semi").dropDuplicates(
                list(DOC_KEY_COLUMNS)
            )
        )
    )


def find_similar_pairs(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Return `doc_a`, `doc_b` and `jaccard` for each similar pair of distinct n-gram sets.

    Documents with identical sets are represented by the one with the lowest id. `doc_a` is the
    lower id of each pair.
    """

    def list_pairs(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        a, b, jaccard = _verify_tile_pairs(key, tile, similarity)
        return pa.table(
            [tile["doc_id"].take(a), tile["doc_id"].take(b), jaccard], list("abj")
        )

    members, texts = _find_candidates(
        docs, _deduplicate_sets(_compute_signatures(docs, similarity)), similarity
    )
    tiles = _group_into_tiles(_assign_block_pairs(members, united=F.lit(False)), texts)
    pairs = tiles.applyInArrow(list_pairs, "a bigint, b bigint, j double")
    sorted_ids = F.sort_array(F.array("a", "b"))
    return pairs.select(sorted_ids[0], sorted_ids[1], "j").toDF(
        "doc_a", "doc_b", "jaccard"
    )


def _compute_clusters(
    docs: DataFrame, similarity: NgramSimilarity, all_links: bool
) -> DataFrame:
    """Return each document's row count (`rows`), cluster representative (`first`) and `n_links`.

    `n_links` only covers the pairs that were compared, so it is complete only with `all_links`.
    """

    def summarize_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        a, b, _ = _verify_tile_pairs(key, tile, similarity)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(a, copies[b], len(nodes)) + np.bincount(
            b, copies[a], len(nodes)
        )
        summary = {
            "a": nodes,
            "b": nodes[_find_local_roots(a, b, len(nodes))],
            "links": np.int64(degrees),
        }
        return pa.table(summary).filter(degrees > 0)

    def find_edges(blocks: DataFrame, texts: DataFrame) -> DataFrame:
        return materialize(
            _group_into_tiles(blocks, texts).applyInArrow(
                summarize_tile, "a long, b long, links long"
            )
        )

    def find_spanning_edges(members: DataFrame, texts: DataFrame) -> DataFrame:
        blocks = materialize(_assign_single_blocks(members))
        edges = find_edges(blocks, texts)
        large_groups = materialize(
            members.join(blocks.filter(F.col("block") > 0), "leader", "left_semi")
        )
        if large_groups.isEmpty():
            return edges
        large_groups = replace_with_root(
            large_groups.withColumn("root", F.col("node")), find_roots(edges), "root"
        )
        largest_components = (
            large_groups.groupBy("leader", "root").count().groupBy("leader")
        )
        largest_components = prepare_skew_join_lookup(
            largest_components.agg(F.max_by("root", "count").alias("largest"))
        )
        large_groups = materialize(large_groups.join(largest_components, "leader"))
        return edges.union(
            find_edges(
                _assign_block_pairs(large_groups, F.col("root") == F.col("largest")),
                texts,
            )
        )

    def assign_clusters() -> DataFrame:
        signatures = _compute_signatures(docs, similarity)
        sets = _deduplicate_sets(signatures)
        members, texts = _find_candidates(docs, sets, similarity)
        if all_links:
            edges = find_edges(_assign_block_pairs(members, united=F.lit(False)), texts)
        else:
            edges = find_spanning_edges(members, texts)
        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        sets = sets.join(degrees, "node", "left").withColumn("n_links", n_links)
        sets = replace_with_root(
            sets.select("node", "print", "first", "n_links"), find_roots(edges), "node"
        )
        sets = materialize(sets)
        representatives = sets.groupBy("node").agg(F.min("first").alias("first"))
        sets = sets.drop("first").join(
            prepare_skew_join_lookup(representatives), "node"
        )
        clustered_docs = signatures.join(sets, "print").select(
            *DOC_KEY_COLUMNS, "rows", "first", "n_links"
        )
        empty_docs = signatures.filter(F.col("print").isNull())
        return clustered_docs.union(
            empty_docs.select(
                *DOC_KEY_COLUMNS, "rows", F.struct(*DOC_KEY_COLUMNS), F.lit(0)
            )
        )

    with eager_shuffle_cleanup(docs.sparkSession), small_arrow_batches(
        docs.sparkSession
    ):
        return materialize_and_clean_up(docs.sparkSession, assign_clusters)


def _compute_signatures(docs: DataFrame, similarity: NgramSimilarity) -> DataFrame:
    """Compute each document's row count (`rows`) and the signature of its n-gram set.

    A signature consists of a 128-bit fingerprint (`print`, null for an empty set), the set `size`
    and the MinHash band hashes (`bands`).
    """
    banding = choose_banding(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.words)
            sizes = np.array([len(ngrams) for ngrams in sets])
            fingerprints = [
                xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None
                for ngrams in sets
            ]
            flattened_sets = (
                np.concatenate(sets),
                sizes.cumsum() - sizes,
                sizes.cumsum(),
            )
            bands = band_hashes(*flattened_sets, banding, similarity.seed)
            bands = to_list_array(np.where(sizes[:, None] > 0, bands, 0))
            columns = [
                *batch.select(DOC_KEY_COLUMNS).columns,
                pa.array(fingerprints, pa.binary()),
                sizes,
                bands,
            ]
            yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, "print", "size", "bands"])

    signatures = docs.select(*doc_key_columns(), sanitize_text("text")).mapInArrow(
        hash_batches,
        "doc_id bigint, text_key bigint, print binary, size bigint, bands array<bigint>",
    )
    return materialize(
        signatures.groupBy(*signatures.columns).agg(F.count("*").alias("rows"))
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` per distinct n-gram set, with its `first` document and `copies` count."""
    sets = signatures.filter(F.col("print").isNotNull()).groupBy(
        "print", "size", "bands"
    )
    sets = sets.agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _find_candidates(
    docs: DataFrame, sets: DataFrame, similarity: NgramSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the group memberships and texts of nodes that share an LSH bucket.

    `led_bands` lists the bands in which a member is in its `leader`'s bucket. `weight` is the
    fraction of a block it occupies, stored as a decimal so that sums do not depend on task order.
    """
    entries = sets.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter(F.col("n") > 1).drop("n"))
    weight = F.least((F.col("size") + _TEXT_WEIGHT) / similarity.block_size, F.lit(1.0))
    members = apply_bloom_filter(entries, shared_buckets, ["bucket"]).join(
        shared_buckets, "bucket"
    )
    members = members.groupBy(
        "node", "leader", weight.cast("decimal(10, 9)").alias("weight")
    )
    members = materialize(members.agg(F.collect_list("band").alias("led_bands")))

    candidates = sets.join(members, "node", "left_semi")
    candidates = materialize(
        candidates.select("node", "size", "copies", "bands", "first.*")
    )
    texts = apply_bloom_filter(
        docs.select(*doc_key_columns(), "text"), candidates, ["doc_id"]
    )
    texts = null_safe_join(texts, candidates, DOC_KEY_COLUMNS, "inner").withColumn(
        "text", sanitize_text("text")
    )
    return members, materialize(texts.dropDuplicates(["node"]))


def _assign_single_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one `block` that is compared only with itself.

    The leader is replicated to every block. Pairs count regardless of their first matching band,
    because they may not be compared anywhere else.
    """
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("weight")).cast("long").alias("blocks")
    )
    hashed_block = F.pmod(F.xxhash64("node"), "blocks")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.explode(
        F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(
            F.array(hashed_block)
        )
    )
    assigned = members.join(
        prepare_skew_join_lookup(block_counts), "leader"
    ).withColumn("block", block)
    return assigned.withColumn("other", F.col("block")).drop("led_bands")


def _assign_block_pairs(members: DataFrame, united: Column) -> DataFrame:
    """Assign each member to a `block` and pair it with every block in its group (`other`).

    `united` flags members that are already connected. They get separate blocks, which are not
    compared with themselves or each other.
    """
    block_counts = members.groupBy("leader").agg(
        *(
            F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)))
            .cast("long")
            .alias(name)
            for name, condition in (("open_blocks", ~united), ("united_blocks", united))
        )
    )
    members = members.join(
        prepare_skew_join_lookup(block_counts.filter(F.col("open_blocks") > 0)),
        "leader",
    )
    node_hash = F.xxhash64("node")
    connected_offset = F.col("open_blocks")
    block = F.when(united, connected_offset + F.pmod(node_hash, "united_blocks"))
    num_paired_blocks = F.when(united, connected_offset).otherwise(
        connected_offset + F.col("united_blocks")
    )
    assigned = members.withColumn(
        "block", block.otherwise(F.pmod(node_hash, "open_blocks"))
    )
    return assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )


def _group_into_tiles(blocks: DataFrame, texts: DataFrame) -> GroupedData:
    """Group the texts to compare by `leader` and block pair."""
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return (
        blocks.withColumns(tile_keys)
        .join(texts, "node")
        .groupBy("leader", "low", "high")
    )


def _verify_tile_pairs(
    key: tuple[pa.Scalar, ...], tile: pa.Table, similarity: NgramSimilarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the Jaccard similarity of each match assigned to this tile."""
    _, low, high = (part.as_py() for part in key)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    band_matches = bands[left, None] == bands[None, right]
    is_candidate = band_matches.any(axis=2)
    if "led_bands" in tile.column_names:
        leader_bands = tile["led_bands"].combine_chunks()
        is_leader_band = np.zeros(bands.shape, bool)
        is_leader_band[leader_bands.value_parent_indices(), leader_bands.flatten()] = (
            True
        )
        is_candidate &= is_leader_band[left[:, None], band_matches.argmax(axis=2)]
    i, j = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    if not len(i):
        return i, j, np.zeros(0)

    sets = shingle_sets(tile["text"].combine_chunks(), similarity.words)
    left_sets = [sets[row] for row in left]
    right_sets = left_sets if low == high else [sets[row] for row in right]
    overlap = intersection_sizes(left_sets, right_sets)[i, j]
    sizes = tile["size"].to_numpy()
    a, b = left[i], right[j]
    jaccard = overlap / (sizes[a] + sizes[b] - overlap)
    is_similar = jaccard >= similarity.threshold
    return a[is_similar], b[is_similar], jaccard[is_similar]


def _find_local_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find each row's connected-component root within a tile, so it emits one edge per text."""
    roots = np.arange(num_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots
