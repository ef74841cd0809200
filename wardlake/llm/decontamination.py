"""Detection of benchmark contamination in training text using spaced seeds.

A seed is the hash of the words that a fixed mask selects from a span of text. Skipped positions
may differ, so a passage with a few substituted words still shares a seed with the original. The
masks are validated as lossless (Kucherov, Noé and Roytberg, "Multiseed lossless
filtration", 2005): every qualifying overlap produces a seed hit, which is then verified against
the surrounding words.

The corpus is only scanned. Its seeds are joined to a broadcast set, and only the hits, with a few
words of context, are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    broadcast_if_small,
    doc_key_columns,
    restore_passthrough,
)
from wardlake.operators.relational import union_by_name
from wardlake.runtime import materialize


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words with at most `substitutions` mismatches.

    In a mask, 1 includes the word in the seed and 0 skips it.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self) -> None:
        seeds = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed and seed.isdisjoint(replaced) for seed in seeds):
                raise ValueError(
                    f"The masks miss a window whose words {replaced} are replaced."
                )

    @property
    def shortest(self) -> int:
        """The shortest mask length, which is the minimum number of words needed for a seed."""
        return min(map(len, self.masks))

    @property
    def context(self) -> range:
        """Offsets from a seed's first word that cover every window that can contain the seed."""
        return range(self.shortest - self.window, self.window)

    def tolerance(self, length: int) -> int:
        """Return the substitutions allowed in an item shorter than the window.

        Prorated by length with a minimum of one, then capped at `substitutions` and `length - 1`.
        """
        prorated = max(1, self.substitutions * length // self.window)
        return min(prorated, self.substitutions, max(0, length - 1))

    @property
    def opening_masks(self) -> tuple[str, ...]:
        """Prefix masks for items shorter than the window, one per set of substituted positions."""
        positions = range(self.shortest)
        substitution_sets = combinations(
            positions, min(self.tolerance(self.window - 1), self.shortest)
        )
        return tuple(
            "".join("0" if n in replaced else "1" for n in positions)
            for replaced in substitution_sets
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    seeds_per_block: int = 5_000_000,
) -> DataFrame:
    """Find overlaps between documents and the `text` of benchmark items, keyed by `item_id`.

    Returns one row per document, item and alignment: `doc_id`, `text_key`, `item_id`, the range
    from `word_start` to `word_end` (exclusive) that spans the verified windows, and the aligned
    `item_word_start`. Words are case-insensitive runs of letters and digits, indexed from 0.

    Items shorter than the window are compared in full, using the rule's `tolerance` for their
    length. Items shorter than every mask are too short to indicate leakage and never match, nor
    does null or empty text on either side. Duplicate rows count once. Benchmark seeds are
    broadcast in blocks of about `seeds_per_block`, with one scan of the documents per block.
    """
    tokenized_items = benchmark.select("item_id", _tokenize())
    is_short = F.size("words") < rule.window
    prefix_seeds = _generate_seeds(
        tokenized_items.filter(is_short), rule, rule.opening_masks
    ).filter(F.col("position") == 0)
    item_seeds = _generate_seeds(
        tokenized_items.filter(~is_short), rule, rule.masks
    ).union(prefix_seeds)
    item_seeds = item_seeds.select(
        "seed",
        "item_id",
        F.col("position").alias("item_position"),
        F.size("words").alias("item_length"),
        _context_words(rule).alias("item_context"),
    )
    item_seeds = materialize(item_seeds)
    num_seeds, num_prefix_seeds = item_seeds.agg(
        F.count("*"), F.count_if(F.col("item_length") < rule.window)
    ).first()
    num_blocks = max(1, math.ceil(num_seeds / seeds_per_block))
    masks = (*rule.masks, *rule.opening_masks) if num_prefix_seeds else rule.masks
    doc_seeds = _generate_seeds(
        docs.select(*doc_key_columns(), _tokenize()), rule, masks
    )

    def find_hits(block: int) -> DataFrame:
        block_seeds = (
            item_seeds.select("seed")
            .filter(F.pmod("seed", F.lit(num_blocks)) == block)
            .distinct()
        )
        hits = doc_seeds.join(F.broadcast(block_seeds), "seed")
        return hits.select(
            *DOC_KEY_COLUMNS, "seed", "position", _context_words(rule).alias("context")
        )

    verified = _verify_hits(
        union_by_name(map(find_hits, range(num_blocks))).join(item_seeds, "seed"), rule
    )
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    overlaps = verified.groupBy(*DOC_KEY_COLUMNS, "item_id", shift).agg(
        F.min("start").alias("word_start"), F.max("end").alias("word_end")
    )
    overlaps = overlaps.withColumn(
        "item_word_start", F.col("word_start") - F.col("shift")
    )
    return overlaps.filter(F.col("word_start").isNotNull()).drop("shift")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate each document with a summary of its benchmark overlaps from `find_overlaps`.

    Adds `contaminated`, `n_overlaps`, `longest_overlap` (in words, 0 if there is none) and the
    `item_id` of the longest overlap. Ties are broken by the lowest `item_id`.
    """
    length = F.col("word_end") - F.col("word_start")
    doc_overlaps = find_overlaps(docs, benchmark, rule).groupBy(*DOC_KEY_COLUMNS)
    doc_overlaps = doc_overlaps.agg(
        F.count("*").alias("n_overlaps"),
        F.max(length).alias("longest_overlap"),
        F.min_by("item_id", F.struct(-length, "item_id")).alias("item_id"),
    )
    flagged = join_on_doc_key(
        docs, broadcast_if_small(materialize(doc_overlaps)), "left"
    )
    flagged = flagged.fillna(0, ["n_overlaps", "longest_overlap"])
    flagged = flagged.withColumn("contaminated", F.col("n_overlaps") > 0)
    return restore_passthrough(
        flagged, "contaminated", "n_overlaps", "longest_overlap", "item_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by `find_overlaps` and return the remaining rows unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, rule).select(*DOC_KEY_COLUMNS).distinct()
    )
    return restore_passthrough(
        join_on_doc_key(
            docs, broadcast_if_small(materialize(contaminated_keys)), "left_anti"
        )
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0).alias(
        "words"
    )


def _word_at_offset(offset: int) -> Column:
    """Return the word at `position + offset`, or null if the index is out of bounds."""
    return F.get("words", F.col("position") + offset)


def _context_words(rule: OverlapRule) -> Column:
    return F.array(*map(_word_at_offset, rule.context))


def _generate_seeds(
    df: DataFrame, rule: OverlapRule, masks: tuple[str, ...]
) -> DataFrame:
    """Generate one `seed` row for each `position` in `words` and each mask that fits there."""
    max_position = F.size("words") - rule.shortest
    exploded = df.withColumn(
        "position",
        F.explode(F.when(max_position >= 0, F.sequence(F.lit(0), max_position))),
    )
    all_masks = (*rule.masks, *rule.opening_masks)
    seeds = [
        F.when(
            F.col("position") + len(mask) <= F.size("words"),
            F.xxhash64(
                F.lit(all_masks.index(mask)), *map(_word_at_offset, _mask_offsets(mask))
            ),
        )
        for mask in masks
    ]
    return exploded.withColumn("seed", F.explode(F.array(*seeds))).filter(
        F.col("seed").isNotNull()
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add the `start` and `end` of the matching windows around each hit, or null if none match."""
    mismatches = F.zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: (doc_word != item_word).cast("int"),
    )

    def start_if_match(start_index: Column) -> Column:
        # The sum is null if the window extends beyond either text.
        num_mismatches = F.aggregate(
            F.slice("differs", start_index + 1, rule.window), F.lit(0), F.try_add
        )
        return F.when(
            num_mismatches <= rule.substitutions,
            F.col("position") + rule.context[0] + start_index,
        )

    start_indices = F.sequence(F.lit(0), F.lit(len(rule.context) - rule.window))
    hits = hits.withColumn("differs", mismatches).withColumn(
        "starts", F.transform(start_indices, start_if_match)
    )
    # The tolerance is null for items long enough to be matched by window.
    tolerance = F.get(
        F.lit([rule.tolerance(n) for n in range(rule.window)]), F.col("item_length")
    )
    item_in_bounds = F.size(F.array_compact("differs")) == F.col("item_length")
    is_item_match = item_in_bounds & (
        F.size(F.filter("differs", lambda flag: flag == 1)) <= tolerance
    )
    item_start = F.when(is_item_match, F.col("position") - F.col("item_position"))
    start = F.coalesce(item_start, F.array_min("starts"))
    end = F.coalesce(
        item_start + F.col("item_length"), F.array_max("starts") + rule.window
    )
    return hits.withColumns({"start": start, "end": end})
