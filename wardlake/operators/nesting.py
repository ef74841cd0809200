"""Convert between flat rows and documents with a nested, ordered array.

The caller chooses one of two layouts, and document size never changes that choice:

- Unchunked: one row per document.
- Chunked: one row per document and 1-based `part_no`. Each chunk repeats the parent's columns and
  holds the next slice of the array, starting at the 1-based position `first_entry`.

Arrays are never truncated. In both layouts, large arrays are sorted in chunks across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.numbering import number_rows
from wardlake.operators.relational import null_safe_join
from wardlake.runtime import materialize
from wardlake.schemas import FIRST_ENTRY, PART_COLUMNS, PART_NO
from wardlake.settings import DOCUMENT_BYTES, SORTED_ENTRIES


class DocumentTooLarge(Exception):
    """Raised when a document exceeds the size limit for a single row."""


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    order_by: Sequence[str],
    entry: Column,
    array_col: str,
    part_entries: int | None = None,
) -> DataFrame:
    """Build one document per parent, collecting each child's `entry` into `array_col`.

    Entries are sorted by `order_by`. Parents without children get an empty array, and orphaned
    children are dropped. If `part_entries` is set, all documents are split into chunks of at most
    that many entries.
    """
    children = children.filter(F.col(join_key).isNotNull())
    small_lists, oversized = _build_sorted_lists(
        children, [join_key], order_by, entry, array_col, part_entries
    )
    small_parents = (
        parents.join(oversized.keys, join_key, "left_anti") if oversized else parents
    )
    documents = small_parents.join(small_lists, join_key, "left").withColumn(
        array_col, F.coalesce(array_col, F.array())
    )
    chunks = oversized and oversized.parts.join(
        materialize(parents.join(oversized.keys, join_key, "left_semi")), join_key
    )
    return _combine_lists(documents, chunks, array_col, part_entries)


def collect_entries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    entry: Column,
    array_col: str,
    part_entries: int | None = None,
) -> DataFrame:
    """Like `nest_children`, but build one document per distinct value of `keys` in `df`."""
    small_lists, oversized = _build_sorted_lists(
        df, keys, order_by, entry, array_col, part_entries
    )
    return _combine_lists(
        small_lists, oversized and oversized.parts, array_col, part_entries
    )


class _OversizedLists(NamedTuple):
    keys: DataFrame
    parts: DataFrame


def _build_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    entry: Column,
    array_col: str,
    part_entries: int | None,
) -> tuple[DataFrame, _OversizedLists | None]:
    """Return sorted arrays for groups that fit in one task, and chunks for any oversized groups.

    Group sizes are counted up front.
    """
    max_entries = (
        SORTED_ENTRIES.get(df.sparkSession) if part_entries is None else part_entries
    )
    if max_entries < 1:
        raise ValueError("A part must have room for at least one entry.")
    entries = df.select(*keys, *order_by, entry.alias("_entry"))
    sorted_entries = F.sort_array(F.collect_list(F.struct(*order_by, "_entry")))[
        "_entry"
    ].alias(array_col)

    oversized_keys = (
        entries.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_entries)
        .select(*keys)
    )
    if oversized_keys.isEmpty():
        return entries.groupBy(*keys).agg(sorted_entries), None

    oversized_keys = materialize(oversized_keys)
    small_df, oversized_df = (
        null_safe_join(entries, oversized_keys, keys, how) for how in ("anti", "semi")
    )
    numbered_df = number_rows(oversized_df, [*keys, *order_by], "_number")
    group_starts = materialize(
        numbered_df.groupBy(*keys).agg(F.min("_number").alias("_start"))
    )
    chunks = (
        null_safe_join(numbered_df, group_starts, keys, "inner")
        .groupBy(
            *keys, F.expr(f"(_number - _start) div {max_entries} + 1").alias(PART_NO)
        )
        .agg(sorted_entries)
        .withColumn(FIRST_ENTRY, (F.col(PART_NO) - 1) * max_entries + 1)
    )
    return small_df.groupBy(*keys).agg(sorted_entries), _OversizedLists(
        oversized_keys, chunks
    )


def _combine_lists(
    small_lists: DataFrame,
    chunks: DataFrame | None,
    array_col: str,
    part_entries: int | None,
) -> DataFrame:
    if part_entries is None:
        return (
            small_lists
            if chunks is None
            else small_lists.unionByName(
                assemble_documents(materialize(chunks), array_col)
            )
        )
    small_lists = small_lists.withColumns(
        dict.fromkeys(PART_COLUMNS, F.lit(1).cast("bigint"))
    )
    return small_lists if chunks is None else small_lists.unionByName(chunks)


def is_chunked(documents: DataFrame) -> bool:
    return PART_NO in documents.columns


def select_parent_rows(documents: DataFrame) -> DataFrame:
    """Return exactly one row per document, for reading the parent's columns."""
    return documents.filter(F.col(PART_NO) == 1) if is_chunked(documents) else documents


def unwind(documents: DataFrame, array_col: str, keep_empty: bool = False) -> DataFrame:
    """Explode `array_col` into rows with the parent's columns, a 1-based `entry_no` and `entry`.

    If `keep_empty` is set, a document with no entries produces one row with `entry_no` 0.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    start = F.col(FIRST_ENTRY) if is_chunked(documents) else F.lit(1).cast("bigint")
    return (
        documents.select("*", explode(array_col).alias("_offset", "entry"))
        .withColumn("entry_no", F.coalesce(start + F.col("_offset"), F.lit(0)))
        .drop(array_col, *PART_COLUMNS, "_offset")
    )


def assemble_documents(documents: DataFrame, array_col: str) -> DataFrame:
    """Merge chunks into one row per document.

    Raises `DocumentTooLarge` rather than letting a task run out of memory.
    """
    if not is_chunked(documents):
        return documents
    by_document = documents.groupBy(*documents.drop(array_col, *PART_COLUMNS).columns)
    sizes = by_document.agg(F.sum(F.octet_length(F.to_json(array_col))).alias("bytes"))
    if oversized_row := sizes.filter(
        F.col("bytes") > DOCUMENT_BYTES.get(documents.sparkSession)
    ).first():
        raise DocumentTooLarge(
            f"{oversized_row.asDict()} is over {DOCUMENT_BYTES.key}."
            " Keep the collection in parts instead, by giving part_entries."
        )
    sorted_chunks = F.sort_array(F.collect_list(F.struct(PART_NO, array_col)))[
        array_col
    ]
    return by_document.agg(F.flatten(sorted_chunks).alias(array_col))
