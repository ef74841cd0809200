"""Locate, read and write collections in a data directory, regardless of which job produced them.

A directory stores a collection in one form: unchunked as `<name>.parquet`, chunked as
`<name>_parts.parquet`, or as a live table of either name maintained by a streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake import files
from wardlake.operators.nesting import is_chunked
from wardlake.schemas import PART_COLUMNS, PART_NO, Table
from wardlake.sources.tables import read_table, overwrite_table, table_path
from wardlake.streaming.live_table import KeyedTable, LiveTable

_PARTS = "_parts"


def get_storage_table(collection: Table, in_parts: bool) -> KeyedTable:
    """Return the table definition (name, columns, unique key) for the given collection layout."""
    if not in_parts:
        return KeyedTable(
            collection.name, collection.columns, upsert_keys=(collection.key,)
        )
    columns = collection.columns | PART_COLUMNS
    upsert_keys = (collection.key, PART_NO)
    return KeyedTable(collection.name + _PARTS, columns, upsert_keys=upsert_keys)


def read_collection_if_exists(
    spark: SparkSession, data_dir: str, collection: Table
) -> DataFrame | None:
    """Read the collection in its stored layout, or return None if it is not in `data_dir`."""
    for table in get_storage_table(collection, in_parts=False), get_storage_table(
        collection, in_parts=True
    ):
        if files.exists(spark, table_path(data_dir, table.name)):
            return read_table(spark, data_dir, table)
        if (live_table := LiveTable(spark, data_dir, table)).exists():
            return live_table.read()
    return None


def read_collection(spark: SparkSession, data_dir: str, collection: Table) -> DataFrame:
    documents = read_collection_if_exists(spark, data_dir, collection)
    return read_table(spark, data_dir, collection) if documents is None else documents


def collection_path(data_dir: str, name: str, in_parts: bool) -> str:
    return table_path(data_dir, name + _PARTS * in_parts)


def overwrite_collection(documents: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the collection using the layout of `documents`, and return the stored documents."""
    in_parts = is_chunked(documents)
    if files.exists(
        documents.sparkSession,
        other_layout_path := collection_path(out_dir, name, not in_parts),
    ):
        raise ValueError(
            f"{other_layout_path} holds the other layout; choose another folder."
        )
    return overwrite_table(documents, out_dir, name + _PARTS * in_parts)
