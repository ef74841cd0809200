"""Rebuild a document collection from a delivery (full refresh).

Documents have no length or foreign key constraints, so they accept rows that the tables reject.
The first row for each id supplies the document's values. Its history stays in source order and is
never sorted by time. Rows with a null or duplicate id or an unparseable timestamp are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from wardlake.operators.nesting import nest_children
from wardlake.operators.relational import union_by_name
from wardlake.plans.documents.entries import (
    activity_entry,
    flatten_statuses,
    status_entry,
    with_room_name,
)
from wardlake.plans.documents.storage import overwrite_collection
from wardlake.plans.ingest.admission import (
    filter_accepted,
    validate_log_rows,
    validate_parent_rows,
    row_rejection_reason,
    filter_rejected,
)
from wardlake.plans.ingest.sheets import stage_sheets
from wardlake.plans.ingest.staging import SOURCE_ORDER, Delivery, last_per_key
from wardlake.runtime import (
    materialize,
    new_output_dir,
    scratch_scope,
    run_concurrently,
)
from wardlake.schemas import (
    ACTIVITY_LOG,
    PATIENT_DOCS,
    PATIENTS,
    ROOM_DOCS,
    ROOM_LOG,
    ROOMS,
    Table,
)
from wardlake.sources.tables import quarantine_dir, overwrite_table


@dataclass(frozen=True)
class Collection:
    """Mapping from relational tables to a document collection.

    `documents` has one document per `parent` row, with each `log` row nested as an `entry` in the
    array column `field`.
    """

    documents: Table
    parent: Table
    log: Table
    field: str
    entry: Callable[[], Column]


PATIENT_COLLECTION = Collection(
    PATIENT_DOCS, PATIENTS, ACTIVITY_LOG, "activities", activity_entry
)
ROOM_COLLECTION = Collection(ROOM_DOCS, ROOMS, ROOM_LOG, "statuses", status_entry)
COLLECTIONS = (PATIENT_COLLECTION, ROOM_COLLECTION)


def load_patient_docs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Rebuild the patient collection in `out_dir` from the sheets, and return its documents.

    If `part_entries` is set, documents are stored in chunks of at most that many activities.
    """
    return _load_from_sheets(spark, data_dir, out_dir, PATIENT_COLLECTION, part_entries)


def load_room_docs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Rebuild the room collection in `out_dir` from the sheets, and return it flattened.

    If `part_entries` is set, documents are stored in chunks of at most that many statuses.
    """
    stored_df = _load_from_sheets(
        spark, data_dir, out_dir, ROOM_COLLECTION, part_entries
    )
    return flatten_statuses(stored_df)


def _load_from_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    collection: Collection,
    part_entries: int | None,
) -> DataFrame:
    log_table = collection.log
    out_dir = out_dir or new_output_dir(spark, "documents")
    delivery = {
        parent: stage_sheets(spark, data_dir, parent) for parent in log_table.parents
    }
    with scratch_scope(spark):
        delivery[log_table] = materialize(stage_sheets(spark, data_dir, log_table))
        return build_collection(collection, delivery, out_dir, part_entries)


def build_collection(
    collection: Collection,
    delivery: Delivery,
    out_dir: str,
    part_entries: int | None = None,
) -> DataFrame:
    """Overwrite the collection and its quarantine table, and return the stored documents."""
    parent = collection.parent
    name = collection.documents.name
    array_col = collection.field
    parent_df = validate_parent_rows(
        delivery[parent], parent, fault=row_rejection_reason(parent, limits={})
    )
    parent_df, log_df = materialize(parent_df), validate_log_rows(
        delivery[collection.log], known={}
    )

    def write_quarantine() -> DataFrame:
        return overwrite_table(
            union_by_name([filter_rejected(parent_df), filter_rejected(log_df)]),
            quarantine_dir(out_dir),
            name,
        )

    def write_documents() -> DataFrame:
        children = filter_accepted(log_df)
        if collection is PATIENT_COLLECTION:
            children = with_room_name(
                children, materialize(last_per_key(delivery[ROOMS], ROOMS))
            )
        accepted_parents = filter_accepted(parent_df).select(*parent.columns)
        entry = collection.entry()
        documents = nest_children(
            accepted_parents,
            children,
            parent.key,
            SOURCE_ORDER,
            entry,
            array_col,
            part_entries,
        )
        return overwrite_collection(documents, out_dir, name)

    stored_df, _ = run_concurrently(
        log_df.sparkSession, write_documents, write_quarantine
    )
    return stored_df
