"""Synchronize the relational and document stores after their loads have diverged."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import epoch_seconds
from wardlake.operators.nesting import select_parent_rows, nest_children, unwind
from wardlake.operators.numbering import number_rows
from wardlake.operators.ordered import OrderedGroups
from wardlake.operators.relational import union_by_name
from wardlake.plans.documents.entries import activity_entry, with_room_name
from wardlake.plans.documents.storage import (
    read_collection_if_exists,
    read_collection,
    overwrite_collection,
)
from wardlake.plans.ingest.admission import (
    filter_accepted,
    row_rejection_reason,
    reject_orphans,
    filter_rejected,
)
from wardlake.plans.ingest.appending import next_log_id
from wardlake.runtime import (
    materialize_and_clean_up,
    map_concurrently,
    materialize,
    new_output_dir,
)
from wardlake.schemas import ACTIVITY_LOG, PATIENT_DOCS, PATIENTS, ROOMS
from wardlake.sources.store import StoreAppend

_ENTRY_COLUMNS = ("entry.event_ts", "entry.activity", "entry.room.*")


def sync_stores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    documents_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Sync patients and activities in both directions between the tables and patient collection.

    The tables are in `store_dir`, as is the collection unless `documents_dir` is given. Missing
    datasets are seeded from `data_dir`. Rows and entries are matched as in `reconcile_stores`, with
    duplicates paired in order. The table's age and gender take precedence on conflict. Patients and
    entries that fail table validation stay in the collection and are recorded in the quarantine.
    The sync is idempotent.

    Returns the new collection with one row per entry, its `log_id`, and its `action`: 'matched',
    'to_documents', 'to_tables' or 'refused'. An empty history yields one row with `entry_no` 0.
    """
    store_dir = store_dir or new_output_dir(spark, "store")
    documents_dir = documents_dir or store_dir
    store = StoreAppend(spark, store_dir, "sync", seed_dir=data_dir).anew()
    documents = read_collection_if_exists(spark, documents_dir, PATIENT_DOCS)
    if documents is None:
        documents = read_collection(spark, data_dir, PATIENT_DOCS)

    # Write the tables first: after a failure between the writes, a rerun sees those rows as matched.
    annotated_docs = materialize_and_clean_up(
        spark, lambda: _backfill_tables(store, documents, part_entries)
    )
    synced_docs = annotated_docs.withColumn("activities", F.col("activities.entry"))
    overwrite_collection(synced_docs, documents_dir, PATIENT_DOCS.name)
    entries = unwind(annotated_docs, "activities", keep_empty=True).withColumnRenamed(
        "entry", "traced"
    )
    return entries.select("*", "traced.*").select(
        "patient_id", "entry_no", "age", "gender", *_ENTRY_COLUMNS, "log_id", "action"
    )


def _backfill_tables(
    store: StoreAppend, documents: DataFrame, part_entries: int | None
) -> DataFrame:
    """Append missing table rows and return the documents with `log_id` and `action` per entry."""
    existing_patients = store.earlier_rows(PATIENTS)
    rooms = store.earlier_rows(ROOMS)
    new_patients = (
        select_parent_rows(documents)
        .select(*PATIENTS.columns)
        .join(existing_patients, "patient_id", "left_anti")
    )
    new_patients = materialize(
        new_patients.withColumn("reason", row_rejection_reason(PATIENTS))
    )

    match_results = materialize(
        _match_log_to_entries(
            with_room_name(store.earlier_rows(ACTIVITY_LOG), rooms), documents
        )
    )
    unmatched_entries = (
        match_results.filter(F.col("log_id").isNull())
        .drop("log_id")
        .select("*", *_ENTRY_COLUMNS)
    )
    valid_parents = {
        PATIENTS: existing_patients.unionByName(filter_accepted(new_patients)),
        ROOMS: rooms,
    }
    validated_entries = number_rows(
        reject_orphans(
            unmatched_entries.withColumn("reason", F.lit(None)),
            valid_parents,
            "unknown",
        ),
        ["patient_id", "entry_no"],
        "log_id",
        next_log_id(store, ACTIVITY_LOG),
        only=F.col("reason").isNull(),
    )

    store.begin()
    map_concurrently(
        store.spark, (PATIENTS, ROOMS, ACTIVITY_LOG), store.create_if_absent
    )
    for table, df in (PATIENTS, new_patients), (
        ACTIVITY_LOG,
        validated_entries.drop("entry"),
    ):
        replace(store, delivery_id="sync").quarantine(
            f"unsynced_{table.name}", filter_rejected(df)
        )
        store.append(table, filter_accepted(df))
    store.finish()

    action = (
        F.when(F.col("entry_no").isNull(), "to_documents")
        .when(F.col("was_logged"), "matched")
        .when(F.col("reason").isNull(), "to_tables")
        .otherwise("refused")
    )
    logged_entries = match_results.filter(F.col("log_id").isNotNull()).withColumn(
        "was_logged", F.lit(True)
    )
    entries = union_by_name([logged_entries, validated_entries]).withColumn(
        "is_added", F.col("entry_no").isNull()
    )
    return nest_children(
        existing_patients.unionByName(new_patients.drop("reason")),
        entries,
        "patient_id",
        ["is_added", "entry_no", "log_id"],
        F.struct("entry", "log_id", action.alias("action")),
        "activities",
        part_entries,
    )


def _match_log_to_entries(activity_log: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per `entry`, with its `log_id`, its `entry_no`, or both when matched.

    The n-th log row with a given match key is paired with the n-th document entry with that key.
    The data is shuffled once, by patient, which leaves it in the cheapest order to write and nest.
    """
    log_entries = activity_log.filter(F.col("patient_id").isNotNull()).withColumn(
        "entry", activity_entry()
    )
    combined = union_by_name([log_entries, unwind(documents, "activities")]).select(
        "patient_id",
        "log_id",
        "entry_no",
        epoch_seconds(F.col("entry.event_ts")).alias("second"),
        *_ENTRY_COLUMNS,
        F.col("log_id").isNull().alias("is_embedded"),
        F.col("entry").isNotNull().alias("has_entry"),
        F.col("entry.room").isNotNull().alias("has_room"),
    )
    match_keys = ["second", "room_id", "activity"]
    group_keys = [*match_keys, "is_embedded"]
    is_group_start = ~F.col("before").eqNullSafe(F.struct(*group_keys))
    histories = (
        OrderedGroups.of(combined, ["patient_id"], [*group_keys, "log_id", "entry_no"])
        .with_previous("before", *group_keys)
        .with_running_sum("place", F.lit(1))
        .with_latest("first_place", F.when(is_group_start, F.col("place")))
    )
    document_priority_columns = ("event_ts", "room_name", "has_entry", "has_room")
    pairs = histories.aggregate(
        [*match_keys, F.col("place") - F.col("first_place")],
        *(F.max(name).alias(name) for name in ("log_id", "entry_no")),
        *(
            F.max_by(name, "is_embedded").alias(name)
            for name in document_priority_columns
        ),
    )
    entry = activity_entry().withField(
        "room", F.when(F.col("has_room"), activity_entry()["room"])
    )
    entry = F.when(F.col("has_entry"), entry).alias("entry")
    return pairs.select("patient_id", "log_id", "entry_no", entry)
