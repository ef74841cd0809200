"""Incremental updates to the patient collection, without a full rebuild from the tables.

Both jobs write the new version of the collection to `out_dir` and leave the previous one unchanged.
A restart therefore reads the same input and applies the change exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.nesting import (
    select_parent_rows,
    is_chunked,
    nest_children,
    unwind,
)
from wardlake.operators.relational import has_at_most_rows, union_by_name
from wardlake.plans.documents.entries import activity_entry, with_room_name
from wardlake.plans.documents.storage import read_collection, overwrite_collection
from wardlake.plans.ingest.admission import (
    filter_accepted,
    distinct_ids,
    validate_log_rows,
    row_rejection_reason,
    filter_rejected,
)
from wardlake.plans.ingest.sheets import stage_sheets
from wardlake.plans.ingest.staging import last_per_key
from wardlake.runtime import (
    materialize,
    new_output_dir,
    scratch_scope,
    run_concurrently,
)
from wardlake.schemas import ACTIVITY_LOG, PART_NO, PATIENT_DOCS, PATIENTS, ROOMS
from wardlake.settings import ROOM_MAP_SIZE
from wardlake.sources.tables import (
    quarantine_dir,
    read_table,
    overwrite_table,
    require_distinct_dirs,
)


def merge_patient_docs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Merge the sheets into the collection in `stored_dir`, which defaults to `data_dir`.

    Each patient is upserted from their last sheet row, and incoming activities are appended.
    If `part_entries` is set, the result is chunked, with at most that many entries per new chunk.
    """
    stored_dir = stored_dir or data_dir
    out_dir = out_dir or new_output_dir(spark, "documents")
    require_distinct_dirs(spark, stored_dir, out_dir)
    patients = stage_sheets(spark, data_dir, PATIENTS).withColumn(
        "reason", row_rejection_reason(PATIENTS, limits={})
    )
    with scratch_scope(spark):
        latest_patients, rooms, validated_log = run_concurrently(
            spark,
            lambda: materialize(last_per_key(patients, PATIENTS)),
            lambda: materialize(
                last_per_key(stage_sheets(spark, data_dir, ROOMS), ROOMS)
            ),
            lambda: materialize(
                validate_log_rows(stage_sheets(spark, data_dir, ACTIVITY_LOG), known={})
            ),
        )
        rejected = union_by_name(
            [filter_rejected(patients), filter_rejected(validated_log)]
        )
        overwrite_table(rejected, quarantine_dir(out_dir), PATIENT_DOCS.name)

        existing_docs = read_collection(spark, stored_dir, PATIENT_DOCS)
        activities = with_room_name(filter_accepted(validated_log), rooms)
        merged_docs = _update_documents(
            existing_docs, latest_patients, activities, part_entries
        )
        return overwrite_collection(merged_docs, out_dir, PATIENT_DOCS.name)


def _update_documents(
    existing_docs: DataFrame,
    patients: DataFrame,
    activities: DataFrame,
    part_entries: int | None,
) -> DataFrame:
    """Rebuild the documents affected by the delivery, or all documents if the layout changes."""
    incoming_ids = materialize(distinct_ids(PATIENTS, patients, activities))
    same_layout = is_chunked(existing_docs) == (part_entries is not None)
    affected_docs = (
        existing_docs.join(incoming_ids, "patient_id", "left_semi")
        if same_layout
        else existing_docs
    )

    retained_patients = (
        select_parent_rows(affected_docs)
        .select(*PATIENTS.columns)
        .join(patients, "patient_id", "left_anti")
    )
    existing_entries = unwind(affected_docs, "activities").select(
        "patient_id",
        F.lit(0).alias("src_idx"),
        F.col("entry_no").alias("src_row"),
        "entry",
    )
    new_entries = activities.select(
        "patient_id", "src_idx", "src_row", activity_entry().alias("entry")
    )
    updated_docs = nest_children(
        patients.unionByName(retained_patients),
        materialize(existing_entries.unionByName(new_entries)),
        "patient_id",
        ["src_idx", "src_row"],
        F.col("entry"),
        "activities",
        part_entries,
    )
    if not same_layout:
        return updated_docs
    unchanged_docs = existing_docs.join(incoming_ids, "patient_id", "left_anti")
    activities_or_empty = F.coalesce("activities", F.array())
    return updated_docs.unionByName(
        unchanged_docs.withColumn("activities", activities_or_empty)
    )


def refresh_embedded_room_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update embedded room names to their current values, for rooms found in the rooms table.

    Preserves the collection's layout. Returns its rows, each with a `changed_entries` count.
    """
    out_dir = out_dir or new_output_dir(spark, "documents")
    require_distinct_dirs(spark, data_dir, out_dir)
    documents = _with_current_rooms(
        read_collection(spark, data_dir, PATIENT_DOCS),
        read_table(spark, data_dir, ROOMS),
    )

    def get_current_room(entry: Column) -> Column:
        return F.try_element_at("current_rooms", entry["room"]["room_id"])

    def is_outdated(entry: Column) -> Column:
        return get_current_room(entry) != entry["room"]

    def refresh_entry(entry: Column) -> Column:
        return entry.withField(
            "room", F.coalesce(get_current_room(entry), entry["room"])
        )

    changed_count = F.coalesce(
        F.array_size(F.filter("activities", is_outdated)), F.lit(0)
    )
    refreshed = (
        documents.withColumn("changed_entries", changed_count.cast("bigint"))
        .withColumn("activities", F.transform("activities", refresh_entry))
        .drop("current_rooms")
    )
    overwrite_collection(refreshed.drop("changed_entries"), out_dir, PATIENT_DOCS.name)
    return refreshed


def _with_current_rooms(documents: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add `current_rooms`, an id-to-room map covering at least the rooms each row references."""
    map_entry = F.struct("room_id", F.struct("room_id", "room_name"))
    room_map = F.map_from_entries(F.collect_list(map_entry)).alias("current_rooms")
    if has_at_most_rows(rooms, ROOM_MAP_SIZE.get(rooms.sparkSession)):
        # Share one small lookup map across all documents to avoid shuffling them.
        return documents.withColumn("current_rooms", rooms.agg(room_map).scalar())

    join_keys = ["patient_id", PART_NO] if is_chunked(documents) else ["patient_id"]
    referenced_room_id = F.explode(F.array_distinct("activities.room.room_id")).alias(
        "room_id"
    )
    per_row_maps = (
        documents.select(*join_keys, referenced_room_id)
        .join(rooms, "room_id")
        .groupBy(*join_keys)
        .agg(room_map)
    )
    return documents.join(per_row_maps, join_keys, "left").select(
        *documents.columns, "current_rooms"
    )
