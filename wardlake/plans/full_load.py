"""End-to-end pipeline: load workbooks into both layouts and publish the reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import files
from wardlake.operators.nesting import is_chunked
from wardlake.operators.relational import union_by_name
from wardlake.plans.documents.building import COLLECTIONS, Collection, build_collection
from wardlake.plans.documents.storage import collection_path, read_collection
from wardlake.plans.ingest.admission import require_no_rejections
from wardlake.plans.ingest.appending import validate_delivery, write_validated
from wardlake.plans.ingest.workbooks import (
    select_staged_rows,
    find_skipped_files,
    parse_typed_rows,
)
from wardlake.plans.reports.layouts import DocumentLayout, RelationalLayout
from wardlake.plans.reports.publishing import publish
from wardlake.runtime import (
    map_concurrently,
    materialize,
    new_output_dir,
    scratch_scope,
    run_concurrently,
)
from wardlake.schemas import PART_NO, RELATIONAL_TABLES, Table
from wardlake.sources.store import StoreAppend, fingerprints, name_for
from wardlake.sources.workbooks import HEADER_ROW, decode, read_workbooks


def load_workbooks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    documents_dir: str | None = None,
    all_or_nothing: bool = False,
    part_entries: int | None = None,
) -> DataFrame:
    """Append the workbooks to the four tables, overwrite both collections and return a summary.

    Tables are written to `store_dir`, as are the collections unless `documents_dir` is given.
    Rejected rows and skipped files are quarantined; with `all_or_nothing`, they fail the job
    before any write. Reruns and restarts are idempotent. The summary has one row for each of the
    six targets, with written and rejected row counts, embedded entry count and time range.
    If `part_entries` is set, the collections are stored in chunks of at most that many entries.
    """
    store_dir = store_dir or new_output_dir(spark, "store")
    documents_dir = documents_dir or store_dir
    store = _load_delivery(
        spark, data_dir, store_dir, documents_dir, all_or_nothing, part_entries
    )
    return union_by_name(
        [
            *(_summarise_table(store, table) for table in RELATIONAL_TABLES),
            *(
                _summarise_collection(spark, documents_dir, collection)
                for collection in COLLECTIONS
            ),
        ]
    )


def workbooks_to_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
    part_entries: int | None = None,
) -> DataFrame:
    """Load the workbooks into `store_dir`, then publish both layouts' reports to `out_dir`."""
    store_dir = store_dir or new_output_dir(spark, "store")
    _load_delivery(
        spark,
        data_dir,
        store_dir,
        store_dir,
        all_or_nothing=False,
        part_entries=part_entries,
    )
    layouts = [RelationalLayout(spark, store_dir), DocumentLayout(spark, store_dir)]
    reports_dir = out_dir or f"{store_dir}/reports"
    published = map_concurrently(
        spark, layouts, lambda layout: publish(layout, reports_dir)
    )
    return union_by_name(
        report_lines.select(F.lit(layout.name).alias("layout"), "*")
        for layout, report_lines in published.items()
    )


def _load_delivery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    documents_dir: str,
    all_or_nothing: bool,
    part_entries: int | None,
) -> StoreAppend:
    """Load the delivery into the tables and collections, skipping targets already loaded."""

    def get_marker_path(collection: Collection) -> str:
        # The marker is inside the collection directory, so an overwrite by another job removes it.
        path = collection_path(
            documents_dir, collection.documents.name, part_entries is not None
        )
        return f"{path}/_{store.delivery_id}"

    def write_collection(collection: Collection) -> None:
        build_collection(collection, delivery, documents_dir, part_entries)
        files.touch(spark, get_marker_path(collection))

    with scratch_scope(spark):
        typed_rows = materialize(
            parse_typed_rows(decode(read_workbooks(spark, data_dir)))
        )
        file_digests = typed_rows.filter(F.col("src_row") == HEADER_ROW).select(
            "file_path", "digest"
        )
        store = StoreAppend(
            spark, store_dir, name_for("workbooks", *fingerprints([file_digests]))
        )
        delivery = {
            table: select_staged_rows(typed_rows, table) for table in RELATIONAL_TABLES
        }
        stale_collections = (
            collection
            for collection in COLLECTIONS
            if not files.exists(spark, get_marker_path(collection))
        )
        write_tasks = [
            partial(write_collection, collection) for collection in stale_collections
        ]
        if not store.is_finished():
            if all_or_nothing:
                require_no_rejections({"files": find_skipped_files(typed_rows)})
            validated = validate_delivery(
                store, delivery, RELATIONAL_TABLES, all_or_nothing
            )
            store.begin()
            write_tasks.append(lambda: write_validated(store, validated))
            write_tasks.append(
                lambda: store.quarantine("files", find_skipped_files(typed_rows))
            )
        run_concurrently(spark, *write_tasks)
    store.finish()
    return store


def _summarise_table(store: StoreAppend, table: Table) -> DataFrame:
    df = union_by_name([store.appended(table), store.refusal_reasons(table.name)])
    event_ts = (
        F.col("event_ts")
        if "event_ts" in table.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return df.select(
        F.lit(table.name).alias("target"),
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
        F.count("reason").alias("rows_refused"),
        F.lit(0).cast("bigint").alias("entries"),
        F.min(event_ts).alias("first_ts"),
        F.max(event_ts).alias("last_ts"),
    )


def _summarise_collection(
    spark: SparkSession, documents_dir: str, collection: Collection
) -> DataFrame:
    timestamps = F.col(collection.field)["event_ts"]
    documents = read_collection(spark, documents_dir, collection.documents)
    is_first_chunk = F.col(PART_NO) == 1 if is_chunked(documents) else F.lit(True)
    return documents.select(
        F.lit(collection.documents.name).alias("target"),
        F.count_if(is_first_chunk).alias("rows_written"),
        F.lit(0).cast("bigint").alias("rows_refused"),
        F.coalesce(F.sum(F.array_size(timestamps)), F.lit(0)).alias("entries"),
        F.min(F.array_min(timestamps)).alias("first_ts"),
        F.max(F.array_max(timestamps)).alias("last_ts"),
    )
