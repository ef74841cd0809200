"""Append incoming sheets to the relational store.

Sheets are read from `data_dir` and the store is in `store_dir`. A missing table is seeded from the
table of the same name in `data_dir`, if present. All rows are validated before the first write,
rejected rows are quarantined in the store, and reruns and restarts are idempotent. With
`all_or_nothing`, a single rejected row fails the job before it writes anything.

A delivery is identified by its content fingerprint. If it resends the log sheets of an earlier one,
e.g. to add a missing patient, previously loaded rows keep their ids and only the rest are
revalidated. To load identical sheets again on purpose, give each delivery a unique `delivery_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.numbering import number_rows
from wardlake.operators.relational import union_by_name
from wardlake.plans.ingest.admission import (
    filter_accepted,
    get_ids_after_append,
    validate_log_rows,
    validate_parent_rows,
    filter_rejected,
    require_no_rejections,
)
from wardlake.plans.ingest.sheets import (
    SHEETS_BY_TABLE,
    sheet_fingerprints,
    stage_sheets,
)
from wardlake.plans.ingest.staging import SOURCE_ORDER, Delivery
from wardlake.runtime import (
    map_concurrently,
    materialize,
    new_output_dir,
    scratch_scope,
    run_concurrently,
)
from wardlake.schemas import (
    ACTIVITY_LOG,
    LOG_TABLES,
    PARENT_TABLES,
    RELATIONAL_TABLES,
    ROOM_LOG,
    Table,
)
from wardlake.sources.store import StoreAppend, name_for

# Audit table with the load outcome of every input row.
RECEIPTS = Table(
    "receipts",
    {
        "sheet": "string",
        "src_row": "bigint",
        "outcome": "string",
        "stored_id": "bigint",
    },
)


def append_delivery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    all_or_nothing: bool = False,
    delivery_id: str | None = None,
) -> DataFrame:
    """Append all five sheets, and return each input row's outcome and stored id.

    The outcome is 'loaded' or the first rule violated: 'null_key', 'too_long' or 'duplicate_key'
    for patients and rooms; 'bad_time', 'unknown_patient' or 'unknown_room' for log rows. Logs allow
    null foreign keys, blank timestamps and duplicates. Log ids are assigned in source order,
    continuing from the highest existing id.
    """
    store = _append_delivery(
        spark, data_dir, store_dir, RELATIONAL_TABLES, all_or_nothing, delivery_id
    )
    return store.appended(RECEIPTS)


def load_activity_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    all_or_nothing: bool = False,
    delivery_id: str | None = None,
) -> DataFrame:
    """Append both activity sheets to the activity log, and return the appended rows.

    Applies the same rules as `append_delivery`. Rows may reference patients and rooms that the
    delivery would add; this job does not write those, but `append_delivery` can do so afterwards.
    """
    store = _append_delivery(
        spark, data_dir, store_dir, [ACTIVITY_LOG], all_or_nothing, delivery_id
    )
    return store.appended(ACTIVITY_LOG)


def load_room_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    all_or_nothing: bool = False,
    delivery_id: str | None = None,
) -> DataFrame:
    """Append the status sheet to the room log, and return the appended rows.

    Applies the same rules as `append_delivery`. Rows may reference rooms that the delivery would
    add; this job does not write those, but `append_delivery` can do so afterwards.
    """
    store = _append_delivery(
        spark, data_dir, store_dir, [ROOM_LOG], all_or_nothing, delivery_id
    )
    return store.appended(ROOM_LOG)


def _append_delivery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    tables: Sequence[Table],
    all_or_nothing: bool,
    delivery_id: str | None,
) -> StoreAppend:
    required_tables = dict.fromkeys(
        required for table in tables for required in (*table.parents, table)
    )
    fingerprints = sheet_fingerprints(spark, data_dir, required_tables)
    delivery_name = name_for(
        "sheets", delivery_id, *(table.name for table in tables), *fingerprints.values()
    )
    store = StoreAppend(
        spark,
        store_dir or new_output_dir(spark, "store"),
        delivery_name,
        seed_dir=data_dir,
    )
    if store.is_finished():
        return store

    delivery = {
        table: stage_sheets(spark, data_dir, table) for table in required_tables
    }
    source_ids = {
        t: name_for(t.name, delivery_id, fingerprints[t])
        for t in tables
        if t in LOG_TABLES
    }
    receipts = []
    for log_table, source_id in source_ids.items():
        if previous_deliveries := store.earlier_deliveries_of(source_id):
            receipts.append(_read_loaded_receipts(previous_deliveries, log_table))
            delivery[log_table] = delivery[log_table].join(
                receipts[-1], ["sheet", "src_row"], "left_anti"
            )

    with scratch_scope(spark):
        validated = validate_delivery(store, delivery, tables, all_or_nothing)
        receipts += [_build_receipts(df, table) for table, df in validated.items()]
        store.begin()
        write_validated(store, validated)
        store.append(RECEIPTS, union_by_name(receipts))
    for source_id in source_ids.values():
        store.record_source(source_id)
    store.finish()
    return store


def _read_loaded_receipts(
    deliveries: Sequence[StoreAppend], log_table: Table
) -> DataFrame:
    """Return the receipts of the rows loaded into `log_table` by any of `deliveries`."""
    receipts = union_by_name(delivery.appended(RECEIPTS) for delivery in deliveries)
    is_source_sheet = F.col("sheet").isin(
        [sheet.name for sheet in SHEETS_BY_TABLE[log_table]]
    )
    return receipts.filter(is_source_sheet & (F.col("outcome") == "loaded")).distinct()


def validate_delivery(
    store: StoreAppend,
    delivery: Delivery,
    tables: Sequence[Table],
    all_or_nothing: bool,
) -> Delivery:
    """Validate the rows for `tables`, adding `reason` and a `log_id` for accepted log rows."""

    def validate_table(table: Table) -> DataFrame:
        if table in PARENT_TABLES:
            return materialize(
                validate_parent_rows(delivery[table], table, store.earlier_rows(table))
            )
        validated_log, start_id = run_concurrently(
            store.spark,
            lambda: validate_log_rows(
                delivery[table], get_known_parent_ids(store, delivery, table)
            ),
            lambda: next_log_id(store, table),
        )
        return number_rows(
            validated_log,
            SOURCE_ORDER,
            table.key,
            start_id,
            only=F.col("reason").isNull(),
        )

    validated = map_concurrently(store.spark, tables, validate_table)
    if all_or_nothing:
        require_no_rejections({table.name: df for table, df in validated.items()})
    return validated


def get_known_parent_ids(
    store: StoreAppend, delivery: Delivery, log_table: Table
) -> dict[Table, DataFrame]:
    """Return the parent ids `log_table` may reference: existing ids and those in the delivery."""
    return {
        parent: get_ids_after_append(
            parent, store.earlier_rows(parent), delivery[parent]
        )
        for parent in log_table.parents
    }


def next_log_id(store: StoreAppend, log_table: Table) -> int:
    (max_id,) = store.earlier_rows(log_table).agg(F.max(log_table.key)).first()
    return 1 if max_id is None else max_id + 1


def write_validated(store: StoreAppend, validated: Delivery) -> None:
    """Quarantine rejected rows and append accepted rows, writing parent tables before logs."""

    def quarantine_rejected(table: Table) -> None:
        store.quarantine(table.name, filter_rejected(validated[table]).drop("log_id"))

    def append_accepted(table: Table) -> None:
        store.append(table, filter_accepted(validated[table]))

    pre_append_steps = (store.create_if_absent, quarantine_rejected)
    run_concurrently(
        store.spark,
        *(partial(step, table) for step in pre_append_steps for table in validated),
    )
    for tables in PARENT_TABLES, LOG_TABLES:
        map_concurrently(store.spark, validated.keys() & tables, append_accepted)


def _build_receipts(validated: DataFrame, table: Table) -> DataFrame:
    return validated.select(
        "sheet",
        "src_row",
        F.coalesce("reason", F.lit("loaded")).alias("outcome"),
        F.when(F.col("reason").isNull(), F.col(table.key)).alias("stored_id"),
    )
