"""Helpers for reading tables as streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardlake import files
from wardlake.runtime import scratch_scope
from wardlake.schemas import Table
from wardlake.settings import BATCH_BYTES
from wardlake.sources.tables import (
    conform_to_schema,
    empty_table,
    read_table,
    table_path,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_file_stream_reader(spark: SparkSession, ddl: str) -> DataStreamReader:
    return spark.readStream.schema(ddl).options(
        recursiveFileLookup="true",
        maxBytesPerTrigger=str(BATCH_BYTES.get(spark)),
        # By default, Spark ignores new files whose modification time is over a week old.
        maxFileAge="36500d",
    )


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    # A plain path must be a directory, whereas a glob pattern also matches a single file.
    pattern = table_path(folder, "{" + table.name + "}")
    return build_file_stream_reader(spark, table.ddl).parquet(pattern)


def run(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    checkpoint_name: str,
    every: str | None,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its number to `process_batch`, which must be idempotent."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_no)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/_progress/{checkpoint_name}")
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def require_unchanged(
    spark: SparkSession, out_dir: str, name: str, value: float
) -> None:
    """Record a parameter that affects the stored output, and raise if it changes on restart."""
    folder = f"{out_dir}/_progress"
    recorded = files.glob_names(spark, f"{folder}/{name}=*")
    if recorded and recorded != [f"{name}={value}"]:
        raise ValueError(
            f"The stream in {out_dir} began with {recorded[0]}; use a new folder."
        )
    files.touch(spark, f"{folder}/{name}={value}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, as exact aggregation state is unbounded."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def append_batch(df: DataFrame, folder: str, table: Table, batch_no: int) -> None:
    """Append a batch as its own partition. A replay overwrites it, so the write is idempotent."""
    partition_path = f"{table_path(folder, table.name)}/batch={batch_no}"
    conform_to_schema(df, table).write.mode("overwrite").parquet(partition_path)


def read_batches(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Return all rows written by `append_batch`, or an empty DataFrame before the first batch."""
    if not files.exists(spark, table_path(folder, table.name)):
        return empty_table(spark, table)
    return read_table(spark, folder, table)
