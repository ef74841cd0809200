"""A merge-on-read Parquet table that is maintained by a stream and can be read at any time.

Parquet files are immutable, so a batch writes only its changed rows, and readers take the latest
version of each key. Every few batches the table is compacted into a full snapshot to keep reads
cheap. Snapshots alternate between two directories (slots), so storage is bounded and the latest
snapshot is never the one being overwritten. A batch is committed only once its marker file exists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import files
from wardlake.runtime import materialize
from wardlake.schemas import Table
from wardlake.settings import COMPACTION_BATCHES
from wardlake.sources.tables import conform_to_schema, empty_table

_ALTERNATE_SLOT = {"a": "b", "b": "a"}
_BATCH_MARKER_PREFIX = "_batch_"


@dataclass(frozen=True, eq=False)
class KeyedTable(Table):
    """A table that supports upserts, which replace all rows with matching `upsert_keys`."""

    upsert_keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class LiveTable:
    """Read and write `table` under `folder`. Upserts require a `KeyedTable`."""

    spark: SparkSession
    folder: str
    table: Table

    def exists(self) -> bool:
        return bool(self._version(before=None)[1])

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table with `df` ahead of the first batch, unless it already exists."""
        if not self.exists():
            self.replace(df, batch_no=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version preceding batch `before`."""
        slot, batch_nos = self._version(before)
        if not batch_nos:
            return empty_table(self.spark, self.table)
        snapshot_df = self.spark.read.schema(self.table.ddl).parquet(self._path(slot))
        if len(batch_nos) == 1:
            return snapshot_df
        changes_df = self.spark.read.schema(f"{self.table.ddl}, batch bigint").parquet(
            *(f"{self._path(slot)}/changes-{batch_no}" for batch_no in batch_nos[1:])
        )
        latest_df = changes_df.groupBy(*self.table.upsert_keys).agg(
            F.max("batch").alias("batch")
        )
        return self._overlay(
            snapshot_df,
            changes_df.join(latest_df, latest_df.columns).drop("batch"),
            latest_df,
        )

    def replace(self, df: DataFrame, batch_no: int) -> None:
        """Overwrite the table with `df` as a new snapshot."""
        slot, _ = self._version(before=batch_no)
        target_path = self._path(_ALTERNATE_SLOT[slot])
        conform_to_schema(df, self.table).write.mode("overwrite").parquet(target_path)
        files.touch(self.spark, f"{target_path}/{_BATCH_MARKER_PREFIX}{batch_no}")

    def upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        """Upsert `updates_df`, replacing existing rows with matching keys."""
        slot, batch_nos = self._version(before=batch_no)
        if not batch_nos:
            self.replace(updates_df, batch_no)
        elif len(batch_nos) >= COMPACTION_BATCHES.get(self.spark):
            updates_df = materialize(updates_df)
            self.replace(
                self._overlay(self.read(before=batch_no), updates_df, updates_df),
                batch_no,
            )
        else:
            changes_df = updates_df.withColumn("batch", F.lit(batch_no).cast("bigint"))
            changes_df.write.mode("overwrite").parquet(
                f"{self._path(slot)}/changes-{batch_no}"
            )
            files.touch(
                self.spark, f"{self._path(slot)}/{_BATCH_MARKER_PREFIX}{batch_no}"
            )

    def _overlay(
        self, base_df: DataFrame, updates_df: DataFrame, updated_keys_df: DataFrame
    ) -> DataFrame:
        unchanged_df = base_df.join(
            updated_keys_df, list(self.table.upsert_keys), "left_anti"
        )
        return unchanged_df.unionByName(updates_df).select(*self.table.columns)

    def _version(self, before: int | None) -> tuple[str, list[int]]:
        """Return the latest version's slot and batch numbers. The first batch is the snapshot."""
        versions = []
        for slot in _ALTERNATE_SLOT:
            markers = files.glob_names(
                self.spark, f"{self._path(slot)}/{_BATCH_MARKER_PREFIX}*"
            )
            committed = sorted(
                int(name.removeprefix(_BATCH_MARKER_PREFIX)) for name in markers
            )
            versions.append(
                ([n for n in committed if before is None or n < before], slot)
            )
        batch_nos, slot = max(versions)
        return slot, batch_nos

    def _path(self, slot: str) -> str:
        return f"{self.folder}/{self.table.name}/{slot}"
