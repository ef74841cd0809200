"""Base aggregations for all reports, implemented for both storage layouts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.ages import GERIATRIC, PEDIATRIC, age_band
from wardlake.functions.times import to_calendar_date
from wardlake.operators.nesting import select_parent_rows, is_chunked
from wardlake.plans.documents.storage import read_collection
from wardlake.schemas import ACTIVITY_LOG, PART_NO, PATIENT_DOCS, PATIENTS, ROOMS, Table
from wardlake.sources.tables import read_table

COUNT_COLUMN = "patient_count"


@dataclass(frozen=True)
class Layout(ABC):
    """Aggregations over the store in `data_dir`.

    Each result has the group key as its first column and `patient_count` as its last.
    """

    spark: SparkSession
    data_dir: str

    name: ClassVar[str]
    band_of_unknown_age: ClassVar[str]

    @abstractmethod
    def patients(self) -> DataFrame:
        """Return one row per registered patient, with `age` and `gender`."""

    @abstractmethod
    def by_room(self) -> DataFrame:
        """Count distinct patients per `room_id`, with its `room_name`. Excludes unused rooms."""

    @abstractmethod
    def by_day(self) -> DataFrame:
        """Count distinct patients per `visit_date`. Null timestamps form their own group."""

    def by_age(self) -> DataFrame:
        return self._registered(F.col("age"))

    def by_gender(self) -> DataFrame:
        return self._registered(F.col("gender"))

    def by_age_band(self) -> DataFrame:
        return self._registered(
            age_band(F.col("age"), self.band_of_unknown_age).alias("age_band")
        )

    def _registered(self, group_key: Column) -> DataFrame:
        return self.patients().groupBy(group_key).agg(F.count("*").alias(COUNT_COLUMN))

    def _read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)


class RelationalLayout(Layout):
    """Flat tables. Distinct counts shuffle on (group, patient) to avoid skew from busy rooms."""

    name = "relational"
    band_of_unknown_age = GERIATRIC

    def patients(self) -> DataFrame:
        return self._read(PATIENTS)

    def by_room(self, include_unused: bool = False) -> DataFrame:
        # Aggregate first so that the join only processes one row per room.
        counts = self._attended_rooms()
        if include_unused:
            return (
                self._read(ROOMS)
                .join(counts, "room_id", "left")
                .fillna(0, COUNT_COLUMN)
            )
        return self._read(ROOMS).join(counts, "room_id")

    def by_day(self) -> DataFrame:
        grouped_by_date = self._read(ACTIVITY_LOG).groupBy(
            to_calendar_date("event_ts").alias("visit_date")
        )
        return grouped_by_date.agg(F.count_distinct("patient_id").alias(COUNT_COLUMN))

    def _attended_rooms(self) -> DataFrame:
        """Compute exact distinct patient counts per room, excluding activities without a room.

        Each patient's rooms are shuffled as bitmaps, one per block of 64 ids. This never needs more
        rows than (patient, room) pairs would, and needs far fewer when rooms share a block.
        """
        room_bitmaps = (
            self._read(ACTIVITY_LOG)
            .groupBy("patient_id", F.expr("room_id & -64 AS block_start"))
            .agg(F.expr("bit_or(shiftleft(1L, int(room_id & 63))) AS rooms"))
        )
        return (
            room_bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS place")
            .filter("bit_get(rooms, place) = 1")
            .groupBy(F.expr("block_start + place AS room_id"))
            .agg(F.count("patient_id").alias(COUNT_COLUMN))
        )


class DocumentLayout(Layout):
    """Patient documents. Values are deduplicated per document, so only counts are shuffled."""

    name = "document"
    band_of_unknown_age = PEDIATRIC

    def patients(self) -> DataFrame:
        return select_parent_rows(
            read_collection(self.spark, self.data_dir, PATIENT_DOCS)
        )

    def by_room(self) -> DataFrame:
        """Count documents per room.

        `room_name` is the minimum, across documents, of the first name each records for the room.
        """
        first_null_position = (
            "array_position(transform(ids, id -> id IS NULL), true) AS first_roomless"
        )
        first_position = "coalesce(array_position(ids, room_id), first_roomless)"
        visited_rooms = (
            self._histories(ids="room.room_id", names="room.room_name")
            .filter("array_size(ids) > 0")
            .selectExpr("*", first_null_position)
            .selectExpr("*", "explode(array_distinct(ids)) AS room_id")
            .selectExpr("*", f"get(names, {first_position} - 1) AS name")
        )
        # min() on strings requires a sort aggregate, so reduce the rows with a hash aggregate first.
        name_variants = _deduplicate_per_document(
            visited_rooms, "room_id", "name"
        ).groupBy("room_id", "name")
        agg_exprs = F.expr("min(name) AS room_name"), F.expr(
            f"sum(count) AS {COUNT_COLUMN}"
        )
        return name_variants.count().groupBy("room_id").agg(*agg_exprs)

    def by_day(self) -> DataFrame:
        """Count documents per day.

        Dates are `yyyy-MM-dd` strings here, as document stores have no date type.
        """
        visit_date_expr = (
            "explode(array_distinct(CAST(times AS array<date>))) AS visit_date"
        )
        visit_dates = self._histories(times="event_ts").selectExpr("*", visit_date_expr)
        counts = (
            _deduplicate_per_document(visit_dates, "visit_date")
            .groupBy("visit_date")
            .count()
        )
        return counts.selectExpr(
            "CAST(visit_date AS string)", f"count AS {COUNT_COLUMN}"
        )

    def _histories(self, **fields: str) -> DataFrame:
        """Project the given activity fields, so nested column pruning skips the activity text."""
        field_exprs = (f"activities.{path} AS {name}" for name, path in fields.items())
        documents = read_collection(self.spark, self.data_dir, PATIENT_DOCS)
        return documents.selectExpr("* EXCEPT (activities)", *field_exprs)


def _deduplicate_per_document(
    df: DataFrame, group_key: str, *value_columns: str
) -> DataFrame:
    """Deduplicate on `group_key` across a document's chunks, keeping the earliest chunk's row."""
    if not is_chunked(df):
        return df
    first_values = (F.min_by(name, PART_NO).alias(name) for name in value_columns)
    return df.groupBy("patient_id", group_key).agg(F.min(PART_NO), *first_values)
