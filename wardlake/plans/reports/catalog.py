"""Definitions of the eight reports, shared by both layouts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.plans.reports.layouts import COUNT_COLUMN, Layout

TOP_SIZE = 5


def largest_first(counts: DataFrame) -> DataFrame:
    """Sort groups by descending count, breaking ties by ascending group key with nulls first."""
    return counts.orderBy(F.desc(COUNT_COLUMN), counts.columns[0])


def largest(counts: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    return largest_first(counts).limit(size)


def smallest(counts: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    return counts.orderBy(COUNT_COLUMN, counts.columns[0]).limit(size)


@dataclass(frozen=True)
class Report:
    """An aggregation that reports may share (`count`) and a per-report row selection (`pick`)."""

    count: Callable[[Layout], DataFrame]
    pick: Callable[[DataFrame], DataFrame] = lambda counts: counts

    def on(self, layout: Layout) -> DataFrame:
        return self.pick(self.count(layout))


_BY_AGE = methodcaller("by_age")
_BY_ROOM = methodcaller("by_room")

REPORTS = {
    "age_bands": Report(methodcaller("by_age_band")),
    "rooms": Report(_BY_ROOM, largest_first),
    "genders": Report(methodcaller("by_gender")),
    "top_ages": Report(_BY_AGE, largest),
    "bottom_ages": Report(_BY_AGE, smallest),
    "top_rooms": Report(_BY_ROOM, largest),
    "bottom_rooms": Report(_BY_ROOM, smallest),
    "busiest_day": Report(methodcaller("by_day"), partial(largest, size=1)),
}
