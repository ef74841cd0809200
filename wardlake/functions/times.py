"""Parsing and arithmetic for timestamps without a time zone (TIMESTAMP_NTZ).

These functions never convert to a zoned timestamp. Spark's `to_timestamp`, `date_trunc`,
`date_format` and `timestampdiff` all do, which shifts values in the session time zone's DST gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import is_blank

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_MINUTES_SECONDS_PATTERN = r":[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"
_TIME_PATTERN = rf"(([01]?\d|2[0-3]){_MINUTES_SECONDS_PATTERN}|(0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AaPp][Mm])"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIMESTAMP_PATTERN = rf"\A({_YEAR_PATTERN}-\d\d-\d\d([ T]{_TIME_PATTERN})?|\d\d?/\d\d?/{_YEAR_PATTERN}( {_TIME_PATTERN})?)\z"
_EXCEL_SERIAL_PATTERN = r"\A\d{5}(\.\d+)?\z"
# Groups 1 and 2 are day and month if the first number exceeds 12; else 3 and 4 are month and day.
_SLASH_DATE_PATTERN = r"\A(?:(1[3-9]|[2-9]\d)/(\d+)|(\d+)/(\d+))/(\d{4})"
_HOUR_12_PATTERN = r"(?<=[ T])12(?=:)"


def timestamp_literal(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal from an ISO string."""
    return F.lit(text).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a column of mixed-format timestamps, returning null for invalid values.

    Accepts `2024-03-05` and `3/5/2024` (month first, unless the first number exceeds 12), each
    with an optional 24-hour or AM/PM time, and five-digit Excel serial dates like `45356.5`.
    """
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_TIMESTAMP_PATTERN), _parse_timestamp_text(trimmed)
    ).when(
        trimmed.rlike(_EXCEL_SERIAL_PATTERN),
        from_excel_serial(trimmed.cast("decimal(30,24)")),
    )


def _parse_timestamp_text(text: Column) -> Column:
    """Normalize and cast a well-formed string, relying on the cast to reject nonexistent dates."""
    year_first = F.regexp_replace(text, _SLASH_DATE_PATTERN, "$5-$2$3-$1$4")
    am_text = F.rtrim(
        F.regexp_replace(year_first, _HOUR_12_PATTERN, "0"), F.lit(" AaPpMm")
    )
    pm_offset_hours = F.when(text.contains("P") | text.contains("p"), 12).otherwise(0)
    return F.when(
        text.endswith("M") | text.endswith("m"),
        am_text.try_cast("timestamp_ntz") + F.make_dt_interval(hours=pm_offset_hours),
    ).otherwise(year_first.try_cast("timestamp_ntz"))


def is_parse_failure(text: Column, parsed: Column) -> Column:
    """Check whether `text` failed to parse. Blank text does not count as a failure."""
    return parsed.isNull() & ~is_blank(text)


def from_excel_serial(days: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the nearest second."""
    seconds = F.round(days * SECONDS_PER_DAY).cast("bigint")
    return timestamp_literal("1899-12-30") + seconds.cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01, rounded down."""
    return F.floor(seconds_between(timestamp_literal("1970-01-01"), timestamp)).cast(
        "bigint"
    )


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the date part of a TIMESTAMP_NTZ value, without time zone conversion."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(timestamp), "month")
