"""JSON Lines output that round-trips without data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake import files

# Spark's defaults omit null fields, truncate to milliseconds and use the session time zone.
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def as_json(record: Column) -> Column:
    return F.to_json(record, _WRITE_OPTIONS)


def overwrite_json(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with one UTF-8 JSON object per row, preserving any sort order."""
    files.replace_folder(
        df.sparkSession, folder, df.write.options(**_WRITE_OPTIONS).json
    )
