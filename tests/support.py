"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.definitions import get_reference_sql
from wardlake.schemas import PATIENT_DOCS

_ROOM = pa.struct({"room_id": pa.int64(), "room_name": pa.string()})
_ACTIVITY = pa.struct(
    {"event_ts": pa.timestamp("us"), "activity": pa.string(), "room": _ROOM}
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    PATIENT_DOCS.columns["activities"]: pa.list_(_ACTIVITY),
}

parse_ts = datetime.fromisoformat


def write_tables(data_dir, tables, part="part-0"):
    """Write one Parquet part file per table under `data_dir` and return that path as a string."""
    for table, rows in tables.items():
        columns = {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        path = Path(data_dir) / f"{table.name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)), path / f"{part}.parquet"
        )
    return str(data_dir)


def query(data_dir, sql):
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            source = f"read_parquet('{file_pattern}', hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {source}")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name, data_dir):
    return query(data_dir, get_reference_sql(name))


def to_tuples(result):
    """Recursively convert DataFrame or Arrow table rows to tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [_normalize_value(row) for row in table.to_pylist()]


def to_multiset(result):
    """Count occurrences of each row for order-independent comparison, including duplicates."""
    return Counter(
        map(_normalize_value, result) if isinstance(result, list) else to_tuples(result)
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, keyed by config name or `Limit`."""
    overrides = {
        getattr(key, "key", key): str(value) for key, value in settings.items()
    }
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
