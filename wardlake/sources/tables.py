"""Read and write tables and collections stored as Parquet at `<folder>/<name>.parquet`.

Inputs and outputs share this layout, so one job's output directory can be the next job's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake import files
from wardlake.schemas import Table

# The first partition of every table in a store.
INITIAL_PARTITION = "delivery=initial"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def quarantine_dir(folder: str) -> str:
    """Return the directory for records rejected by a job that writes to `folder`."""
    return f"{folder.rstrip('/')}/quarantine"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, from either a single file or a directory tree."""
    df = spark.read.schema(table.ddl).parquet(table_path(folder, table.name))
    return df.selectExpr(*table.columns)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the columns of `table` by name, in schema order, and cast to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {data_type})" for name, data_type in table.columns.items())
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def overwrite_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named table with `df` and return a DataFrame that reads the written data."""
    path = table_path(folder, name)
    if files.exists(df.sparkSession, f"{path}/{INITIAL_PARTITION}"):
        raise ValueError(
            f"{path} is a table of a store, which can only be appended to."
        )
    files.replace_folder(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_distinct_dirs(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Raise `ValueError` if the directories are the same, so a job cannot overwrite its input."""
    if files.is_same_path(spark, source_dir, out_dir):
        raise ValueError(
            f"The output folder must differ from the one being read: {source_dir}"
        )
