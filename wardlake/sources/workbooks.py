"""Read workbooks into DataFrames. Files are distributed across tasks and decoded in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake import files
from wardlake.functions.text import parse_integer
from wardlake.schemas import WORKBOOKS
from wardlake.sources import xlsx
from wardlake.sources.tables import read_table, table_path

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

HEADER_ROW = 1
BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECURSIVE_INPUT_KEY = "mapreduce.input.fileinputformat.input.dir.recursive"


def has_workbook_table(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, table_path(folder, WORKBOOKS.name))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read `file_path` and `content` from the folder's `workbooks` table, or else all its files."""
    if has_workbook_table(spark, folder):
        return read_table(spark, folder, WORKBOOKS)
    non_empty_df = as_workbooks(_read_non_empty_files(spark, folder), folder)
    return non_empty_df.unionByName(find_empty_files(spark, folder))


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files (failed uploads) under `folder` as workbook rows.

    Spark's file sources skip empty files, but `binaryFiles` includes them. Its Java API opens
    files lazily, so both sides of the anti join only list paths and read no content.
    """
    hadoop_conf = spark._jsc.hadoopConfiguration()
    previous_value = hadoop_conf.get(_RECURSIVE_INPUT_KEY, "false")
    hadoop_conf.set(_RECURSIVE_INPUT_KEY, "true")
    try:
        # Commas would be treated as path separators, so match them with a glob wildcard.
        paths_rdd = spark._jsc.binaryFiles(folder.replace(",", "?")).keys().rdd()
    finally:
        hadoop_conf.set(_RECURSIVE_INPUT_KEY, previous_value)
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    )
    listing_df = listing_df.toDF("path").where(
        F.col("path").contains(_resolve_root_path(spark, folder))
    )
    listing_df = as_workbooks(listing_df.withColumn("content", F.lit(b"")), folder)
    return listing_df.join(
        as_workbooks(_read_non_empty_files(spark, folder), folder),
        "file_path",
        "left_anti",
    )


def _read_non_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def as_workbooks(binary_files_df: DataFrame, folder: str) -> DataFrame:
    """Convert `binaryFile` rows to the workbook schema, with paths relative to `folder`."""
    root = _resolve_root_path(binary_files_df.sparkSession, folder)
    path = F.regexp_replace("path", r"\A[^/]+:(//[^/]*)?", "")
    return binary_files_df.select(
        F.substr(path, F.lit(len(root) + 1)).alias("file_path"), "content"
    )


def _resolve_root_path(spark: SparkSession, folder: str) -> str:
    return files.resolve_path(spark, folder)[1].toUri().getPath().rstrip("/") + "/"


def decode(workbooks_df: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into rows of `file_path`, `src_row`, `cells` and `error`.

    Every file yields a header row with the `digest` of its content. An unreadable file yields only
    that row, with `error` set. Each file is decoded by a single task, whose work is bounded by the
    XLSX limit of 1,048,576 rows per sheet.
    """
    # Decoding costs far more than shuffling, so first rebalance files into evenly sized partitions.
    rebalanced_df = workbooks_df.hint("rebalance", "file_path")
    return rebalanced_df.mapInArrow(
        xlsx.decode_files, from_arrow_schema(xlsx.ROW_SCHEMA)
    )


def find_cell_by_header(headers: Sequence[str]) -> Column:
    """Return a decoded row's leftmost cell whose header is in `headers`, or null if none match."""
    return F.get(F.filter("cells", lambda cell: cell["header"].isin(*headers)), 0)


def parse_integer_cell(cell: Column, data_type: str) -> Column:
    """Parse a number or plain decimal string, truncating toward zero; null on `data_type` overflow."""
    number = cell["number"]
    # Spark's cast would clamp exactly 2^63 to the maximum bigint.
    return F.when(number.isNull(), parse_integer(cell["text"], data_type)).when(
        number < 2.0**63, number.try_cast(data_type)
    )
