"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.relational import null_safe_join
from wardlake.settings import Limit

DOC_KEY_COLUMNS = ("doc_id", "text_key")

# Maximum number of ids to broadcast when filtering documents, which avoids shuffling their text.
MAX_BROADCAST_IDS = Limit("spark.wardlake.broadcastIds", 1_000_000)

# Maximum size, in 64-bit words, of the filter that `apply_bloom_filter` broadcasts.
BLOOM_FILTER_WORDS = Limit("spark.wardlake.sieveWords", 2**20)

_PASSTHROUGH_PREFIX = "carried_"


def doc_key_columns() -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`. Rows with the same key are duplicates."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def sanitize_text(name: str) -> Column:
    """Make a text column safe for Python: replace invalid UTF-8 and map null to an empty string."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def select_with_passthrough(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select `cols` and pass through all input columns, prefixed to avoid name collisions."""
    combined = df.select("*", *cols)
    input_cols = df.columns
    return combined.toDF(
        *(_PASSTHROUGH_PREFIX + name for name in input_cols),
        *combined.columns[len(input_cols) :],
    )


def passthrough_col(name: str) -> Column:
    """Reference a column prefixed by `select_with_passthrough` using its original name."""
    return F.col("`" + _PASSTHROUGH_PREFIX + name.replace("`", "``") + "`")


def restore_passthrough(df: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the passthrough columns and add `output_cols`, overwriting any of the same name."""
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    columns = {name.lower(): passthrough_col(name).alias(name) for name in names}
    return df.select(*(columns | {name: F.col(name) for name in output_cols}).values())


def join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Null-safe join `docs`, as passthrough columns, to `results` on `DOC_KEY_COLUMNS`."""
    return null_safe_join(
        select_with_passthrough(docs, *doc_key_columns()), results, DOC_KEY_COLUMNS, how
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint if `ids` has at most `MAX_BROADCAST_IDS` rows; more are shuffled."""
    return (
        F.broadcast(ids)
        if ids.count() <= MAX_BROADCAST_IDS.get(ids.sparkSession)
        else ids
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], keep: bool = True
) -> DataFrame:
    """Return the rows whose `keys` may be in `lookup_df`, or all other rows if `keep` is false.

    Implements a single-hash Bloom filter as a broadcast join, so a downstream join avoids
    shuffling most unmatched rows. The filter has at most `BLOOM_FILTER_WORDS` 64-bit rows
    regardless of the number of keys; saturation only raises the false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(
        F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS.get(df.sparkSession))
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        bit_mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return df.join(
        F.broadcast(bloom_filter), might_contain, "left_semi" if keep else "left_anti"
    )


def build_pass_filters(key: str, total_size: float, pass_size: int) -> list[Column]:
    """Return filters that hash-partition by `key`, splitting `total_size` into passes.

    Each pass covers at most `pass_size` on average.
    """
    num_passes = max(1, math.ceil(total_size / pass_size))
    return [
        F.pmod(F.xxhash64(F.lit(num_passes), key), F.lit(num_passes)) == i
        for i in range(num_passes)
    ]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action in this context as soon as it completes.

    Steps that write to a scratch table never reuse these files, which would otherwise stay on
    executor disks until the next garbage collection.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def shared_codegen_cache(spark: SparkSession) -> AbstractContextManager[None]:
    """Let identical stages of different queries in this context share codegen cache entries."""
    return setting(spark, "spark.sql.codegen.useIdInClassName", "false")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 4 MB, since the JVM and Python each hold several copies of a batch."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")
