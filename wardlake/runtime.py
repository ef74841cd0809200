"""Runtime helpers for shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlake import files
from wardlake.session import is_local

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_scratch: ContextVar[list[str]] = ContextVar("scoped_scratch")
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_shared_dir()


@functools.cache
def _local_shared_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wardlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a new scratch table in the shared directory and read it back.

    The table survives executor loss, allows column pruning downstream, and gives the planner an
    accurate size for broadcast decisions. It is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_output_dir(spark, "scratch")
    rows.write.mode("errorifexists").parquet(path)
    filesystem, hadoop_path = files.resolve_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    _scoped_scratch.get([]).append(path)
    scratch_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_paths[scratch_df] = path
    return scratch_df


def drop_scratch_table(scratch_df: DataFrame) -> None:
    """Delete a scratch table after its last use. Pass the exact DataFrame `materialize` returned."""
    _remove_scratch(scratch_df.sparkSession, _scratch_paths.pop(scratch_df))


def _remove_scratch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = files.resolve_path(spark, path)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch tables created inside the block and delete them on exit."""
    created_paths: list[str] = []
    token = _scoped_scratch.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in created_paths:
            _remove_scratch(spark, path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    max_workers: int = 8,
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run distinct callables with `map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, steps, lambda step: step()).values())
