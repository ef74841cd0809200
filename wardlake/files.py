"""File utilities that use the Hadoop FileSystem API to work on any storage Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_same_path(spark: SparkSession, path_a: str, path_b: str) -> bool:
    return resolve_path(spark, path_a)[1].equals(resolve_path(spark, path_b)[1])


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a sibling staging directory, then move it to `path` on success.

    A failed write leaves `path` unchanged. The previous version is archived in the sibling
    `_replaced` directory, so it can be restored or deleted later.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{parent}/_staging-{version}"
    (filesystem, target), (_, staging_path) = resolve_path(spark, path), resolve_path(
        spark, staging_dir
    )
    try:
        write(staging_dir)
    except BaseException:
        filesystem.delete(staging_path, True)
        raise
    if filesystem.exists(target):
        _move(
            filesystem, target, resolve_path(spark, f"{parent}/_replaced/{version}")[1]
        )
    _move(filesystem, staging_path, target)


def _move(filesystem: JavaObject, source: JavaObject, target: JavaObject) -> None:
    filesystem.mkdirs(target.getParent())
    if not filesystem.rename(source, target):
        raise OSError(f"Could not move {source} to {target}")
