"""Helpers for any Hadoop-compatible file system (HDFS, an object store or local disk)."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's sorted entry names, a file's own name, or nothing for a missing path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    (fs, source_path), (_, target_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and without a trailing slash."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (path_a, path_b)), key=len
    )
    return longer.startswith(shorter)
