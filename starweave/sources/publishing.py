"""Staged publishing of output directories, with rollback.

Output is staged next to its destination, under ``_<name>.versions/``, and renamed into place once
complete. The previous output is archived there as ``replaced-<time>``, where it can be restored or
expired; the library never deletes it. Renames are instant on HDFS and local disks, but require a
copy on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from starweave.sources.files import (
    list_names,
    get_filesystem_and_path,
    qualify_path,
    rename,
)

# Prefixes of the entries that a completed or interrupted Spark write leaves in its directory.
WRITE_ARTIFACT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging-")


def require_replaceable(
    spark: SparkSession, path: str, expected: tuple[str, ...] = WRITE_ARTIFACT_PREFIXES
) -> None:
    """Raise ``FileExistsError`` if the destination contains anything other than previous output."""
    unexpected_names = [
        name for name in list_names(spark, path) if not name.startswith(expected)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which is not an earlier result"
        )


@contextmanager
def staged(
    spark: SparkSession, path: str, expected: tuple[str, ...] = WRITE_ARTIFACT_PREFIXES
) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` if the block succeeds.

    On failure, the staged data is deleted and any previous output is left unchanged. Every entry
    name in the previous output must start with one of the ``expected`` prefixes.
    """
    require_replaceable(spark, path, expected)
    versions_dir = _versions_folder(spark, path)
    staging_path = f"{versions_dir}/staged-{uuid.uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, staging_path)
    is_new_versions_dir = not fs.exists(hadoop_path.getParent())
    try:
        yield staging_path
        _swap_with_rollback(
            spark, staging_path, path, f"{versions_dir}/replaced-{_utc_timestamp()}"
        )
    finally:
        fs.delete(hadoop_path, True)
        if is_new_versions_dir and not list_names(spark, versions_dir):
            fs.delete(hadoop_path.getParent(), False)


def roll_back(spark: SparkSession, path: str) -> None:
    """Restore the most recently replaced output and archive the current one as withdrawn.

    Each call rolls back one more version. This also restores a destination that is missing because
    its job was killed between the two renames.
    """
    versions_dir = _versions_folder(spark, path)
    backups = [
        name for name in list_names(spark, versions_dir) if name.startswith("replaced-")
    ]
    if not backups:
        raise FileNotFoundError(f"{path} has no earlier result")
    _swap_with_rollback(
        spark,
        f"{versions_dir}/{backups[-1]}",
        path,
        f"{versions_dir}/withdrawn-{_utc_timestamp()}",
    )


def _versions_folder(spark: SparkSession, path: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/_{name}.versions"


def _utc_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def _swap_with_rollback(
    spark: SparkSession, draft: str, path: str, retired: str
) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        rename(spark, draft, path)
        return
    rename(spark, path, retired)
    try:
        rename(spark, draft, path)
    except BaseException:
        rename(spark, retired, path)
        raise
