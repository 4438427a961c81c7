"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that is read more than once, or that ends a step of an iteration, is written there as
Parquet. It then survives the loss of any executor, later steps read only the columns they need,
and Spark plans joins from its measured size. Scratch tables last until their scope, or else the
application, ends. The shuffle files that led to one are freed as soon as it is written.
"""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from starweave.sources.files import get_filesystem_and_path

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The shuffle cleanup setting requested by each active context manager, per session.
_shuffle_cleanup_requests: dict[SparkSession, list[bool]] = {}
_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="starweave-")


@functools.cache
def _create_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    """Create a subdirectory of ``shared`` that Hadoop deletes when the application exits."""
    scratch_dir = (
        f"{shared}/starweave-{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    )
    fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory; ``label`` describes its contents."""
    path = f"{_create_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    return materialize_to_parquet(rows, new_scratch_path(spark, label), spark)


class IterationCheckpoint:
    """Checkpoint for iterative state. Each write deletes the previous one to limit disk usage."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous state, which must not be read afterwards."""
        spark = rows.sparkSession
        previous_path, self._path = self._path, new_scratch_path(spark, self._label)
        state_df = materialize_to_parquet(rows, self._path)
        if previous_path:
            _delete_scratch_dir(spark, previous_path)
        return state_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables created inside the block.

    DataFrames built in the block must be written or collected before it exits.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            _delete_scratch_dir(spark, path)


@contextmanager
def working_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a :func:`scratch_scope` and yield a :func:`materialize` whose results outlive it."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield functools.partial(outer_context.run, materialize)


def freeing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Make queries in the block delete their shuffle files on completion.

    Spark otherwise keeps them until garbage collection, so a multi-step job would need enough disk
    space for all of its shuffles at once.
    """
    return _override_shuffle_cleanup(spark, True)


def suspend_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Suspend :func:`freeing_shuffles` in all threads, for code that reads a query's RDD later."""
    return _override_shuffle_cleanup(spark, False)


@contextmanager
def _override_shuffle_cleanup(spark: SparkSession, wanted: bool) -> Iterator[None]:
    """Temporarily override the shuffle cleanup setting. Overrides may overlap across threads.

    A session that is already configured with cleanup enabled is left unchanged.
    """
    with _cleanup_lock:
        should_override = (
            spark in _shuffle_cleanup_requests
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() != "true"
        )
        if should_override:
            requests = _shuffle_cleanup_requests.setdefault(spark, [])
            requests.append(wanted)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, all(requests))
    try:
        yield
    finally:
        if should_override:
            with _cleanup_lock:
                requests.remove(wanted)
                if not requests:
                    del _shuffle_cleanup_requests[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, bool(requests) and all(requests))


def materialize_to_parquet(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read it back, using ``spark`` if given."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def _delete_scratch_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory whose path was returned by :func:`new_scratch_path` in this run."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
