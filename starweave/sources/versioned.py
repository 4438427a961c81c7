"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory under ``data/`` and is committed by creating an empty marker of
the same name under ``commits/``. An interrupted write has no marker, so readers never see it. Files
are immutable, so a DataFrame remains a snapshot of the version it was read at.

Writes are idempotent: writing a version that is already committed is a no-op. A stream that uses
its batch id as the version therefore applies each batch exactly once. A single writer is assumed.

A table may be sorted by a list of columns, the first of which is an integer *sort key*. Readers can
then pass a DataFrame as ``near`` to get at least all rows that share a sort key with it. This is an
ordinary pushed-down filter, which lets Spark skip most row groups and pages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.functions.literals import create_literal_df
from starweave.sources.files import create_marker, list_names
from starweave.sources.pushdown import build_pushdown_filter
from starweave.sources.scratch import freeing_shuffles

# After this many consecutive merges, the next one compacts the table to keep reads cheap.
MAX_PENDING_MERGES = 16
# Compaction threshold for appends to a sorted table, which are cheaper to read than merges.
MAX_PENDING_APPENDS = 64
# Rows per Parquet page in a sorted table. Kept small because each key lookup reads a full page.
PAGE_ROWS = 128

_SORT_KEY = "_sort_key"


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: Sequence[Column] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._sorted_by = sorted_by

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=-1)

    def _commits(self, max_version: int | None = None) -> list[_Commit]:
        commits = []
        for name in list_names(self.spark, f"{self.path}/commits"):
            version, kind, _ = name.split("-")
            if max_version is None or int(version) <= max_version:
                commits.append(_Commit(int(version), kind, f"{self.path}/data/{name}"))
        return commits

    def _commit(self, rows: DataFrame, kind: str, version: int | None) -> None:
        last_version = self.last_version()
        if version is not None and version <= last_version:
            return
        commit_name = f"{last_version + 1 if version is None else version:012d}-{kind}-{uuid.uuid4().hex}"
        writer = rows.write
        if self._sorted_by:
            keyed_df = rows.withColumn(_SORT_KEY, self._sorted_by[0].cast("bigint"))
            writer = keyed_df.orderBy(_SORT_KEY, *self._sorted_by[1:]).write
            for option_key in (
                "parquet.page.row.count.limit",
                "parquet.page.size.row.check.min",
            ):
                writer = writer.option(option_key, PAGE_ROWS)
        with freeing_shuffles(rows.sparkSession):
            writer.parquet(f"{self.path}/data/{commit_name}")
        create_marker(self.spark, f"{self.path}/commits/{commit_name}")

    def _filter(self, near: DataFrame | None) -> Column | None:
        return (
            None
            if near is None
            else build_pushdown_filter(_SORT_KEY, near.select(self._sorted_by[0]))
        )

    def _scan(
        self,
        commits: Sequence[_Commit],
        schema: StructType,
        wanted: Column | None = None,
    ) -> DataFrame:
        paths = [commit.folder for commit in commits]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        if wanted is None:
            return self.spark.read.schema(schema).parquet(*paths)
        keyed_schema = StructType(list(schema)).add(_SORT_KEY, "long")
        return (
            self.spark.read.schema(keyed_schema)
            .parquet(*paths)
            .filter(wanted)
            .drop(_SORT_KEY)
        )

    def _live_commits(self, version: int | None) -> list[_Commit]:
        """Return the latest full snapshot as of ``version``, if any, and the commits after it."""
        commits = self._commits(version)
        snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == "whole"), default=0
        )
        return commits[snapshot_index:]


class AppendOnlyTable(_VersionedTable):
    """A versioned table that only supports appends."""

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` as the given version, or as the next version by default."""
        rows = rows.select(*self.schema.names)
        if self._sorted_by and len(self._live_commits(None)) > MAX_PENDING_APPENDS:
            self._commit(self.read().union(rows), "whole", version)
        else:
            self._commit(rows, "append", version)

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the given or latest version, optionally pruned to the sort keys in ``near``."""
        return self._scan(self._live_commits(version), self.schema, self._filter(near))


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key. A merge writes only the changed rows.

    The sort key for a given key must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        sorted_by: Sequence[Column] = (),
    ):
        super().__init__(spark, path, schema, sorted_by)
        self.keys = list(keys)

    @classmethod
    def seeded(cls, path: str, rows: DataFrame, keys: Sequence[str]) -> KeyedTable:
        """Open the table at ``path``, initializing it with ``rows`` if it does not exist."""
        table = cls(rows.sparkSession, path, rows.schema, keys)
        table.replace(rows, version=0)
        return table

    def read_or_create(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version, calling ``build_initial_df`` only if the table is missing."""
        if self.last_version() < 0:
            self.replace(build_initial_df())
        return self.read()

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows.select(*self.schema.names), "whole", version)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both."""
        changes = upserts.select(*self.schema.names, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._merge(changes, version)

    def revise(
        self, stale: DataFrame, fresh: DataFrame, version: int | None = None
    ) -> None:
        """Replace the table's ``stale`` rows with ``fresh``, writing only the differences."""
        old_df = stale.select(*self.keys, F.struct(*self.schema.names).alias("_old"))
        new_df = fresh.select(
            *self.schema.names, F.struct(*self.schema.names).alias("_new")
        )
        diff_df = new_df.join(old_df, self.keys, "full").filter(
            ~F.col("_new").eqNullSafe(F.col("_old"))
        )
        changes = diff_df.select(
            *self.schema.names, F.col("_new").isNull().alias("_deleted")
        )
        self._merge(changes, version)

    def _merge(self, changes: DataFrame, version: int | None) -> None:
        live_commits = self._live_commits(None)
        snapshot = live_commits[:1]
        pending_merges = live_commits[1:]
        changes = changes.withColumn("_order", F.lit(len(pending_merges)))
        if not snapshot:
            self.replace(changes.filter(~F.col("_deleted")), version)
        elif len(pending_merges) >= MAX_PENDING_MERGES:
            all_changes = self._changes(pending_merges).unionByName(changes)
            base_df = self._scan(snapshot, self.schema)
            self.replace(
                self._apply(base_df, all_changes, len(pending_merges) + 1), version
            )
        else:
            self._commit(changes, "merge", version)

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the given or latest version, optionally pruned to the sort keys in ``near``."""
        live_commits = self._live_commits(version)
        predicate = self._filter(near)
        base_df = self._scan(live_commits[:1], self.schema, predicate)
        pending_merges = live_commits[1:]
        return (
            self._apply(
                base_df, self._changes(pending_merges, predicate), len(pending_merges)
            )
            if pending_merges
            else base_df
        )

    def _changes(
        self, merges: Sequence[_Commit], wanted: Column | None = None
    ) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_order", "integer")
        )
        return self._scan(merges, schema, wanted)

    def _newest(self, changes: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(F.desc("_order"))
        return changes.withColumn("_age", F.row_number().over(window)).filter(
            "_age = 1"
        )

    def _apply(
        self, base_df: DataFrame, changes: DataFrame, n_merges: int
    ) -> DataFrame:
        upserts = (self._newest(changes) if n_merges > 1 else changes).filter(
            "NOT _deleted"
        )
        unchanged_df = base_df.join(changes, self.keys, "left_anti")
        return unchanged_df.select(*self.schema.names).unionByName(
            upserts.select(*self.schema.names)
        )
