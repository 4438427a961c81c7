"""A log-structured suffix array index for finding duplicate substrings across batches of texts.

Each batch is built into a suffix array, merge-scanned against the levels that hold all earlier
batches, and then added as a new level. Levels of similar size are compacted, so both the number of
levels and the number of times each byte is rewritten are logarithmic (Bentley and Saxe, 1980).

All arrays are hash-partitioned by seed into the same shards and stored bucketed by shard. Only a
new batch is shuffled; scans and merges read the existing levels without a shuffle. Entries are
deduplicated before that shuffle. A hot seed that many distinct texts still share, for example at
the boundary of a common passage, is replaced by a marker, and its windows are distributed across
the shards of a dense array.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave.llm.bucketing import read_bucketed, write_bucketed
from starweave.llm.frames import (
    freeing_shuffles,
    row_key,
    store,
    sanitized_text,
    working_tables,
)
from starweave.llm.kernels import limit_arrow_batch_size, iter_batch_slices
from starweave.llm.ragged import Ragged, merge_spans
from starweave.llm.sampled_suffixes import (
    LOCATION_DTYPE,
    MIN_WINDOW_BYTES,
    SampledSuffixes,
    sparse_margin,
)
from starweave.sources.files import (
    create_marker,
    list_names,
    get_filesystem_and_path,
    qualify_path,
)

WINDOW_BYTES = 50
# Approximate upper bound on the text indexed per shard. A task holds one shard's entries in memory.
SHARD_BYTES = 2**22
SHARDS_PER_BUCKET = 8
# Bytes of text per sorted run, and the most texts per run that may send a seed to its shard.
RUN_BYTES = 2**21
MAX_TEXTS_PER_SEED = 3
# Small packed parts of earlier batches are combined into arrays of this many bytes for scanning.
SMALL_PARTS_BYTES = 2**18
# A level is merged with the newer levels unless it exceeds their total size by this factor.
GROWTH_FACTOR = 1.5

_TIERS = ("sparse", "dense")
# A row holds either one tier's packed array or duplicate spans (a 32-bit start and a 32-bit end).
_SHARD_SCHEMA = (
    "shard int, sparse binary, sparse_places binary, dense binary, dense_places binary,"
    " repeats struct<doc_id: array<bigint>, text_hash: array<bigint>, span: array<bigint>>"
)
# Packed arrays are large and already compressed, so Parquet should write each value as is.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(2**23),
}


@dataclass(frozen=True, order=True)
class IndexLevel:
    """Metadata for the suffix array covering the ``n_batches`` batches before batch ``end``."""

    end: int
    n_batches: int
    n_bytes: int
    n_shards: int
    token: int

    @property
    def name(self) -> str:
        return (
            f"{self.end}-{self.n_batches}-{self.n_bytes}-{self.n_shards}-{self.token}"
        )

    @property
    def n_buckets(self) -> int:
        return math.ceil(
            max(self.n_shards / SHARDS_PER_BUCKET, math.sqrt(self.n_shards))
        )


class SuffixIndex:
    """A single-writer index of ``window``-byte substrings, stored in ``folder``.

    The shard count doubles as the index grows, which forces a full rewrite. Pass the expected text
    size as ``expected_bytes`` to presize a new index and avoid this. A compacted level is deleted
    if this instance wrote it. Otherwise it is retained, and can be expired once it is no longer
    listed in ``levels``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: int = WINDOW_BYTES,
        expected_bytes: int = 0,
    ):
        if window < MIN_WINDOW_BYTES:
            raise ValueError(f"a window needs {MIN_WINDOW_BYTES} bytes at least")
        self._spark, self._window = spark, window
        self._folder = qualify_path(spark, f"{folder}/window-{window}")
        self._written: dict[IndexLevel, DataFrame] = {}
        self.levels: list[IndexLevel] = []
        commit_names = list_names(spark, f"{self._folder}/commits")
        for level in sorted(
            IndexLevel(*map(int, name.split("-"))) for name in commit_names
        ):
            self._push(level)
        min_shards = max(
            math.ceil(expected_bytes / SHARD_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        self._n_shards = max(
            (level.n_shards for level in self.levels), default=min_shards
        )

    @contextmanager
    def adding(self, docs_df: DataFrame) -> Iterator[DataFrame]:
        """Yield a batch's duplicate spans, and commit the batch if the block exits without error.

        A window is a duplicate if it occurs in an earlier batch, or under a smaller ``doc_id`` in
        this batch. The result has the ``row`` key of each document with duplicates and the sorted
        ``spans`` they cover: half-open byte ranges that are neither overlapping nor adjacent. Rows
        with a null id are ignored. Write any derived output inside the block so that reruns are
        idempotent.
        """
        texts_df = docs_df.where(F.col("doc_id").isNotNull()).select(
            row_key(), sanitized_text()
        )
        n_bytes = count_bytes(texts_df)
        self._make_room(n_bytes)
        batch_level = self._new_level(
            self.levels[-1].end + 1 if self.levels else 1, 1, n_bytes
        )
        processor = self._tasks()
        limit_arrow_batch_size(self._spark)
        runs_df = texts_df.mapInArrow(processor.sort, _SHARD_SCHEMA).repartition(
            batch_level.n_buckets, "shard"
        )
        self._write(batch_level, _apply_per_shard(runs_df, processor.merge))
        yield self._scan(self._read(batch_level))
        self._commit(batch_level)

    def _scan(self, batch_df: DataFrame) -> DataFrame:
        processor = self._tasks()

        def union_with_levels(tier: str, *new_dfs: DataFrame) -> DataFrame:
            tier_dfs = [df["shard", tier, f"{tier}_places"] for df in new_dfs]
            tier_dfs += [self._read(level)["shard", tier] for level in self.levels]
            return _union_by_name(tier_dfs).where(F.col(tier).isNotNull())

        with working_tables(self._spark) as store_result:
            sparse_df = store(
                _apply_per_shard(
                    union_with_levels("sparse", batch_df), processor.scan_sparse
                ),
                "scan",
            )
            dense_df = _apply_per_shard(
                union_with_levels("dense", batch_df, sparse_df), processor.scan_dense
            )
            spans_df = _union_by_name(
                [df.select("repeats.*") for df in (batch_df, sparse_df, dense_df)]
            )
            return store_result(_merge_overlapping_spans(spans_df), "repeats")

    def _make_room(self, n_bytes: int) -> None:
        """Compact the newest levels of similar size, or all levels if the shard count must grow."""
        sizes = [level.n_bytes for level in self.levels]
        while sum(sizes) + n_bytes > self._n_shards * SHARD_BYTES:
            self._n_shards *= 2
        if any(level.n_shards < self._n_shards for level in self.levels):
            self._merge(self.levels[:])
            return
        start = len(sizes) - 1
        while start > 0 and sizes[start - 1] <= GROWTH_FACTOR * sum(sizes[start:]):
            start -= 1
        if start < len(sizes) - 1:
            self._merge(self.levels[start:])

    def _merge(self, levels: Sequence[IndexLevel]) -> None:
        n_batches = sum(level.n_batches for level in levels)
        merged_level = self._new_level(
            levels[-1].end, n_batches, sum(level.n_bytes for level in levels)
        )
        shards_df = _union_by_name(
            [self._read(level).select("shard", *_TIERS) for level in levels]
        )
        # Spark 4.1 preserves bucketing only across a row-based union, which this filter forces.
        shards_df = shards_df.where("sparse IS NOT NULL OR dense IS NOT NULL")
        needs_reshard = any(level.n_shards < merged_level.n_shards for level in levels)
        self._write(
            merged_level,
            _apply_per_shard(
                shards_df, partial(self._tasks().merge, splits=needs_reshard)
            ),
        )
        self._commit(merged_level)
        for level in levels:
            if self._written.pop(level, None) is not None:
                fs, level_path = get_filesystem_and_path(self._spark, self._path(level))
                fs.delete(level_path, True)

    def _new_level(self, end: int, n_batches: int, n_bytes: int) -> IndexLevel:
        return IndexLevel(
            end, n_batches, n_bytes, self._n_shards, uuid.uuid4().int >> 64
        )

    def _tasks(self) -> _ShardProcessor:
        return _ShardProcessor(
            self._window,
            self._n_shards,
            to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA)),
        )

    def _path(self, level: IndexLevel) -> str:
        return f"{self._folder}/levels/{level.name}"

    def _write(self, level: IndexLevel, rows: DataFrame) -> None:
        with freeing_shuffles(self._spark):
            self._written[level] = write_bucketed(
                rows,
                self._path(level),
                "shard",
                level.n_buckets,
                **_PLAIN_PARQUET_OPTIONS,
            )

    def _read(self, level: IndexLevel) -> DataFrame:
        if level in self._written:
            return self._written[level]
        return read_bucketed(
            self._spark, self._path(level), _SHARD_SCHEMA, "shard", level.n_buckets
        )

    def _commit(self, level: IndexLevel) -> None:
        create_marker(self._spark, f"{self._folder}/commits/{level.name}")
        self._push(level)

    def _push(self, level: IndexLevel) -> None:
        earlier_levels = [
            other for other in self.levels if other.end <= level.end - level.n_batches
        ]
        self.levels = [*earlier_levels, level]


def count_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class _ShardProcessor:
    """Executor-side Arrow functions that process a partition of texts or the rows of one shard."""

    window: int
    n_shards: int
    schema: pa.Schema

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield sorted runs for each shard, along with the duplicates found within each run."""
        for keys, texts in (batch.columns for batch in batches):
            locations = np.zeros(len(keys), LOCATION_DTYPE)
            locations["doc_id"], locations["text_hash"] = keys.flatten()
            locations, unique_indices = np.unique(locations, return_index=True)
            texts = texts.take(unique_indices)
            for batch_slice in iter_batch_slices(texts, RUN_BYTES):
                text_bytes = Ragged.of_bytes(texts[batch_slice])
                for run in SampledSuffixes.of_texts(
                    text_bytes, locations[batch_slice], self.window
                ):
                    unique_entries, duplicates = run.split_copies()
                    sparse_entries, hot_entries = unique_entries.split_crowds(
                        MAX_TEXTS_PER_SEED
                    )
                    rows = [
                        *self._packed("sparse", sparse_entries),
                        *self._repeats(duplicates),
                    ]
                    yield from self._table(
                        [*rows, *self._spread(hot_entries)]
                    ).to_batches()

    def merge(self, shard: pa.Table, splits: bool = False) -> pa.Table:
        """Merge a batch's runs or several levels into one array per tier, or more if resharding."""
        rows = []
        for tier in _TIERS:
            if arrays := list(self._arrays(shard, tier)):
                unique_entries, duplicates = SampledSuffixes.merged(
                    arrays
                ).split_copies()
                shard_id = None if splits else shard["shard"][0].as_py()
                rows += [
                    *self._packed(tier, unique_entries, shard_id),
                    *self._repeats(duplicates),
                ]
        if "repeats" in shard.column_names:
            rows.append(shard.filter(shard["repeats"].is_valid()).cast(self.schema))
        return self._table(rows)

    def scan_sparse(self, shard: pa.Table) -> pa.Table:
        """Return a batch's duplicates and the windows still to check against the dense arrays."""
        if not (candidates := self._met(shard, "sparse")):
            return self._table([])
        unique_entries, duplicates = candidates.split_copies()
        colliding_entries, hot_entries = unique_entries.split_contested()
        rows = [*self._repeats(duplicates), *self._spread(hot_entries)]
        for windows in colliding_entries.expanded():
            rows += self._repeats(windows.split_copies()[1])
        return self._table(rows)

    def scan_dense(self, shard: pa.Table) -> pa.Table:
        """Return the duplicates among a batch's hot-seed windows."""
        candidates = self._met(shard, "dense")
        return self._table(
            self._repeats(candidates.split_copies()[1]) if candidates else []
        )

    def _met(self, shard: pa.Table, tier: str) -> SampledSuffixes | None:
        """Return the batch's entries together with the level entries that share a seed with them.

        Return ``None`` if the batch has no entries in this shard.
        """
        batch_arrays = list(self._arrays(shard, tier, are_new=True))
        level_arrays = self._arrays(shard, tier, are_new=False)
        return (
            SampledSuffixes.merged(batch_arrays).scanned_against(level_arrays)
            if batch_arrays
            else None
        )

    def _arrays(
        self, shard: pa.Table, tier: str, are_new: bool | None = None
    ) -> Iterator[SampledSuffixes]:
        """Yield a tier's arrays, optionally only the new (with locations) or the existing ones."""
        margin = sparse_margin(self.window) if tier == "sparse" else 0
        has_locations = f"{tier}_places" in shard.column_names
        locations = (
            shard[f"{tier}_places"].combine_chunks()
            if has_locations
            else pa.nulls(len(shard))
        )
        entries = shard[tier].combine_chunks()
        is_new = locations.is_valid()
        if are_new is not False and is_new.true_count:
            yield SampledSuffixes.unpacked(
                self.window, margin, entries.filter(is_new), locations.drop_null()
            )
        if are_new is not True:
            existing_entries = entries.filter(locations.is_null()).drop_null()
            for batch_slice in iter_batch_slices(existing_entries, SMALL_PARTS_BYTES):
                yield SampledSuffixes.unpacked(
                    self.window, margin, existing_entries[batch_slice], None
                )

    def _spread(self, hot_entries: SampledSuffixes) -> Iterator[pa.Table]:
        for windows in hot_entries.expanded():
            unique_entries, duplicates = windows.split_copies()
            yield from self._packed("dense", unique_entries)
            yield from self._repeats(duplicates)

    def _packed(
        self, tier: str, array: SampledSuffixes, shard_id: int | None = None
    ) -> Iterator[pa.Table]:
        """Serialize ``array`` to one row per shard, or one row if all entries share ``shard_id``."""
        if not len(array):
            return
        shard_ids = [shard_id]
        offsets = np.array([0, len(array)])
        if shard_id is None:
            array, shard_ids, offsets = array.by_shard(self.n_shards)
        entries, locations = array.packed(offsets)
        yield self._rows(shard_ids, {tier: entries, f"{tier}_places": locations})

    def _repeats(self, duplicates: SampledSuffixes) -> Iterator[pa.Table]:
        """Yield one row with the spans covered by ``duplicates``. Its shard id is arbitrary."""
        if not len(duplicates):
            return
        duplicates = duplicates[
            np.lexsort([duplicates.places["text_hash"], duplicates.places["doc_id"]])
        ]
        doc_ids = duplicates.places["doc_id"]
        hashes = duplicates.places["text_hash"]
        is_new_doc = np.append(
            True, (doc_ids[1:] != doc_ids[:-1]) | (hashes[1:] != hashes[:-1])
        )
        doc_offsets = (
            np.maximum.accumulate(np.arange(len(duplicates)) * is_new_doc) << 32
        )
        starts, ends = merge_spans(
            doc_offsets + duplicates.places["start"], doc_offsets + duplicates.ends
        )
        row_indices = starts >> 32
        spans = starts << 32 | ends & 0xFFFFFFFF
        repeats = {
            "doc_id": doc_ids[row_indices],
            "text_hash": hashes[row_indices],
            "span": spans,
        }
        repeats_array = pa.array([repeats], self.schema.field("repeats").type)
        yield self._rows(
            [(doc_ids[0] ^ hashes[0]) % self.n_shards], {"repeats": repeats_array}
        )

    def _rows(self, shard_ids: Sequence[int], columns: dict[str, pa.Array]) -> pa.Table:
        provided_columns = {"shard": pa.array(shard_ids), **columns}
        arrays = [
            provided_columns.get(field.name, pa.nulls(len(shard_ids), field.type)).cast(
                field.type
            )
            for field in self.schema
        ]
        return pa.Table.from_arrays(arrays, schema=self.schema)

    def _table(self, rows: Iterable[pa.Table]) -> pa.Table:
        return pa.concat_tables([self.schema.empty_table(), *rows]).combine_chunks()


def _apply_per_shard(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def apply(shard: pa.Table) -> pa.Table:
        return func(shard)

    return rows.groupBy("shard").applyInArrow(apply, _SHARD_SCHEMA)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently. A start begins a new span if it is greater than the
    previous end.
    """
    endpoints_df = (
        spans_df.select(F.inline(F.arrays_zip(*spans_df.columns)))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("span")).alias("packed"))
        .selectExpr(
            "struct(doc_id, text_hash) AS row",
            "transform(packed, span -> int(shiftright(span, 32))) AS starts",
            "sort_array(transform(packed, span -> int(span & 4294967295))) AS ends",
        )
    )
    merged_starts = F.expr(
        "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    )
    merged_ends = F.expr(
        "filter(ends, (end, i) -> coalesce(end < get(starts, i + 1), true))"
    )
    spans = F.arrays_zip(merged_starts, merged_ends).cast(
        "array<struct<start: int, end: int>>"
    )
    return endpoints_df.select("row", spans.alias("spans"))
