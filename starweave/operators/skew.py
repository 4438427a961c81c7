"""Skew-resistant joins and rankings, for data where one key holds a large share of the rows.

Sums and counts need no special handling, because Spark partially aggregates before the shuffle.
The functions here cover the other cases. They change only the partitioning, never the result.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A key with more rows than this is hot, and is split into salt buckets of about this size.
HOT_KEY_ROWS = 20_000
MAX_SALTS = 4096
# Only the largest keys are tracked; any other holds less than a thousandth of the rows.
MAX_HOT_KEYS = 4000
# Key sizes only affect partitioning, so they are estimated by sampling about this many rows of a hot key.
ROWS_PER_ESTIMATE = 64

# One task of a many-to-many join receives about this many rows of a key from each side.
TILE_ROWS = 512
# Bounds the size of the broadcast tile plan (16 bytes per key). Smaller keys are joined without tiling.
MAX_TILED_KEYS = 50_000

# One task can sort or group about this many narrow rows in memory.
ROWS_PER_TASK = 1_000_000

_UNSAFE_HASH_TYPES = r"\b(double|float|map|variant)\b"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the ids that are too frequent for one task, and the number of salts to split them by."""

    hashes: tuple[int, ...] = ()
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self, *keys: str) -> Column:
        """Return whether all of a row's ``keys`` are hot, a necessary condition for a hot composite key."""
        hashes_sql = ", ".join(f"{value:d}L" for value in self.hashes)
        return F.expr(
            " AND ".join(f"xxhash64(`{key}`) IN ({hashes_sql})" for key in keys)
        )


def find_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Detect hot keys in the given id columns, using one scan and shuffling only a small sample."""
    fraction = min(ROWS_PER_ESTIMATE / HOT_KEY_ROWS, 1.0)
    hashes = F.explode(F.array(*[F.xxhash64(name) for name in columns])).alias("hash")
    sampled = rows.select(*columns).sample(fraction, seed=0).select(hashes)
    return _select_hot_keys(
        sampled.groupBy("hash").agg((F.count("*") / fraction).alias("count"))
    )


def hot_keys_from_counts(*counts: DataFrame) -> HotKeys:
    """Detect hot keys from pre-aggregated tables with an id and a count per row."""
    hashed = [df.toDF("id", "count").select(F.xxhash64("id"), "count") for df in counts]
    return _select_hot_keys(
        reduce(lambda acc, df: acc.union(df), hashed).toDF("hash", "count")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` table that has few rows per key.

    Rows with ``hot`` keys are salted, and their lookup rows are replicated to every salt. Undeclared
    skew is left to adaptive query execution (AQE), which can split a join only if both inputs come
    straight from a shuffle and no later step relies on its partitioning. Adding a derived column to
    the join key ensures both. Nothing is broadcast unless Spark finds it small enough.
    """
    keys = _as_column_list(on)
    if hot:
        n_salts = F.when(hot.match(*keys), hot.salts).otherwise(1)
        rows = rows.withColumn("_route", _deterministic_salt(rows, n_salts))
        lookup = lookup.withColumn(
            "_route", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
    else:
        rows, lookup = (
            side.withColumn("_route", F.hash(*keys) % 2) for side in (rows, lookup)
        )
    return rows.join(lookup, [*keys, "_route"], how).drop("_route")


def semi_join(
    table: DataFrame, rows: DataFrame, on: str | Sequence[str], hot: HotKeys = HotKeys()
) -> DataFrame:
    """Filter ``table`` to the keys that occur in ``rows``.

    If ``rows`` is a small materialized table, Spark knows its size at planning time and only scans
    ``table``. Filtering first thus keeps a small batch from shuffling all the stored data it joins.
    """
    return salted_join(
        table, rows.select(*_as_column_list(on)).distinct(), on, "left_semi", hot
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], n_rows: float = 0
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    Such a key has a small input but a large output, which AQE cannot detect. Its rows are split
    into blocks on each side, and every pair of blocks (a tile) becomes a separate join key. Both
    inputs are read twice, so they should be cheap to scan. If the expected output ``n_rows`` is
    given, partitions are sized by it, so that tasks need not spill before the next shuffle.
    """
    keys = _as_column_list(on)
    spark = left.sparkSession
    left, right = (side.withColumn("_key", F.xxhash64(*keys)) for side in (left, right))
    # Both sides must get the same tile plan, so sample by hash rather than at random.
    sample_modulus = max(TILE_ROWS // ROWS_PER_ESTIMATE, 1)
    left_sample, right_sample = (
        side.filter(_deterministic_salt(side, F.lit(sample_modulus)) == 0).select(
            "_key", F.lit(is_left).alias("is_left")
        )
        for side, is_left in ((left, 1), (right, 0))
    )
    n_left = F.sum("is_left")
    n_right = F.sum(1 - F.col("is_left"))
    tile_plan = F.broadcast(
        left_sample.union(right_sample)
        .groupBy("_key")
        .agg(
            F.ceil(n_left * sample_modulus / TILE_ROWS).cast("int").alias("_n_left"),
            F.ceil(n_right * sample_modulus / TILE_ROWS).cast("int").alias("_n_right"),
        )
        .filter(F.greatest("_n_left", "_n_right") > 1)
        .orderBy(F.desc(F.col("_n_left").cast("bigint") * F.col("_n_right")), "_key")
        .limit(MAX_TILED_KEYS)
    )

    def assign_tiles(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            F.greatest(F.col(f"_n{name}"), F.lit(1)) for name in (salt_col, replica_col)
        )
        tiled = side.join(tile_plan, "_key", "left").select(
            *side.drop("_key").columns,
            _deterministic_salt(side, n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
        )
        if estimate_num_partitions(spark, n_rows) == estimate_num_partitions(spark, 0):
            return tiled
        # Spark would reshuffle the join inputs if they had fewer partitions than its shuffle setting.
        n_partitions = max(
            estimate_num_partitions(spark, n_rows),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return tiled.repartition(n_partitions, *keys, "_left", "_right")

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")


def repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
    """Group ``rows`` for an aggregate whose buffer is much larger than a row, such as a signature.

    Most keys have a few rows, each in a different partition, so partial aggregation would shuffle a
    whole buffer per row. The rows are therefore rebalanced by key first. AQE splits the rows of a
    hot key over many tasks, and Spark then merges their buffers.
    """
    return rows.withColumn("_key", F.hash(key)).hint("rebalance", "_key").groupBy(key)


def estimate_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Return enough partitions to use every core, with at most :data:`ROWS_PER_TASK` rows each."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_row_count(rows: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, which must not be hot, before grouping them.

    When a join yields many rows and few of them share a group, partial aggregation saves nothing.
    It spills an aggregation buffer for every row, and then shuffles that instead of the row.
    """
    return rows.repartition(estimate_num_partitions(rows.sparkSession, n_rows), *keys)


def top_k_per_group(
    rows: DataFrame,
    group_cols: str | Sequence[str],
    order: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``rank``.

    Spark also applies a row number limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a task shuffles at most ``k`` rows of any
    group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*_as_column_list(group_cols)).orderBy(*order)
    )
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    group_col: str,
    bucket: Column,
    order: str,
    hot: HotKeys,
) -> DataFrame:
    """Add the inclusive running sum of ``value`` per group, ordered by ``bucket``, then ``order``.

    A hot group is never sorted in a single task. Each of its buckets is summed separately, and then
    offset by the total of the preceding buckets.
    """

    def running_sum_over(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(bucket, order)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not hot:
        return rows.withColumn(name, running_sum_over(group_col))
    keys = (group_col, "_stretch")
    bucketed = rows.withColumn("_stretch", F.when(hot.match(group_col), bucket))
    bucket_window = Window.partitionBy(group_col).orderBy("_stretch")
    offset = F.sum("_total").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        bucketed.filter(hot.match(group_col))
        .groupBy(*keys)
        .agg(F.sum(value).alias("_total"))
    )
    offsets = totals.select(*keys, offset.alias("_offset"))
    partial_sums = bucketed.withColumn(name, running_sum_over(*keys)).join(
        offsets, list(keys), "left"
    )
    return partial_sums.select(
        *rows.columns, (F.col(name) + F.zeroifnull("_offset")).alias(name)
    )


def _select_hot_keys(counts: DataFrame) -> HotKeys:
    hot_counts = counts.filter(F.col("count") > HOT_KEY_ROWS)
    top_keys = hot_counts.orderBy(F.desc("count"), "hash").take(MAX_HOT_KEYS)
    if not top_keys:
        return HotKeys()
    n_salts = min(math.ceil(top_keys[0]["count"] / HOT_KEY_ROWS), MAX_SALTS)
    if n_salts == MAX_SALTS:
        log.warning(
            "a piece of the hottest key has about %d rows",
            top_keys[0]["count"] / n_salts,
        )
    if len(top_keys) == MAX_HOT_KEYS:
        log.warning(
            "keys of up to %d rows are left to adaptive execution",
            top_keys[-1]["count"],
        )
    return HotKeys(tuple(row["hash"] for row in top_keys), n_salts)


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _deterministic_salt(rows: DataFrame, n_salts: Column) -> Column:
    """Derive a row's salt from a hash of its columns, so that a retried task assigns the same one.

    Floating-point columns are excluded, as a recomputed sum may differ in its last bit, and so are
    the types that Spark cannot hash.
    """
    stable_cols = [
        name for name, dtype in rows.dtypes if not re.search(_UNSAFE_HASH_TYPES, dtype)
    ]
    return F.pmod(F.hash(*stable_cols), n_salts)
