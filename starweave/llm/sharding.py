"""Uniform random shuffle into exact-size shards, using only built-in Spark SQL functions.

Under a uniform permutation, the row counts sent from each source partition to each shard follow a
multivariate hypergeometric distribution. Once that matrix is sampled, no global sort is needed:
each source permutes its rows and distributes them according to its row of the matrix, and each
receiver permutes the rows it gets (Gustedt, "Efficient sampling of random permutations", 2008).
A shard is split across multiple receivers, so it never has to fit in a single task.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.frames import bisect, row_hash, temp_column_name

# Maximum number of sources and of receivers, which caps the broadcast matrix at 8 MiB.
MAX_SIDE = 1024
# A row duplicated often enough to skew its source partition is salted into chunks of this size.
REPEATS_PER_PIECE = 20_000
# NumPy's hypergeometric sampler requires the good and bad counts to be below this limit.
NUMPY_URN_LIMIT = 10**9


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one. With fewer rows than shards, the trailing shards are empty.
    The result depends only on the row values and the seed, not on input order or partitioning, so
    task retries are deterministic. Nulls are treated like any other value, and exact duplicate
    rows are assigned independently.

    ``rows`` is scanned multiple times and must be deterministic. It is also shuffled twice, so for
    a very large corpus, pass only the IDs and join the texts to the result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    n_sources = min(math.isqrt(rows.count()) // 2 + 1, MAX_SIDE)
    n_receivers = min(n_shards * max(n_sources // n_shards, 1), MAX_SIDE)
    hashed_df = rows.select(
        F.struct("*").alias("row"), row_hash(rows, seed).alias("hash")
    )
    source = F.pmod("hash", F.lit(n_sources)).cast("int")
    supplies = _count_rows_per_source(hashed_df, source, n_sources)
    if supplies.max() > 2 * supplies.mean() + REPEATS_PER_PIECE:
        hashed_df = _salt_duplicate_rows(hashed_df, n_sources)
        supplies = _count_rows_per_source(hashed_df, source, n_sources)
    base_size, remainder = divmod(supplies.sum(), n_receivers)
    demands = base_size + (np.arange(n_receivers) < remainder)
    matrix = communication_matrix(
        supplies, demands, np.random.default_rng(seed % 2**64)
    )

    source_df = hashed_df.withColumn("source", source)
    numbered_df = source_df.withColumn(
        "number", _rank_within_group("source", F.col("hash"))
    )
    permuted_df = numbered_df.withColumn(
        "rank", _rank_within_group("source", *_random_order(seed, "send"))
    )
    routed_df = permuted_df.join(
        F.broadcast(_compute_rank_boundaries(rows.sparkSession, matrix)), "source"
    ).withColumn("receiver", bisect(F.col("cuts"), n_receivers, F.col("rank")))
    # Receivers and shards both interleave round-robin in the final order, so each receiver holds
    # part of one shard.
    position = _rank_within_group(
        "receiver", *_random_order(seed, "receive")
    ) * n_receivers + F.col("receiver")
    position_col = temp_column_name(rows)
    shard_columns = {
        "shard": (F.col(position_col) % n_shards).cast("int"),
        "slot": F.expr(f"`{position_col}` div {n_shards:d}"),
    }
    return (
        routed_df.select("row.*", position.alias(position_col))
        .withColumns(shard_columns)
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files by name yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def communication_matrix(
    supplies: np.ndarray, demands: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each source sends to each receiver under a uniform permutation.

    Each cell is sampled from its source's remaining supply and the remaining demand of its own
    and later receivers. Cells on the same anti-diagonal are independent and are sampled together.
    """
    matrix = np.zeros((len(supplies), len(demands)), np.int64)
    remaining_supply = supplies.copy()
    remaining_demand = demands.copy()
    later_demand = np.cumsum(supplies[::-1])[::-1].copy()
    for diagonal in range(len(supplies) + len(demands) - 1):
        sources = np.arange(
            max(diagonal - len(demands) + 1, 0), min(diagonal + 1, len(supplies))
        )
        receivers = diagonal - sources
        later_demand[sources] -= remaining_demand[receivers]
        counts = _hypergeometric(
            remaining_demand[receivers],
            later_demand[sources],
            remaining_supply[sources],
            random,
        )
        matrix[sources, receivers] = counts
        remaining_supply[sources] -= counts
        remaining_demand[receivers] -= counts
    return matrix


def _count_rows_per_source(
    hashed_df: DataFrame, source: Column, n_sources: int
) -> np.ndarray:
    counts = dict(hashed_df.groupBy(source).count().collect())
    return np.array([counts.get(source_id, 0) for source_id in range(n_sources)])


def _salt_duplicate_rows(hashed_df: DataFrame, n_partitions: int) -> DataFrame:
    """Return the same rows with a different salted ``hash`` for each chunk of duplicates."""
    counts_df = hashed_df.groupBy("hash", row_hash(hashed_df.select("row"))).agg(
        F.any_value("row").alias("row"), F.count("*").alias("count")
    )
    chunk_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(REPEATS_PER_PIECE))
    chunks_df = counts_df.withColumn("start", F.explode(chunk_starts)).repartition(
        n_partitions, "hash", "start"
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(F.expr("count - start"), F.lit(REPEATS_PER_PIECE))
    )
    salted_df = chunks_df.select(
        "row", F.xxhash64("hash", "start").alias("hash"), F.explode(copy_indices)
    )
    return salted_df.select("row", "hash")


def _hypergeometric(
    n_good: np.ndarray,
    n_bad: np.ndarray,
    n_draws: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    if max(n_good.max(), n_bad.max()) < NUMPY_URN_LIMIT:
        return random.hypergeometric(n_good, n_bad, n_draws)
    cell_params = zip(n_good.tolist(), n_bad.tolist(), n_draws.tolist())
    return np.array(
        [_draw_by_inversion(*params, random.random()) for params in cell_params]
    )


def _draw_by_inversion(n_good: int, n_bad: int, n_draws: int, quantile: float) -> int:
    """Sample a hypergeometric variate by inverting the CDF.

    Outcomes whose probability is negligible in double precision are ignored.
    """
    mean = n_draws * n_good // max(n_good + n_bad, 1)
    radius = 10 * math.isqrt(mean) + 40
    lower = max(n_draws - n_bad, mean - radius, 0)
    upper = min(n_draws, n_good, mean + radius)
    k = np.arange(lower, upper, dtype=float)
    pmf_ratios = (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    log_weights = np.append(0.0, np.cumsum(np.log(pmf_ratios)))
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cum_weights, quantile * cum_weights[-1]))


def _compute_rank_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return one row per ``source`` with the exclusive upper rank bound for each receiver."""
    boundaries = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(boundaries).alias("source", "cuts")
    )


def _random_order(seed: int, step: str) -> list[Column | str]:
    return [
        F.xxhash64(F.lit(seed), F.lit(step), "source", "number"),
        "source",
        "number",
    ]


def _rank_within_group(partition_col: str, *order: Column | str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(partition_col).orderBy(*order))
        .cast("bigint")
        - 1
    )
