"""Exact intersections for given pairs of arbitrarily large sets.

Sets are hash-partitioned by member into blocks of bounded size, so most sets fit in one row and
most pairs cost two lookups and an array intersection. The number of blocks is a power of two
derived from the set's size. Each block of the smaller set can therefore be joined to only the
blocks of the larger set that may contain its members, so the cost scales with the smaller set.

``pairs`` has ``id_1``, ``size_1``, ``id_2`` and ``size_2``; its other columns are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import jaccard
from starweave.operators.sets import suffix_columns
from starweave.operators.skew import hot_keys_from_counts, salted_join
from starweave.sources.scratch import materialize

# Approximate maximum number of members per block.
BLOCK_SIZE = 128


def with_set_sizes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``size_1`` and ``size_2``, dropping pairs in which either set is empty."""
    sizes = members.groupBy("id").agg(F.count("*").alias("size"))
    return salted_join(
        salted_join(pairs, suffix_columns(sizes, 1), "id_1"),
        suffix_columns(sizes, 2),
        "id_2",
    )


def compute_jaccard_scores(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the exact ``n_common`` and Jaccard ``similarity`` to distinct pairs."""
    return (
        _join_blocks(
            *_materialize_pairs_and_blocks(pairs, members.select("id", "member"))
        )
        .groupBy(*pairs.columns)
        .agg(F.zeroifnull(F.sum(F.array_size(_common_members()))).alias("n_common"))
        .withColumn(
            "similarity", jaccard(F.col("n_common"), F.col("size_1"), F.col("size_2"))
        )
    )


def find_common_members(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return one row per pair and common ``member``, with its ``value_1`` and ``value_2``."""
    pairs, blocks = _materialize_pairs_and_blocks(
        pairs, vectors.select("id", "member", "value")
    )
    smaller_value, larger_value = (
        f"get({block}.value, int(array_position({block}.member, member)) - 1)"
        for block in ("smaller", "larger")
    )
    matches = _join_blocks(pairs, blocks).withColumn(
        "member", F.explode(_common_members())
    )
    return matches.selectExpr(
        *pairs.columns,
        "member",
        f"if(size_1 <= size_2, {smaller_value}, {larger_value}) AS value_1",
        f"if(size_1 <= size_2, {larger_value}, {smaller_value}) AS value_2",
    )


def _build_blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Split the sets listed in ``sizes`` (``id``, ``size``) into blocks.

    Each row has the ``id``, the ``block`` index, and an ``entries`` struct with one array per
    remaining column of ``members``.
    """
    fields = members.drop("id").columns
    blocks = (
        salted_join(members, sizes, "id", hot=hot_keys_from_counts(sizes))
        .groupBy("id", F.expr(_block_index_sql("member", "size")).alias("block"))
        .agg(F.collect_list(F.struct(*fields)).alias("listed"))
    )
    arrays_sql = ", ".join(f"listed.{name} AS {name}" for name in fields)
    return blocks.selectExpr("id", "block", f"struct({arrays_sql}) AS entries")


def _block_index_sql(member_sql: str, size_sql: str) -> str:
    n_blocks = f"shiftleft(1L, int(ceil(log2(greatest({size_sql} / {BLOCK_SIZE}, 1)))))"
    return f"coalesce(xxhash64({member_sql}) & ({n_blocks} - 1), 0)"


def _materialize_pairs_and_blocks(
    pairs: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the pairs, and the blocks of only the sets they reference, to scratch tables."""
    pairs = materialize(pairs, "pairs")
    referenced_sets = pairs.selectExpr(
        "stack(2, id_1, size_1, id_2, size_2) AS (id, size)"
    ).distinct()
    return pairs, materialize(_build_blocks(members, referenced_sets), "blocks")


def _join_blocks(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each pair to the ``smaller`` and ``larger`` set's blocks that may overlap."""
    with_smaller = salted_join(
        pairs.selectExpr("*", "if(size_1 <= size_2, id_1, id_2) AS id"),
        blocks.selectExpr("id", "entries AS smaller"),
        "id",
    )
    larger_size = "greatest(size_1, size_2)"
    target_blocks = f"array_distinct(transform(smaller.member, m -> {_block_index_sql('m', larger_size)}))"
    block_lookups = with_smaller.selectExpr(
        *pairs.columns,
        "smaller",
        "if(size_1 <= size_2, id_2, id_1) AS id",
        f"explode(if({larger_size} <= {BLOCK_SIZE}, array(0L), {target_blocks})) AS block",
    )
    return salted_join(
        block_lookups,
        blocks.withColumnRenamed("entries", "larger"),
        ["id", "block"],
        "left",
    )


def _common_members() -> Column:
    return F.array_intersect("larger.member", "smaller.member")
