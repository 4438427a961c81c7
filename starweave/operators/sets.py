"""Sets and sparse vectors in long format, and the steps shared by all similarity searches.

A ``members`` table has one row per set ``id`` and distinct ``member``; a vector adds a ``value``.
A single set may be as large as the table. A pair of sets has the columns of both, suffixed ``_1``
and ``_2``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.validity import has_ids
from starweave.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    repartition_by_row_count,
    tiled_join,
)
from starweave.sources.scratch import materialize

# Minimum Jaccard similarity (inclusive) for two sets to count as similar.
SIMILARITY_THRESHOLD = 0.5


def select_rater_rows(df: DataFrame) -> DataFrame:
    """Select the business as ``id`` and the user as ``member`` from rows with both ids, keeping duplicates."""
    return df.filter(has_ids()).select("business_id", "user_id").toDF("id", "member")


def build_rater_sets(df: DataFrame) -> DataFrame:
    """Materialize each business's distinct users as a scratch table."""
    return materialize(select_rater_rows(df).distinct(), "rater-sets")


def build_history_sets(df: DataFrame) -> DataFrame:
    """Materialize each user's distinct businesses as a scratch table."""
    return materialize(
        select_rater_rows(df).toDF("member", "id").distinct(), "history-sets"
    )


def suffix_columns(df: DataFrame, side: int, *shared_cols: str) -> DataFrame:
    """Suffix every column except ``shared_cols`` with ``side``, for use as one side of a pair."""
    return df.toDF(
        *[name if name in shared_cols else f"{name}_{side}" for name in df.columns]
    )


def join_on_members(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per set in ``left``, set in ``right`` and member they share.

    Each member yields the product of its two frequencies in rows, which a tiled join spreads over tasks.
    """
    keys = ("member", *extra_keys)
    return tiled_join(
        suffix_columns(left, 1, *keys), suffix_columns(right, 2, *keys), keys
    )


def score_all_pairs(
    vectors: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score every pair ``id_1 < id_2`` with a common member by aggregating its co-occurrences.

    ``score_fn`` groups rows of :func:`join_on_members` by both ids, and must be symmetric in them.
    Most pairs co-occur only once, so rows are shuffled without partial aggregation, partitioned by
    one of their sets, which is never a hot one. Two hot sets co-occur often, so those pairs are
    partially aggregated before their shuffle.
    """
    hot = find_hot_keys(vectors, "id")
    member_counts = vectors.groupBy(F.hash("member")).count()
    n_cooccurrences = member_counts.agg(
        F.expr("zeroifnull(sum(count / 2 * (count - 1)))")
    ).first()[0]
    is_ordered = F.col("id_1") < F.col("id_2")
    if not hot:
        return score_fn(
            repartition_by_row_count(
                join_on_members(vectors, vectors).filter(is_ordered),
                n_cooccurrences,
                "id_1",
            )
        )
    hot_vectors = vectors.filter(hot.match("id"))
    cold_vectors = vectors.filter(~hot.match("id"))
    cooccurrences = join_on_members(cold_vectors, vectors).filter(
        is_ordered | hot.match("id_2")
    )
    pairs = score_fn(
        repartition_by_row_count(cooccurrences, n_cooccurrences, "id_1")
    ).unionByName(
        score_fn(join_on_members(hot_vectors, hot_vectors).filter(is_ordered))
    )
    return pairs.withColumns(
        {"id_1": F.least("id_1", "id_2"), "id_2": F.greatest("id_1", "id_2")}
    )


def rename_pair_columns(pairs: DataFrame, id_name: str) -> DataFrame:
    """Rename ``id_1`` and ``id_2`` using ``id_name``, for example to ``business_id_1``."""
    return pairs.withColumnsRenamed({"id_1": f"{id_name}_1", "id_2": f"{id_name}_2"})


def flag_affected_rows(
    df: DataFrame, affected_ids: DataFrame | None, hot: HotKeys = HotKeys()
) -> DataFrame:
    """Add a ``touched`` flag for rows whose ``id`` is in ``affected_ids``, or for all rows if it is None."""
    if affected_ids is None:
        return df.withColumn("touched", F.lit(True))
    flagged = salted_join(
        df, affected_ids.select("id", F.lit(True).alias("touched")), "id", "left", hot
    )
    return flagged.fillna({"touched": False})


def filter_pairs_by_ids(
    pairs: DataFrame, id_cols: Sequence[str], affected_ids: DataFrame
) -> DataFrame:
    """Keep the pairs where any of ``id_cols`` is in ``affected_ids``, which must be distinct."""
    flagged = pairs
    for id_col in id_cols:
        flags = affected_ids.select(
            F.col("id").alias(id_col), F.lit(True).alias(f"_{id_col}_touched")
        )
        flagged = salted_join(flagged, flags, id_col, "left")
    return flagged.filter(
        F.coalesce(*[f"_{id_col}_touched" for id_col in id_cols])
    ).select(*pairs.columns)


def filter_similar(
    pairs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the pairs whose ``similarity`` is at or above the threshold."""
    return pairs.filter(F.col("similarity") >= threshold)
