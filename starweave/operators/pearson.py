"""Tables of Pearson-style weights between businesses.

The weight is defined in :mod:`starweave.functions.correlation`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.correlation import pearson_weight
from starweave.operators.copies import search_around_copies
from starweave.operators.intersection import find_common_members, with_set_sizes
from starweave.operators.matrix import RatingMatrix
from starweave.operators.measures import pearson_measure
from starweave.operators.nearest import top_partners
from starweave.operators.sets import (
    join_on_members,
    flag_affected_rows,
    score_all_pairs,
)
from starweave.sources.scratch import materialize

ITEM_PAIR_KEY = ("business_id", "other_id")
CODE_PAIR_KEY = ("business_code", "other_code")
N_NEIGHBOURS = 20


def pearson_weights(
    matrix: RatingMatrix, item_pairs: DataFrame | None = None
) -> DataFrame:
    """Compute pairwise weights as ``business_id``, ``other_id``, ``n_common`` and ``weight``.

    With ``item_pairs``, return one row per distinct pair given, with weight 0 if it has no co-rater.
    Otherwise return one row per co-rated pair, with ``business_id < other_id``. That table grows
    quadratically with the longest user history, so predictions and recommendations never build it.
    """
    vectors = matrix.deviations
    if item_pairs is None:
        return matrix.decode(
            _rename_weight_columns(search_around_copies(vectors, _compute_all_weights))
        )
    requested_pairs = item_pairs.select(*ITEM_PAIR_KEY).distinct()
    sized_pairs = with_set_sizes(
        matrix.encode(requested_pairs).toDF("id_1", "id_2"), vectors
    )
    weights = matrix.decode(
        _rename_weight_columns(
            _aggregate_weights(find_common_members(sized_pairs, vectors))
        )
    )
    return requested_pairs.join(weights, list(ITEM_PAIR_KEY), "left").fillna(
        0, ["n_common", "weight"]
    )


def compute_weights_for_businesses(
    matrix: RatingMatrix, businesses: DataFrame
) -> DataFrame:
    """Return the :func:`pearson_weights` rows that involve any given ``business_code``, with encoded ids."""
    affected_ids = businesses.select(F.col("business_code").alias("id")).distinct()
    vectors = materialize(
        flag_affected_rows(matrix.deviations, affected_ids, matrix.hot), "deviations"
    )
    co_ratings = join_on_members(vectors.filter("touched"), vectors).filter(
        "id_1 < id_2 OR NOT touched_2"
    )
    id_cols = ("id_1", "id_2")
    ordered_pairs = co_ratings.withColumns(
        {"id_1": F.least(*id_cols), "id_2": F.greatest(*id_cols)}
    )
    return _rename_weight_columns(_aggregate_weights(ordered_pairs))


def top_item_neighbours(
    matrix: RatingMatrix, k: int = N_NEIGHBOURS, min_common: int = 2
) -> DataFrame:
    """Return each business's ``k`` most strongly correlated businesses, ranked.

    Ties are broken by more co-raters, then by the smaller id. A single co-rater always gives
    weight 0 or 1, which is uninformative, hence ``min_common``.
    """
    return matrix.decode(get_top_neighbour_codes(matrix, k, min_common))


def get_top_neighbour_codes(
    matrix: RatingMatrix, k: int = N_NEIGHBOURS, min_common: int = 2
) -> DataFrame:
    """Return :func:`top_item_neighbours` with the matrix's encoded ids."""
    return top_partners(matrix.deviations, pearson_measure(min_common), k).selectExpr(
        "id_1 AS business_code",
        "rank",
        "id_2 AS other_code",
        "n_common",
        "score AS weight",
    )


def _compute_all_weights(vectors: DataFrame) -> DataFrame:
    return score_all_pairs(vectors, _aggregate_weights)


def _aggregate_weights(meetings: DataFrame) -> DataFrame:
    weight = pearson_weight("value_1", "value_2").alias("weight")
    return meetings.groupBy("id_1", "id_2").agg(F.count("*").alias("n_common"), weight)


def _rename_weight_columns(pairs: DataFrame) -> DataFrame:
    return pairs.toDF(*CODE_PAIR_KEY, "n_common", "weight")
