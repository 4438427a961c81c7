"""Item-based collaborative filtering.

A user's rating of a business is predicted as the weighted mean of their own ratings of
businesses that correlate with it. Most requests are resolved by a cheaper :class:`PredictionRule`
first, and weights are computed only for the remaining, *unresolved* requests.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.numbers import round_for_comparison
from starweave.operators.matrix import CELL_KEY, RatingMatrix
from starweave.operators.neighbours import (
    count_neighbours_of_rated,
    find_positive_neighbours,
    find_positive_neighbours_per_business,
    split_by_cost,
)
from starweave.operators.skew import find_hot_keys, salted_join, top_k_per_group
from starweave.operators.stats import POPULARITY_THRESHOLD, get_latest_ratings
from starweave.schemas import PAIR_KEY
from starweave.sources.scratch import materialize

# The cold-start prediction, and the minimum number of neighbours for a reliable weighted score.
DEFAULT_STARS = 2.5
MIN_NEIGHBOURS = 2


class PredictionRule(IntEnum):
    """The rule that produced a prediction, in order of precedence."""

    BOTH_UNSEEN = 1
    BUSINESS_UNSEEN = 2
    USER_UNSEEN = 3
    POPULAR_BUSINESS = 4
    ALREADY_RATED = 5
    TOO_FEW_NEIGHBOURS = 6
    WEIGHTED = 7


def predict_item_cf(
    matrix: RatingMatrix,
    requests: DataFrame,
    popular_above: int = POPULARITY_THRESHOLD,
    min_neighbours: int = MIN_NEIGHBOURS,
    default: float = DEFAULT_STARS,
) -> DataFrame:
    """Add ``known_stars``, ``rule`` and ``prediction`` to each request, preserving duplicates."""
    scored_requests = with_neighbour_scores(matrix, requests, popular_above)
    predictions = apply_fallbacks(
        scored_requests, popular_above, min_neighbours, default
    )
    return predictions.select(*requests.columns, "known_stars", "rule", "prediction")


def predict_top_k_cf(
    matrix: RatingMatrix, requests: DataFrame, k: int = 20
) -> DataFrame:
    """Add ``n_neighbours`` and a ``prediction`` from each request's top ``k`` neighbours by weight.

    Unlike :func:`predict_item_cf`, this also personalises popular businesses, always uses a known
    rating, and counts a business as one neighbour however often the user rated it.
    """
    enriched_requests = enrich_requests(matrix, requests)
    per_request, per_business = split_by_cost(
        matrix, _get_encoded_pairs(enriched_requests)
    )
    unrated = per_request.filter("known_stars IS NULL")
    neighbours = _union_positive_neighbours(matrix, unrated, per_business)
    top_neighbours = top_k_per_group(
        neighbours, CELL_KEY, [round_for_comparison("weight").desc(), "other_code"], k
    )
    scores = compute_weighted_ratings(
        top_neighbours.withColumn("n_ratings", F.lit(1))
    ).unionByName(
        count_neighbours_of_rated(
            matrix, per_request.filter("known_stars IS NOT NULL")
        ),
        allowMissingColumns=True,
    )
    reliable_score = F.when(F.col("n_neighbours") >= MIN_NEIGHBOURS, F.col("score"))
    prediction = F.coalesce(
        "known_stars", reliable_score, "user_mean", "item_mean", F.lit(DEFAULT_STARS)
    )
    return salted_join(enriched_requests, scores, CELL_KEY, "left").select(
        *requests.columns,
        F.least(F.zeroifnull("n_neighbours"), F.lit(k))
        .cast("int")
        .alias("n_neighbours"),
        prediction.alias("prediction"),
    )


def with_known_ratings(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``known_stars``: the pair's latest rating, or null if it has none."""
    known_ratings = get_latest_ratings(ratings).withColumnRenamed(
        "stars", "known_stars"
    )
    joined = salted_join(
        requests, known_ratings, PAIR_KEY, "left", find_hot_keys(requests, *PAIR_KEY)
    )
    return joined.select(*requests.columns, "known_stars")


def enrich_requests(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Add ``known_stars`` and the user and item codes and statistics (null for unseen ids)."""
    hot_keys = find_hot_keys(requests, *PAIR_KEY)
    with_user = salted_join(requests, matrix.users, "user_id", "left", hot_keys)
    with_user_and_item = salted_join(
        with_user, matrix.items, "business_id", "left", hot_keys
    )
    known_ratings = matrix.cells.select(*CELL_KEY, F.col("stars").alias("known_stars"))
    return materialize(
        salted_join(with_user_and_item, known_ratings, CELL_KEY, "left"), "requests"
    )


def get_unresolved_pairs(
    enriched_requests: DataFrame, popular_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the distinct encoded pairs that require a neighbour-based prediction."""
    is_unresolved = F.col("known_stars").isNull() & (
        F.col("popularity") <= popular_above
    )
    return _get_encoded_pairs(enriched_requests.filter(is_unresolved))


def compute_weighted_ratings(
    neighbours: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Compute each pair's ``n_neighbours`` and ``score``, the weighted mean of their raw stars.

    A business that the user rated several times counts as one neighbour per rating.
    """
    weight = F.col("weight") * F.col("n_ratings")
    return neighbours.groupBy(*CELL_KEY, *extra_group_cols).agg(
        F.sum("n_ratings").alias("n_neighbours"),
        (F.sum(F.col("stars") * weight) / F.sum(weight)).alias("score"),
    )


def with_neighbour_scores(
    matrix: RatingMatrix, requests: DataFrame, popular_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Enrich requests, adding ``n_neighbours`` and ``score`` to unresolved ones with neighbours."""
    enriched_requests = enrich_requests(matrix, requests)
    neighbours = find_positive_neighbours_per_business(
        matrix, get_unresolved_pairs(enriched_requests, popular_above)
    )
    return salted_join(
        enriched_requests, compute_weighted_ratings(neighbours), CELL_KEY, "left"
    )


def apply_fallbacks(
    scored_requests: DataFrame,
    popular_above: int | Column = POPULARITY_THRESHOLD,
    min_neighbours: int | Column = MIN_NEIGHBOURS,
    default: float = DEFAULT_STARS,
) -> DataFrame:
    """Add the first matching ``rule`` and its ``prediction`` to :func:`with_neighbour_scores` rows."""
    user_mean = F.col("user_mean")
    item_mean = F.col("item_mean")
    known_stars = F.col("known_stars")
    too_few_neighbours = F.col("score").isNull() | (
        F.col("n_neighbours") < min_neighbours
    )
    cases = [
        (
            PredictionRule.BOTH_UNSEEN,
            user_mean.isNull() & item_mean.isNull(),
            F.lit(default),
        ),
        (PredictionRule.BUSINESS_UNSEEN, item_mean.isNull(), user_mean),
        (PredictionRule.USER_UNSEEN, user_mean.isNull(), item_mean),
        (
            PredictionRule.POPULAR_BUSINESS,
            F.col("popularity") > popular_above,
            item_mean,
        ),
        (PredictionRule.ALREADY_RATED, known_stars.isNotNull(), known_stars),
        (PredictionRule.TOO_FEW_NEIGHBOURS, too_few_neighbours, user_mean),
        (PredictionRule.WEIGHTED, F.lit(True), F.col("score")),
    ]
    return scored_requests.withColumns(
        {
            "rule": F.coalesce(
                *[F.when(condition, rule.value) for rule, condition, _ in cases]
            ),
            "prediction": F.coalesce(
                *[F.when(condition, stars) for _, condition, stars in cases]
            ),
        }
    )


def _get_encoded_pairs(enriched_requests: DataFrame) -> DataFrame:
    return (
        enriched_requests.dropna(subset=list(CELL_KEY))
        .select(*CELL_KEY, "activity", "known_stars")
        .distinct()
    )


def _union_positive_neighbours(
    matrix: RatingMatrix, per_request: DataFrame, per_business: DataFrame
) -> DataFrame:
    return find_positive_neighbours(matrix, per_request).unionByName(
        find_positive_neighbours_per_business(matrix, per_business)
    )
