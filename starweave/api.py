"""Public DataFrame API for item similarity and the three rating predictors.

``ratings`` has ``user_id``, ``business_id`` and ``stars``. Duplicate ratings of a pair are resolved
by the highest ``rating_id`` if that column exists, and by the highest rating otherwise.
``requests`` has ``user_id`` and ``business_id``; its other columns are passed through. Rows missing
either id are ignored, as are ratings with null or non-finite stars wherever stars are used.

The tree models impute missing user and business features, or with ``on_missing="error"`` raise
:class:`MissingFeaturesError` before training. In that mode, a report of the features missing for
ratings and requests is written to the ``report_path`` directory, if provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.operators import item_cf
from starweave.operators.boosting import (
    TreeSettings,
    fit_rating_model,
    score_rating_model,
)
from starweave.operators.features import FeatureTables, OnMissing
from starweave.operators.hybrid import fit_and_predict_hybrid
from starweave.operators.matrix import RatingMatrix
from starweave.operators.minhash import find_similar_sets_lsh
from starweave.operators.sets import (
    SIMILARITY_THRESHOLD,
    rename_pair_columns,
    build_rater_sets,
)
from starweave.schemas import PAIR_KEY


def similar_items(
    ratings: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find business pairs with similar rater sets and return their exact Jaccard ``similarity``.

    MinHash LSH misses about 0.1% of pairs at the default threshold, and more at lower thresholds.
    Use :func:`starweave.operators.threshold_join.find_similar_sets` for an exact search.
    """
    pairs = find_similar_sets_lsh(build_rater_sets(ratings), threshold)
    return rename_pair_columns(pairs, "business_id").drop("n_common")


def predict_item_cf(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Score requests with item-based collaborative filtering, adding ``prediction`` and ``rule``."""
    return item_cf.predict_item_cf(
        RatingMatrix.of(_filter_valid_ratings(ratings)), requests.filter(has_ids())
    )


def predict_model_based(
    ratings: DataFrame,
    reviews: DataFrame,
    businesses: DataFrame,
    requests: DataFrame,
    settings: TreeSettings = TreeSettings(),
    on_missing: OnMissing = "fill",
    report_path: str | None = None,
    n_folds: int | None = None,
) -> DataFrame:
    """Score requests with boosted trees, adding the four features and a ``prediction``.

    ``reviews`` has a ``user_id`` per review; ``businesses`` has ``stars`` and ``review_count`` for
    each distinct ``business_id``. With ``n_folds``, training uses out-of-fold user averages, which
    exclude the target rating; requests still use the average of all the user's ratings.
    """
    ratings = _filter_valid_ratings(ratings)
    requests = requests.filter(has_ids())
    features = FeatureTables.from_reviews(ratings, reviews, businesses, n_folds)
    features = features.checked(ratings, requests, on_missing, report_path)
    model = fit_rating_model(ratings, features, settings)
    return score_rating_model(model, features, requests)


def predict_hybrid(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    requests: DataFrame,
    settings: TreeSettings = TreeSettings(),
    on_missing: OnMissing = "fill",
    report_path: str | None = None,
) -> DataFrame:
    """Return each request's features, ``cf_score``, ``model_score`` and blended ``prediction``.

    ``users`` has ``average_stars`` for each distinct ``user_id``.
    """
    ratings = _filter_valid_ratings(ratings)
    requests = requests.filter(has_ids())
    _, predictions = fit_and_predict_hybrid(
        ratings, users, businesses, requests, settings, on_missing, report_path
    )
    return predictions


def _filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    stars = F.col("stars").cast("double")
    order_col = F.col("rating_id") if "rating_id" in ratings.columns else stars
    typed_df = ratings.select(
        order_col.alias("rating_id"), *PAIR_KEY, stars.alias("stars")
    )
    return typed_df.filter(is_valid_rating())
