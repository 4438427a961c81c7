"""Evaluate rating predictors and recommendation lists on held-out ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starweave.functions.literals import explode_param_grid
from starweave.functions.numbers import round_for_comparison
from starweave.functions.scores import rmse
from starweave.operators.boosting import fit_rating_model, score_rating_model
from starweave.operators.changes import rating_events, request_events, with_outcomes
from starweave.operators.factor_search import recommend_by_factors
from starweave.operators.features import FeatureTables
from starweave.operators.folds import gather_fold_evidence
from starweave.operators.hybrid import fit_and_predict_hybrid
from starweave.operators.item_cf import PredictionRule, apply_fallbacks, predict_item_cf
from starweave.operators.latent import FactorModel
from starweave.operators.matrix import RatingMatrix
from starweave.operators.numbering import with_short_keys
from starweave.operators.recommend import recommend_top_items, rerank_by_hybrid
from starweave.operators.skew import find_hot_keys, salted_join
from starweave.operators.stats import item_stats, compute_global_mean
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize, working_tables

LIST_LENGTHS = (1, 5, 10)


@dataclass(frozen=True)
class TrainTestSplit:
    """Ratings split into a training set and a held-out test set."""

    training: DataFrame
    held_out: DataFrame


def hold_out_last(ratings: DataFrame) -> TrainTestSplit:
    """Hold out the last rating of every user who has at least two. ``rating_id`` must be unique."""
    if find_hot_keys(ratings, "user_id"):
        held_out_ids = (
            ratings.groupBy("user_id")
            .agg(
                F.max("rating_id").alias("rating_id"),
                (F.count("*") > 1).alias("is_held_out"),
            )
            .filter("is_held_out")
            .drop("user_id")
        )
        flagged = ratings.join(held_out_ids, "rating_id", "left")
    else:
        # The window co-locates each user's ratings, which helps compression and map-side aggregation.
        user_window = Window.partitionBy("user_id")
        is_last = F.col("rating_id") == F.max("rating_id").over(user_window)
        has_multiple_ratings = F.count("*").over(user_window) > 1
        flagged = ratings.withColumn(
            "is_held_out", F.when(is_last & has_multiple_ratings, True)
        )
    flagged = materialize(
        flagged.select("rating_id", *flagged.drop("rating_id").columns), "split"
    )
    return TrainTestSplit(
        flagged.filter(F.col("is_held_out").isNull()).drop("is_held_out"),
        flagged.filter("is_held_out").drop("is_held_out"),
    )


def _absolute_error() -> Column:
    return F.abs(F.col("prediction") - F.col("stars"))


def evaluate_item_cf(split: TrainTestSplit) -> DataFrame:
    """Return collaborative filtering error metrics per prediction ``rule``, and overall as rule 0."""
    matrix, global_mean = run_concurrently(
        split.training.sparkSession,
        lambda: RatingMatrix.of(split.training),
        lambda: compute_global_mean(split.training),
    )
    return (
        predict_item_cf(matrix, split.held_out.select(*PAIR_KEY, "stars"))
        .withColumn("rule", F.explode(F.array(F.lit(0), "rule")))
        .groupBy("rule")
        .agg(
            F.count("*").alias("n_ratings"),
            rmse("prediction").alias("rmse"),
            F.avg(_absolute_error()).alias("mae"),
            F.count_if(round_for_comparison(_absolute_error()) <= 1).alias(
                "n_within_one"
            ),
            rmse(F.lit(global_mean)).alias("rmse_mean"),
        )
    )


def cross_validate_item_cf(ratings: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return collaborative filtering error metrics per ``fold``, trained on the other folds."""
    return (
        apply_fallbacks(gather_fold_evidence(ratings, n_folds))
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(F.col("rule") == PredictionRule.WEIGHTED.value).alias(
                "n_weighted"
            ),
            rmse("prediction").alias("rmse"),
            F.avg(_absolute_error()).alias("mae"),
        )
    )


def group_by_settings(
    trials: DataFrame, param_grid: Mapping[str, Sequence[int]]
) -> GroupedData:
    """Group trials by parameter combination, adding a null row to each so that none is missing."""
    placeholders = trials.sparkSession.range(1, numPartitions=1).select(
        explode_param_grid(**param_grid)
    )
    return trials.unionByName(placeholders, allowMissingColumns=True).groupBy(
        *param_grid
    )


def evaluate_recommendations(
    split: TrainTestSplit, k_values: Sequence[int] = LIST_LENGTHS
) -> DataFrame:
    """Run :func:`evaluate_ranked_lists` on neighbour-based recommendations from the training set."""
    recommendations = recommend_top_items(
        RatingMatrix.of(split.training), k=max(k_values)
    )
    return evaluate_ranked_lists(recommendations, split.held_out, k_values)


def compare_recommenders(
    split: TrainTestSplit,
    features: FeatureTables,
    k_values: Sequence[int] = LIST_LENGTHS,
) -> DataFrame:
    """Run :func:`evaluate_ranked_lists` for each ``method``: "neighbours", "hybrid" and "factors"."""
    training, k = split.training, max(k_values)
    model = fit_rating_model(training, features)
    # Run the two searches sequentially and keep only their results, to limit peak disk usage.
    with working_tables(training.sparkSession) as retain:
        factor_model = FactorModel.fit_visits(training)
        factor_recs = retain(
            recommend_by_factors(factor_model, training, k).drop("score"), "lists"
        )
    with working_tables(training.sparkSession) as retain:
        neighbour_recs = retain(
            recommend_top_items(RatingMatrix.of(training), k=k), "lists"
        )

    def evaluate_method(method: str, recommendations: DataFrame) -> DataFrame:
        metrics = evaluate_ranked_lists(recommendations, split.held_out, k_values)
        return metrics.select(F.lit(method).alias("method"), "*")

    return (
        evaluate_method("neighbours", neighbour_recs)
        .union(
            evaluate_method("hybrid", rerank_by_hybrid(neighbour_recs, model, features))
        )
        .union(evaluate_method("factors", factor_recs))
    )


def evaluate_ranked_lists(
    recommendations: DataFrame, held_out: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Return hit rate, NDCG and the number of distinct recommended businesses at each ``k``.

    ``recommendations`` has ``user_id``, ``rank`` and ``business_id``; ``held_out`` has one rating
    per user.
    """
    ground_truth = held_out.select("user_id", F.col("business_id").alias("wanted"))
    is_hit = F.col("business_id") == F.col("wanted")
    hits_per_business = (
        recommendations.join(ground_truth, "user_id")
        .select("*", explode_param_grid(k=k_values))
        .filter("rank <= k")
        .groupBy("k", "business_id")
        .agg(
            F.count_if(is_hit).alias("n_hits"),
            F.sum(F.when(is_hit, 1 / F.log2(F.col("rank") + 1))).alias("gain"),
        )
    )
    n_users = F.lit(held_out.count()).cast("bigint")
    n_hits = F.zeroifnull(F.sum("n_hits"))
    return group_by_settings(hits_per_business, {"k": k_values}).agg(
        n_users.alias("n_users"),
        n_hits.alias("n_hits"),
        F.try_divide(n_hits, n_users).alias("hit_rate"),
        F.try_divide(F.zeroifnull(F.sum("gain")), n_users).alias("ndcg"),
        F.count("business_id").alias("n_businesses"),
    )


def daily_prediction_error(
    matrix: RatingMatrix, requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return cold starts and RMSE per ``request_date``, against ratings given within a week."""
    outcomes = with_outcomes(request_events(requests), rating_events(changes))
    outcomes = outcomes.select(
        *PAIR_KEY, F.to_date("requested_at").alias("request_date"), "stars"
    )
    return (
        predict_item_cf(matrix, materialize(outcomes, "outcomes"))
        .groupBy("request_date")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("rule") <= PredictionRule.USER_UNSEEN.value).alias(
                "n_cold"
            ),
            F.count("stars").alias("n_rated"),
            rmse("prediction").alias("rmse"),
        )
    )


def compare_predictors(
    split: TrainTestSplit,
    reviews: DataFrame,
    accounts: DataFrame,
    businesses: DataFrame,
) -> DataFrame:
    """Return each predictor's RMSE on the same test set, for popular, niche and all businesses."""
    # The output contains no ids, so every step can use shorter surrogate keys.
    tables = (
        split.training,
        split.held_out,
        reviews[["user_id"]],
        accounts,
        businesses,
    )
    training, held_out, reviews, accounts, businesses = with_short_keys(
        tables, *PAIR_KEY
    )
    split = TrainTestSplit(training, held_out)

    def score_with_review_features() -> DataFrame:
        features = FeatureTables.from_reviews(split.training, reviews, businesses)
        model = fit_rating_model(split.training, features)
        scored = score_rating_model(model, features, split.held_out, "reviews_score")
        return scored.select("rating_id", "reviews_score")

    (hybrid_model, hybrid_scores), reviews_scores = run_concurrently(
        split.training.sparkSession,
        lambda: fit_and_predict_hybrid(
            split.training, accounts, businesses, split.held_out
        ),
        score_with_review_features,
    )
    popularity = item_stats(split.training).select("business_id", "is_popular")
    popularity_segment = F.when(F.col("is_popular"), "popular").otherwise("niche")
    hot_keys = find_hot_keys(split.held_out, "business_id")
    return (
        salted_join(
            hybrid_scores.join(reviews_scores, "rating_id"),
            popularity,
            "business_id",
            "left",
            hot_keys,
        )
        .withColumn("segment", F.explode(F.array(F.lit("all"), popularity_segment)))
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_ratings"),
            rmse(F.lit(hybrid_model.fill_mean)).alias("rmse_mean"),
            rmse("cf_score").alias("rmse_cf"),
            rmse("model_score").alias("rmse_profiles"),
            rmse("reviews_score").alias("rmse_reviews"),
            rmse("prediction").alias("rmse_hybrid"),
        )
    )
