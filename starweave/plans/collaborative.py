"""Collaborative-filtering queries over the stored ratings and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.numbers import round_for_comparison
from starweave.jobs import hindsight
from starweave.jobs.models import publish_neighbours
from starweave.operators import (
    evaluation,
    hybrid,
    item_cf,
    neighbours,
    pearson,
    recommend,
    tuning,
)
from starweave.operators.matrix import RatingMatrix
from starweave.plans.inputs import load_features, load_matrix, load_split
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources import writers
from starweave.sources.scratch import materialize, new_scratch_path
from starweave.sources.tables import load_ratings, load_requests, load_table


def _load_matrix_and_unresolved_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[RatingMatrix, DataFrame]:
    matrix = load_matrix(spark, data_dir)
    enriched_requests = item_cf.enrich_requests(matrix, load_requests(spark, data_dir))
    return matrix, item_cf.get_unresolved_pairs(enriched_requests)


def known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with the user's latest rating of that business, if any."""
    return item_cf.with_known_ratings(
        load_ratings(spark, data_dir), load_requests(spark, data_dir)
    )


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ratings from each common rater, only for the business pairs the requests need."""
    matrix, pairs = _load_matrix_and_unresolved_pairs(spark, data_dir)
    return matrix.decode(neighbours.get_co_ratings(matrix, pairs))


def pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson weight of every pair of businesses that share a rater."""
    return pearson.pearson_weights(load_matrix(spark, data_dir))


def positive_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positively weighted neighbours used for each collaborative prediction."""
    matrix, pairs = _load_matrix_and_unresolved_pairs(spark, data_dir)
    return matrix.decode(neighbours.find_positive_neighbours(matrix, pairs))


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean of neighbour ratings for each unresolved requested pair."""
    matrix, pairs = _load_matrix_and_unresolved_pairs(spark, data_dir)
    return matrix.decode(
        item_cf.compute_weighted_ratings(
            neighbours.find_positive_neighbours(matrix, pairs)
        )
    )


def apply_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's prediction, the rule that produced it, and any known rating."""
    return item_cf.predict_item_cf(
        load_matrix(spark, data_dir), load_requests(spark, data_dir)
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's prediction to CSV and read the output back."""
    path = new_scratch_path(spark, "predictions")
    writers.write_predictions(
        materialize(apply_fallbacks(spark, data_dir), "answers"), path
    )
    return writers.read_result_csv(
        spark, path, "user_id string, business_id string, prediction double"
    )


def predict_top_k_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request from the top 20 neighbours the user rated, regardless of popularity."""
    requests = load_requests(spark, data_dir)
    return item_cf.predict_top_k_cf(load_matrix(spark, data_dir), requests).drop(
        *PAIR_KEY
    )


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hybrid blend without training a model.

    The mean of the user and business averages is used as the model score.
    """
    features, scored = run_concurrently(
        spark,
        lambda: load_features(spark, data_dir),
        lambda: hybrid.with_cf_score(
            load_matrix(spark, data_dir), load_requests(spark, data_dir)
        ),
    )
    baseline_score = (F.col("user_average") + F.col("business_average")) / 2
    scores = features.attach(scored).select(
        "request_id",
        round_for_comparison("cf_score").alias("cf_score"),
        round_for_comparison(baseline_score).alias("model_score"),
    )
    return hybrid.blend_predictions(scores)


def top_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each business's 20 most strongly correlated businesses as a table."""
    return publish_neighbours(
        load_matrix(spark, data_dir), new_scratch_path(spark, "neighbours")
    )


def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated businesses, based on their ratings of similar ones."""
    return recommend.recommend_top_items(load_matrix(spark, data_dir))


def recommend_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated popular businesses in each category."""
    businesses = load_table(spark, data_dir, "businesses")
    return recommend.recommend_for_new_users(load_ratings(spark, data_dir), businesses)


def evaluate_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error on each user's held-out latest rating, overall and by prediction rule."""
    return evaluation.evaluate_item_cf(load_split(spark, data_dir))


def cross_validate_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-fold cross-validation error."""
    return evaluation.cross_validate_item_cf(load_ratings(spark, data_dir))


def tune_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out error over a grid of popularity thresholds and minimum neighbour counts."""
    return tuning.tune_item_cf(load_split(spark, data_dir))


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommendations' hit rate on each user's next rating, and their item coverage."""
    return evaluation.evaluate_recommendations(load_split(spark, data_dir))


def daily_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily cold starts and error against ratings made within a week after each request."""
    return evaluation.daily_prediction_error(
        load_matrix(spark, data_dir),
        load_table(spark, data_dir, "requests"),
        load_table(spark, data_dir, "rating_changes"),
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request using only the ratings and changes known at request time."""
    tables = (load_table(spark, data_dir, name) for name in hindsight.REPLAY_INPUTS)
    return hindsight.replay_requests(*tables, new_scratch_path(spark, "replay"))
