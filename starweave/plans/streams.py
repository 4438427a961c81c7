"""Queries that run a streaming job until it has processed all files in a data directory.

When rerun with the same ``state`` folder, a query reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.plans.inputs import load_features, load_profiles, resolve_state_folder
from starweave.sources.tables import load_ratings, stream_table
from starweave.streaming import (
    ingest,
    outcomes,
    retraining,
    serving,
    similarity,
    statistics,
)


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Ingest the ratings export and return the validation status of each line."""
    lines = stream_table(spark, data_dir, "rating_lines")
    return ingest.ingest_ratings(lines, resolve_state_folder(spark, state)).wait()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Track the latest state of each user-business pair in the change feed."""
    changes = stream_table(spark, data_dir, "rating_changes")
    return ingest.track_latest_ratings(
        changes, resolve_state_folder(spark, state)
    ).wait()


def stream_item_stats(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Track each business's mean, L2 norm and the rating that crossed the popularity threshold."""
    ratings = stream_table(spark, data_dir, "ratings")
    return statistics.track_item_stats(
        ratings, resolve_state_folder(spark, state)
    ).wait()


def stream_user_review_counts(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Track the distinct review count per user."""
    reviews = stream_table(spark, data_dir, "reviews")
    return statistics.track_user_review_counts(
        reviews, resolve_state_folder(spark, state)
    ).wait()


def stream_weekly_item_ratings(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Track each business's weekly review count and mean rating."""
    reviews = stream_table(spark, data_dir, "reviews")
    return statistics.track_weekly_item_ratings(
        reviews, resolve_state_folder(spark, state)
    ).wait()


def stream_similar_items(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Track the business pairs with similar rater sets."""
    ratings = stream_table(spark, data_dir, "ratings")
    return similarity.track_similar_items(
        ratings, resolve_state_folder(spark, state)
    ).wait()


def stream_predict_item_cf(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Score each request with item-based collaborative filtering."""
    requests = stream_table(spark, data_dir, "requests")
    ratings = load_ratings(spark, data_dir)
    return serving.serve_item_cf(
        requests, ratings, resolve_state_folder(spark, state)
    ).wait()


def stream_predict_hybrid(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Score each request with the hybrid recommender, using a single saved model."""
    return serving.serve_hybrid(
        stream_table(spark, data_dir, "requests"),
        load_ratings(spark, data_dir),
        load_features(spark, data_dir),
        resolve_state_folder(spark, state),
    ).wait()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Join each request to the rating, if any, that followed it within a week."""
    return outcomes.track_request_outcomes(
        stream_table(spark, data_dir, "requests"),
        stream_table(spark, data_dir, "rating_changes"),
        resolve_state_folder(spark, state),
    ).wait()


def stream_retrain_rating_model(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Retrain on the change feed and return each model version with its promotion status."""
    return retraining.retrain_rating_model(
        stream_table(spark, data_dir, "rating_changes"),
        load_ratings(spark, data_dir),
        *load_profiles(spark, data_dir),
        resolve_state_folder(spark, state),
        feed_has_ended=state is None,
    ).wait()
