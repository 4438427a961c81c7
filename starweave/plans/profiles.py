"""Queries that profile the stored ratings, users and businesses, and build model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.validity import has_ids
from starweave.operators import features, sketches, stats
from starweave.operators.features import FEATURES
from starweave.plans.inputs import load_features, load_profiles
from starweave.schemas import PAIR_KEY
from starweave.sources.tables import load_ratings, load_requests, load_table


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact size, density and mean of the rating matrix."""
    return stats.summarise_rating_matrix(load_table(spark, data_dir, "ratings"))


def pair_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs a pairwise job would generate, by user and business size bucket."""
    return stats.compute_pair_workload(
        load_table(spark, data_dir, "ratings").filter(has_ids())
    )


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users and businesses in the rating matrix as ``kind`` and ``id``."""
    return stats.unpivot_ids(
        load_table(spark, data_dir, "ratings").filter(has_ids())
    ).distinct()


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating count, mean, L2 norm and popularity flag."""
    return stats.item_stats(load_ratings(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated businesses, rating count and mean rating."""
    return stats.build_user_profiles(load_ratings(spark, data_dir))


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per user."""
    return stats.compute_user_mean_ratings(load_ratings(spark, data_dir))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per user."""
    return stats.count_rows_per_user(load_ratings(spark, data_dir))


def item_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each business's sparse rating vector, deduplicating ratings and flagging conflicts."""
    return stats.build_item_rating_vectors(load_ratings(spark, data_dir))


def user_features_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user features from each user's mean rating and review count."""
    reviews = load_table(spark, data_dir, "reviews")
    return features.user_features_from_reviews(load_ratings(spark, data_dir), reviews)


def user_features_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user features from each user's account average and rating count."""
    accounts = load_table(spark, data_dir, "user_accounts")
    return features.user_features_from_profiles(load_ratings(spark, data_dir), accounts)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its four feature columns, feature array and label."""
    with_features = load_features(spark, data_dir).attach(load_ratings(spark, data_dir))
    assembled = features.assemble_features(with_features)
    return assembled.select("rating_id", *PAIR_KEY, *FEATURES, "features", "stars")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the same four features used in training."""
    return load_features(spark, data_dir).attach(load_requests(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each request's features into an array in model order, for scoring outside Spark."""
    assembled = features.assemble_features(scoring_features(spark, data_dir))
    return assembled.select("request_id", "features")


def audit_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IDs whose features would be imputed, with affected rating and request counts."""
    return features.audit_missing_features(
        load_ratings(spark, data_dir),
        load_requests(spark, data_dir),
        load_table(spark, data_dir, "reviews"),
        *load_profiles(spark, data_dir),
    )


def approx_monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's distinct reviewer count per month and over all time."""
    return sketches.estimate_monthly_audience(load_table(spark, data_dir, "reviews"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles in the training and scoring data to detect drift."""
    feature_tables = load_features(spark, data_dir)
    training = sketches.estimate_feature_quantiles(
        feature_tables.attach(load_ratings(spark, data_dir))
    )
    scoring = sketches.estimate_feature_quantiles(
        feature_tables.attach(load_requests(spark, data_dir))
    )
    return _with_source_column("training", training).unionByName(
        _with_source_column("scoring", scoring)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter users and businesses in ratings and requests, with estimated counts."""
    rating_hot_keys, request_hot_keys = (
        _with_source_column(
            table, sketches.find_heavy_hitters(load_table(spark, data_dir, table))
        )
        for table in ("ratings", "requests")
    )
    return rating_hot_keys.unionByName(request_hot_keys)


def _with_source_column(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(name).alias("source"), "*")
