"""Summary statistics for ratings and reviews. Duplicate ratings are counted individually."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.schemas import PAIR_KEY

# A business with more ratings than this is popular.
POPULARITY_THRESHOLD = 20


def get_distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of an id column."""
    return df.select(column).distinct()


def unpivot_ids(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each row into two, with ``kind`` ("user" or "business") and the matching ``id``."""
    stacked_ids = F.stack(
        F.lit(2), F.lit("user"), "user_id", F.lit("business"), "business_id"
    )
    return df.select(*keep_cols, stacked_ids.alias("kind", "id"))


def item_stats(
    ratings: DataFrame, popular_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Compute ``n_ratings``, ``mean``, ``l2_norm`` and ``is_popular`` for each business."""
    return ratings.groupBy("business_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("stars").alias("mean"),
        F.sqrt(F.sum(F.col("stars") * F.col("stars"))).alias("l2_norm"),
        (F.count("*") > popular_above).alias("is_popular"),
    )


def compute_user_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Compute each user's mean rating as ``user_average``."""
    return ratings.groupBy("user_id").agg(F.avg("stars").alias("user_average"))


def count_rows_per_user(df: DataFrame) -> DataFrame:
    """Count each user's ratings or reviews as ``n_user_review``."""
    return df.groupBy("user_id").agg(F.count("*").alias("n_user_review"))


def compute_global_mean(ratings: DataFrame) -> float | None:
    """Return the global mean rating, or None if there are no ratings."""
    return ratings.agg(F.avg("stars")).first()[0]


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Build a profile per user: sorted ``items`` (with duplicates), ``n_ratings`` and ``mean``.

    This format is for export only, and row size grows with the user's history. Other operators
    work on one row per rating.
    """
    return ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list("business_id")).alias("items"),
        F.count("*").alias("n_ratings"),
        F.avg("stars").alias("mean"),
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings by user and business, keeping the latest ``stars``."""
    return ratings.groupBy(*PAIR_KEY).agg(F.max_by("stars", "rating_id").alias("stars"))


def build_item_rating_vectors(ratings: DataFrame) -> DataFrame:
    """Build sparse rating vectors: one row per entry, with latest ``stars`` and a conflict flag."""
    return ratings.groupBy("business_id", "user_id").agg(
        F.max_by("stars", "rating_id").alias("stars"),
        F.count("*").alias("n_ratings"),
        (F.min("stars") != F.max("stars")).alias("conflicting"),
    )


def summarise_rating_matrix(raw_ratings: DataFrame) -> DataFrame:
    """Return one row with the exact size, density and mean of an unvalidated ratings table."""
    valid_stars = F.when(is_valid_rating(), F.col("stars"))
    pair_stats = raw_ratings.groupBy(
        *[F.when(has_ids(), F.col(key)).alias(key) for key in PAIR_KEY]
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(valid_stars).alias("n_valid"),
        F.sum(valid_stars).alias("total"),
    )
    n_users, n_businesses = (F.count_distinct(key) for key in PAIR_KEY)
    n_pairs = F.count("user_id")
    return pair_stats.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        n_users.alias("n_users"),
        n_businesses.alias("n_businesses"),
        n_pairs.alias("n_pairs"),
        F.count_if(has_ids() & (F.col("n_rows") > 1)).alias("n_repeated_pairs"),
        F.try_divide(n_pairs, n_users.cast("double") * n_businesses).alias("density"),
        F.coalesce(F.sum("n_valid"), F.lit(0)).alias("n_valid"),
        F.try_divide(F.sum("total"), F.sum("n_valid")).alias("mean_stars"),
    )


def compute_pair_workload(df: DataFrame) -> DataFrame:
    """Count the pairs a self-join would generate, bucketed by user or business degree.

    A user with ``n`` businesses generates ``n * (n - 1) / 2`` business pairs, and a business
    likewise generates user pairs. Each row covers the ``n_ids`` of one ``kind`` whose degree is
    in ``[min_size, 2 * min_size)``. ``n_pairs`` is a double because it can overflow 64 bits.
    """
    degrees = unpivot_ids(df.select(*PAIR_KEY).distinct()).groupBy("kind", "id").count()
    degree = F.col("count")
    return degrees.groupBy(
        "kind", F.expr("shiftleft(1L, length(bin(count)) - 1) AS min_size")
    ).agg(
        F.count("*").alias("n_ids"),
        F.sum(degree).alias("n_cells"),
        F.sum(degree / 2 * (degree - 1)).alias("n_pairs"),
    )
