"""Streaming jobs that maintain per-business and per-user statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.numbers import is_finite
from starweave.functions.validity import is_valid_rating
from starweave.operators.skew import semi_join, top_k_per_group
from starweave.operators.stats import POPULARITY_THRESHOLD
from starweave.sources.versioned import KeyedTable
from starweave.streaming.runner import (
    RunningJob,
    start_foreach_batch,
    sync_aggregation_to_table,
)

ITEM_TOTALS_SCHEMA = "business_id string, n_ratings bigint, total double, squares double, first_ids array<bigint>"

# A review is late if it arrives more than this many hours after it was written.
LATE_AFTER_HOURS = 168


def track_item_stats(
    ratings: DataFrame,
    folder: str,
    interval: str | None = None,
    popularity_threshold: int = POPULARITY_THRESHOLD,
) -> RunningJob:
    """Maintain ``n_ratings``, ``mean``, ``l2_norm`` and ``popular_since`` for each business.

    ``popular_since`` is the id of the rating that took the count above ``popularity_threshold``,
    in id order. Ratings may arrive out of order, so each row stores the business's smallest rating
    ids along with its running totals.
    """
    table = KeyedTable(
        ratings.sparkSession,
        f"{folder}/item-stats",
        ITEM_TOTALS_SCHEMA,
        ["business_id"],
    )
    max_ids = popularity_threshold + 1
    stars = F.col("stars")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        aggregates = {
            "n_ratings": F.count("*"),
            "total": F.sum(stars),
            "squares": F.sum(stars * stars),
        }
        earliest = top_k_per_group(
            batch, "business_id", ["rating_id"], max_ids
        ).groupBy("business_id")
        old_totals = F.struct(*aggregates, "first_ids").alias("old")
        existing = semi_join(table.read(), batch, "business_id").select(
            "business_id", old_totals
        )
        joined = (
            batch.groupBy("business_id")
            .agg(*[expr.alias(name) for name, expr in aggregates.items()])
            .join(
                earliest.agg(F.collect_list("rating_id").alias("first_ids")),
                "business_id",
            )
            .join(existing, "business_id", "left")
        )
        sorted_ids = F.sort_array(
            F.concat("first_ids", F.coalesce("old.first_ids", F.array()))
        )
        merged_columns = {
            name: F.col(name) + F.zeroifnull(f"old.{name}") for name in aggregates
        }
        merged_columns["first_ids"] = F.slice(sorted_ids, 1, max_ids)
        table.merge(joined.withColumns(merged_columns), version=batch_id)

    def read_result() -> DataFrame:
        return table.read().select(
            "business_id",
            "n_ratings",
            (F.col("total") / F.col("n_ratings")).alias("mean"),
            F.sqrt("squares").alias("l2_norm"),
            F.get("first_ids", popularity_threshold).alias("popular_since"),
        )

    valid_ratings = ratings.filter(is_valid_rating()).select(
        "rating_id", "business_id", "stars"
    )
    return RunningJob(
        [start_foreach_batch(valid_ratings, process_batch, table.path, interval)],
        read_result,
    )


def track_user_review_counts(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the distinct review count and ``last_review_date`` for each user."""
    counts = (
        _deduplicate_reviews(
            reviews.filter(F.col("user_id").isNotNull()), "user_id", "written_at"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_user_review"),
            F.to_date(F.max("written_at")).alias("last_review_date"),
        )
    )
    table = KeyedTable(
        reviews.sparkSession, f"{folder}/review-counts", counts.schema, ["user_id"]
    )
    return sync_aggregation_to_table(counts, table, interval)


def track_weekly_item_ratings(
    reviews: DataFrame,
    folder: str,
    interval: str | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> RunningJob:
    """Maintain ``n_reviews`` and ``mean`` per business and ``written_at`` week, starting Monday.

    Late reviews are counted separately in ``n_late``. Lateness depends on a review's own
    timestamps, not on the micro-batch it arrives in.
    """
    keys = ["business_id", "week_start"]
    deadline = F.col("written_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    valid_reviews = reviews.dropna(subset=["business_id", "written_at"]).filter(
        is_finite("stars")
    )
    reviews_with_week = valid_reviews.withColumns(
        {
            "week_start": F.trunc(F.to_date("written_at"), "week"),
            "timely_stars": F.when(F.col("received_at") <= deadline, F.col("stars")),
        }
    )
    weekly_stats = (
        _deduplicate_reviews(reviews_with_week, *keys, "timely_stars")
        .groupBy(*keys)
        .agg(
            F.count("timely_stars").alias("n_reviews"),
            F.avg("timely_stars").alias("mean"),
            F.count_if(F.col("timely_stars").isNull()).alias("n_late"),
        )
    )
    table = KeyedTable(
        reviews.sparkSession, f"{folder}/weekly-ratings", weekly_stats.schema, keys
    )
    return sync_aggregation_to_table(weekly_stats, table, interval)


def _deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``review_id`` with no watermark, so the state store keeps one id per review."""
    return reviews.select("review_id", *columns).dropDuplicates(["review_id"])
