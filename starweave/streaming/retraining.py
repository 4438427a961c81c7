"""Streaming job that retrains the rating model as ratings change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.literals import create_literal_df
from starweave.functions.scores import rmse
from starweave.jobs.upserts import current_ratings, newer_changes, open_ratings_table
from starweave.operators.boosting import (
    RatingModel,
    TrainingSet,
    TreeSettings,
    score_rating_model,
)
from starweave.operators.changes import MICROS_PER_DAY, micros, period_number
from starweave.operators.features import FeatureTables
from starweave.operators.numbering import EncodedRows
from starweave.schemas import PAIR_KEY, TABLE_SCHEMAS
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize, scratch_scope
from starweave.sources.versioned import AppendOnlyTable
from starweave.streaming.runner import RunningJob, start_foreach_batch

HISTORY_SCHEMA = (
    "version int, n_train bigint, n_recent bigint, rmse_serving double, rmse_candidate double, "
    "promoted boolean"
)
CHANGE_FEED_SCHEMA = f"{TABLE_SCHEMAS['rating_changes']}, period bigint"
PERIOD_DAYS = 28
# Maximum number of pending periods that share one id encoding of the ratings.
MAX_PERIODS_PER_PASS = 16


def load_serving_model(spark: SparkSession, folder: str) -> RatingModel:
    """Load the model most recently promoted by :func:`retrain_rating_model`."""
    history = AppendOnlyTable(spark, f"{folder}/history", HISTORY_SCHEMA).read()
    version = history.filter("promoted").agg(F.max("version")).first()[0]
    return RatingModel.load(spark, f"{folder}/models/{version}")


def retrain_rating_model(
    changes: DataFrame,
    ratings: DataFrame,
    accounts: DataFrame,
    businesses: DataFrame,
    folder: str,
    interval: str | None = None,
    holdout_fraction: float = 0.2,
    settings: TreeSettings = TreeSettings(),
    period_days: int = PERIOD_DAYS,
    feed_has_ended: bool = False,
) -> RunningJob:
    """Train a candidate model per change feed period and promote it only if its RMSE is lower.

    Version 0 is trained on the stored ``ratings``. Changes are assigned to ``period_days`` periods
    by ``received_at``. A period closes once a later one has started, and late changes go to the
    next open period. Without an ``interval``, periods close only after all available files are
    read, so the result is independent of micro-batch boundaries. If ``feed_has_ended`` is set, the
    final period is then closed too.

    Each closed period is merged into the ratings, and its new ratings in the last
    ``holdout_fraction`` of their time range are held out. The candidate is trained on all other
    ratings and compared with the serving model on the holdout set. The result has one row per
    ``version`` with both RMSEs and a ``promoted`` flag; writing that row commits the promotion. A
    period without new ratings produces no version.
    """
    spark = changes.sparkSession
    feed = AppendOnlyTable(
        spark,
        f"{folder}/feed",
        CHANGE_FEED_SCHEMA,
        [F.col("period"), F.col("change_id")],
    )
    # These two tables are versioned by period rather than by batch id.
    ratings_table = open_ratings_table(f"{folder}/ratings", ratings)
    history = AppendOnlyTable(spark, f"{folder}/history", HISTORY_SCHEMA)

    def train(
        train_df: DataFrame, *profiles: DataFrame
    ) -> tuple[RatingModel, FeatureTables, int]:
        features = FeatureTables.from_profiles(train_df, *profiles)
        training_set = TrainingSet.of(features.attach(train_df), settings.grid)
        return RatingModel.fit(training_set, settings), features, training_set.n_rows

    def record_version(
        period: int, model: RatingModel, metrics: tuple, promoted: bool
    ) -> None:
        version = history.read().count()
        if promoted:
            model.save(spark, f"{folder}/models/{version}")
        history.append(
            create_literal_df(spark, [(version, *metrics, promoted)], HISTORY_SCHEMA),
            period,
        )

    def merge_period(period: int) -> DataFrame:
        period_changes = feed.read().filter(F.col("period") == period)
        latest_changes = materialize(
            newer_changes(ratings_table, period_changes, period), "changes"
        )
        ratings_table.merge(latest_changes, version=period)
        return latest_changes

    def merge_and_encode(periods: list[int]) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Merge the periods and return their rating versions and both profiles, with one id encoding."""
        versions = ratings_table.read(periods[0] - 1).withColumn(
            "changed_at", F.lit(None)
        )
        for period in periods:
            versions = versions.unionByName(merge_period(period))
        encoded = EncodedRows.of(versions.drop("change_id"), *PAIR_KEY)
        user_profiles = encoded.encode(accounts["user_id", "average_stars"], "user_id")
        business_profiles = encoded.encode(
            businesses["business_id", "stars", "review_count"], "business_id"
        )
        return (
            materialize(_add_replaced_in(encoded.rows), "rating-versions"),
            materialize(user_profiles, "accounts"),
            materialize(business_profiles, "businesses"),
        )

    def close_period(period: int, versions: DataFrame, *profiles: DataFrame) -> None:
        is_replaced = (F.col("replaced_in") <= period).eqNullSafe(True)
        snapshot = versions.filter(~F.col("is_deleted") & ~is_replaced).filter(
            f"version <= {period}"
        )
        is_holdout = _is_in_recent_holdout(snapshot, period, holdout_fraction)
        holdout_df = snapshot.filter(is_holdout).select(*PAIR_KEY, "stars")
        n_holdout = holdout_df.count()
        if not n_holdout:
            history.append(create_literal_df(spark, [], HISTORY_SCHEMA), period)
            return
        train_df = snapshot.filter(~is_holdout).select(*PAIR_KEY, "stars")
        (candidate, features, n_train), serving = run_concurrently(
            spark,
            lambda: train(train_df, *profiles),
            lambda: load_serving_model(spark, folder),
        )

        def evaluate(model: RatingModel) -> float:
            return (
                score_rating_model(model, features, holdout_df)
                .agg(rmse("prediction"))
                .first()[0]
            )

        old_rmse, new_rmse = run_concurrently(
            spark, lambda: evaluate(serving), lambda: evaluate(candidate)
        )
        record_version(
            period,
            candidate,
            (n_train, n_holdout, old_rmse, new_rmse),
            promoted=new_rmse < old_rmse,
        )

    def close_pending_periods(include_latest: bool = False) -> None:
        pending = (
            feed.read()
            .filter(F.col("period") > history.last_version())
            .select("period")
        )
        periods = sorted(row.period for row in pending.distinct().collect())
        periods = periods[: None if include_latest else -1]
        for start in range(0, len(periods), MAX_PERIODS_PER_PASS):
            chunk = periods[start : start + MAX_PERIODS_PER_PASS]
            with scratch_scope(spark):
                encoded_tables = merge_and_encode(chunk)
                for period in chunk:
                    with scratch_scope(spark):
                        close_period(period, *encoded_tables)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        received_period = period_number(period_days * MICROS_PER_DAY)
        first_open_period = history.last_version() + 1
        timestamped = batch.withColumn("time", micros("received_at"))
        feed.append(
            timestamped.withColumn(
                "period", F.greatest(received_period, F.lit(first_open_period))
            ),
            batch_id,
        )
        if interval:
            close_pending_periods()

    if history.last_version() < 0:
        initial_model, _, n_train = train(
            current_ratings(ratings_table, 0), accounts, businesses
        )
        record_version(0, initial_model, (n_train, 0, None, None), promoted=True)
    query = start_foreach_batch(changes, process_batch, feed.path, interval)
    return RunningJob(
        [query], history.read, finish=lambda: close_pending_periods(feed_has_ended)
    )


def _add_replaced_in(versions: DataFrame) -> DataFrame:
    """Add ``replaced_in``, the pair's next version. Range partitioning co-locates a user's ratings."""
    next_version = F.lead("version").over(
        Window.partitionBy(*PAIR_KEY).orderBy("version")
    )
    return versions.repartitionByRange(*PAIR_KEY).withColumn(
        "replaced_in", next_version
    )


def _is_in_recent_holdout(ratings: DataFrame, period: int, fraction: float) -> Column:
    """Return a predicate for the period's new ratings in the last ``fraction`` of their time range."""
    is_new = F.col("version") == period
    time = micros("changed_at")
    min_time, max_time = F.min(time), F.max(time)
    cutoff = (
        ratings.filter(is_new)
        .agg(max_time - F.floor(fraction * (max_time - min_time)))
        .first()[0]
    )
    return is_new & (time >= F.lit(cutoff))
