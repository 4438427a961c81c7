"""Walk-forward backtesting of the rating model without data leakage.

The standard features average over all ratings, so a training row's own stars leak into its inputs
and errors are underestimated. Here each review gets point-in-time features as of just before it was
written, and each year is scored by a model trained on the preceding years.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import rmse
from starweave.functions.validity import is_valid_rating
from starweave.operators.boosting import RatingModel, TrainingSet, TreeSettings
from starweave.operators.features import AVERAGES, FEATURES
from starweave.operators.item_cf import DEFAULT_STARS
from starweave.operators.skew import salted_join
from starweave.operators.timeline import compute_running_aggregates
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize

MAX_CONCURRENT_MODELS = 8


def point_in_time_features(reviews_df: DataFrame) -> DataFrame:
    """Return each review's id, ``written_at``, ``stars`` and four point-in-time features.

    Features use strictly earlier reviews, so reviews with the same timestamp do not affect each
    other. Reviews missing either id, a timestamp or finite stars are dropped, and redelivered
    reviews are deduplicated. A user or business with no history gets a count of 0 and the mean of
    all earlier reviews, or the default stars if there are none.
    """
    valid_df = reviews_df.filter(is_valid_rating() & F.col("written_at").isNotNull())
    valid_df = materialize(
        valid_df["review_id", *PAIR_KEY, "written_at", "stars"].distinct(), "reviews"
    )
    keys_by_scope = {"user": ["user_id"], "business": ["business_id"], "overall": []}

    def compute_history(scope: str, keys: list[str]) -> DataFrame:
        events_df = valid_df.withColumns(
            {"key": F.col(*keys) if keys else F.lit(scope), "n": F.lit(1)}
        )
        totals_df = compute_running_aggregates(
            events_df, ["key"], "written_at", stars=F.sum, n=F.sum
        )
        return totals_df.select(
            *[F.col("key").alias(key) for key in keys],
            "written_at",
            (F.col("stars_before") / F.col("n_before")).alias(f"{scope}_average"),
            F.zeroifnull("n_before").alias(f"n_{scope}_review"),
        )

    history_dfs = run_concurrently(
        reviews_df.sparkSession,
        *[partial(compute_history, *item) for item in keys_by_scope.items()],
    )
    joined_df = valid_df
    for keys, history_df in zip(keys_by_scope.values(), history_dfs):
        joined_df = salted_join(joined_df, history_df, [*keys, "written_at"])
    fallback_average = F.coalesce("overall_average", F.lit(DEFAULT_STARS))
    imputed_df = joined_df.withColumns(
        {name: F.coalesce(name, fallback_average) for name in AVERAGES}
    )
    return imputed_df.select("review_id", "written_at", *FEATURES, "stars")


def walk_forward(
    features_df: DataFrame, period_col: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Add ``prediction`` and ``train_mean`` from a model trained on all earlier periods.

    ``features_df`` has the four features, ``stars`` and the column named by ``period_col``. Both
    new columns are null in the first period. A single pass aggregates the input into grid cells per
    period, and every model is trained on those cells. The input is then scanned once per period,
    so it should be stored sorted by period.
    """
    spark = features_df.sparkSession
    period = F.col(period_col)
    cells_df = materialize(settings.grid.cells(features_df, period_col), "period-cells")
    periods = sorted(
        value for (value,) in cells_df.select(period_col).distinct().collect()
    )

    def predict_period(value: object) -> DataFrame:
        training_set = TrainingSet.of_cells(
            cells_df.filter(period < value), settings.grid
        )
        test_df = features_df.filter(period == value).withColumn(
            "train_mean", F.lit(training_set.mean)
        )
        return RatingModel.fit(training_set, settings).score(test_df)

    null_columns = dict.fromkeys(
        ("train_mean", "prediction"), F.lit(None).cast("double")
    )
    period_dfs = [
        features_df.filter(period.isin(periods[:1])).withColumns(null_columns)
    ]
    for period_batch in batched(periods[1:], MAX_CONCURRENT_MODELS):
        period_dfs += run_concurrently(
            spark, *[partial(predict_period, value) for value in period_batch]
        )
    return reduce(DataFrame.unionByName, period_dfs)


def backtest_by_year(
    reviews_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Run :func:`walk_forward` on :func:`point_in_time_features`, by review ``year``."""
    features_df = point_in_time_features(reviews_df)
    with_year_df = features_df.select(
        "review_id", F.year("written_at").alias("year"), *FEATURES, "stars"
    )
    sorted_df = materialize(with_year_df.sortWithinPartitions("year"), "features")
    return walk_forward(sorted_df, "year", settings)


def errors_by_period(predictions_df: DataFrame, period_col: str) -> DataFrame:
    """Return ``n_reviews``, ``rmse`` and the training-mean baseline RMSE for each scored period."""
    errors_df = (
        predictions_df.filter(F.col("prediction").isNotNull())
        .groupBy(period_col)
        .agg(
            F.count("*").alias("n_reviews"),
            rmse("prediction").alias("rmse"),
            rmse("train_mean").alias("rmse_train_mean"),
        )
    )
    return errors_df.withColumn(
        "improvement", 1 - F.try_divide("rmse", "rmse_train_mean")
    )
