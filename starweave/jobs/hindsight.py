"""Point-in-time backtest and replay jobs, which use only the data available at each timestamp.

Each job writes several tables under ``output``. They replace the previous run's tables as a unit,
and only after all writes succeed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.validity import is_valid_rating, request_rejection_reason
from starweave.operators import backtest, replay
from starweave.operators.boosting import TreeSettings
from starweave.operators.changes import faulty_changes
from starweave.session import run_concurrently
from starweave.sources.publishing import staged
from starweave.sources.scratch import materialize_to_parquet

BACKTEST_TABLES = ("predictions", "errors")
REPLAY_INPUTS = ("ratings", "rating_changes", "requests")
REPLAY_TABLES = ("answers", "history", "rejected-changes", "rejected-requests")


def backtest_rating_model(
    reviews: DataFrame, output: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Write per-review ``predictions`` with their features, and per-year ``errors``.

    Returns the ``predictions`` table. See :mod:`starweave.operators.backtest`.
    """
    spark = reviews.sparkSession
    with staged(spark, output, BACKTEST_TABLES) as staging_dir:
        predictions = backtest.backtest_by_year(reviews, settings)
        predictions = materialize_to_parquet(predictions, f"{staging_dir}/predictions")
        backtest.errors_by_period(predictions, "year").write.parquet(
            f"{staging_dir}/errors"
        )
    return spark.read.schema(predictions.schema).parquet(f"{output}/predictions")


def replay_requests(
    ratings: DataFrame, changes: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Write the rating ``history`` and the point-in-time ``answers`` to the requests.

    Returns the ``answers`` table. Invalid rows are written to ``rejected-changes`` and
    ``rejected-requests`` with a ``reason``. See :mod:`starweave.operators.replay`.
    """
    spark = ratings.sparkSession
    flagged_df = requests.withColumn("reason", request_rejection_reason())
    is_valid = F.col("reason").isNull()
    with staged(spark, output, REPLAY_TABLES) as staging_dir:
        versions = replay.build_rating_history(
            ratings.filter(is_valid_rating()), changes
        )
        history, *_ = run_concurrently(
            spark,
            lambda: materialize_to_parquet(versions, f"{staging_dir}/history"),
            lambda: faulty_changes(changes).write.parquet(
                f"{staging_dir}/rejected-changes"
            ),
            lambda: flagged_df.filter(~is_valid).write.parquet(
                f"{staging_dir}/rejected-requests"
            ),
        )
        answers = replay.replay_requests(history, flagged_df.filter(is_valid))
        answers.write.parquet(f"{staging_dir}/answers")
    return spark.read.schema(answers.schema).parquet(f"{output}/answers")
