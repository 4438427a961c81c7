"""Streaming jobs that serve predictions from a static ratings table.

Predictions are appended to ``<folder>/predictions``, and requests with a missing id to
``<folder>/quarantine``. The rating matrix and features are built once. Each micro-batch uses only
the subset it needs, unless it is large enough to need much of the data anyway.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starweave.functions.validity import has_ids
from starweave.jobs.models import train_and_save
from starweave.operators.boosting import RatingModel, TreeSettings
from starweave.operators.features import FeatureTables
from starweave.operators.hybrid import predict_hybrid
from starweave.operators.item_cf import predict_item_cf
from starweave.operators.matrix import RatingMatrix
from starweave.schemas import CF_PREDICTIONS_SCHEMA, HYBRID_PREDICTIONS_SCHEMA, PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.files import create_marker, list_names
from starweave.sources.versioned import AppendOnlyTable
from starweave.streaming.runner import (
    RunningJob,
    start_parquet_sink,
    start_foreach_batch,
)

MODEL_READY_MARKER = "model-ready"

# Requests per user at which a batch counts as large. Including the raters of its businesses, such
# a batch touches so many users that filtering down to them would move more data than it saves.
LARGE_BATCH_RATIO = 0.1


def serve_item_cf(
    requests: DataFrame, ratings: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Serve the collaborative-filtering ``rule`` and ``prediction`` for each request."""
    matrix = RatingMatrix.of(ratings)

    def predict(batch: DataFrame) -> DataFrame:
        return predict_item_cf(
            matrix if _is_large_batch(batch, matrix) else matrix.around(batch), batch
        )

    return _serve_predictions(
        requests, predict, CF_PREDICTIONS_SCHEMA, folder, interval
    )


def serve_hybrid(
    requests: DataFrame,
    ratings: DataFrame,
    features: FeatureTables,
    folder: str,
    interval: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> RunningJob:
    """Serve the collaborative-filtering, model and blended scores for each request.

    The model is trained on the first run and loaded from ``<folder>/model`` afterwards, so
    identical features get identical scores across restarts.
    """
    spark = requests.sparkSession
    model_path = f"{folder}/model"

    def load_or_train() -> RatingModel:
        if MODEL_READY_MARKER in list_names(spark, folder):
            return RatingModel.load(spark, model_path)
        trained_model = train_and_save(ratings, features, model_path, settings)
        create_marker(spark, f"{folder}/{MODEL_READY_MARKER}")
        return trained_model

    model, matrix = run_concurrently(
        spark, load_or_train, lambda: RatingMatrix.of(ratings)
    )

    def predict(batch: DataFrame) -> DataFrame:
        if _is_large_batch(batch, matrix):
            return predict_hybrid(matrix, model, features, batch)
        return predict_hybrid(
            matrix.around(batch), model, features.around(batch), batch
        )

    return _serve_predictions(
        requests, predict, HYBRID_PREDICTIONS_SCHEMA, folder, interval
    )


def _is_large_batch(batch: DataFrame, matrix: RatingMatrix) -> bool:
    return batch.count() >= LARGE_BATCH_RATIO * matrix.users.count()


def _serve_predictions(
    requests: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    schema: str,
    folder: str,
    interval: str | None,
) -> RunningJob:
    table = AppendOnlyTable(requests.sparkSession, f"{folder}/predictions", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(predict(batch), batch_id)

    valid_requests = requests.filter(has_ids()).select("request_id", *PAIR_KEY)
    serving_job = RunningJob(
        [start_foreach_batch(valid_requests, process_batch, table.path, interval)],
        table.read,
    )
    quarantine_job = start_parquet_sink(
        requests.filter(~has_ids()), f"{folder}/quarantine", interval
    )
    return serving_job.alongside(quarantine_job)
