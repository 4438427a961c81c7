"""The four file-based jobs, which read text exports and write CSV results.

Each job validates its inputs, overwrites ``output``, and returns the result with its supporting
columns. Rejected lines are written to ``<quarantine>/<input>``, where ``quarantine`` defaults to
``<output>-rejected``. With ``strict``, any rejected line fails the job before it writes a result.
With ``on_missing="error"``, missing user or business features fail the job before training, and
``<quarantine>/feature-gaps`` reports the features missing for ratings and requests. A failed job
leaves existing output unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starweave import api
from starweave.operators.boosting import TreeSettings
from starweave.operators.features import OnMissing
from starweave.operators.sets import SIMILARITY_THRESHOLD
from starweave.session import run_concurrently
from starweave.sources import layouts, readers
from starweave.sources.publishing import require_replaceable
from starweave.sources.scratch import materialize
from starweave.sources.writers import (
    validate_no_path_overlap,
    write_predictions,
    write_similar_pairs,
)


@dataclass(frozen=True)
class FileNames:
    """File names within the input directory."""

    ratings: str = "ratings.csv"
    businesses: str = "businesses.json"
    users: str = "users.json"
    reviews: str = "reviews.json"


def find_similar_items(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    threshold: float = SIMILARITY_THRESHOLD,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write sorted pairs of businesses with similar rater sets. Star values are ignored."""
    read_raters = partial(readers.read_records, layout=layouts.RATERS)
    (raters,) = _read_inputs(
        spark, output, quarantine, strict, ratings=(read_raters, ratings_path)
    )
    pairs = materialize(api.similar_items(raters, threshold), "similar-items")
    write_similar_pairs(pairs, output)
    return pairs


def predict_item_cf(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a collaborative-filtering prediction for every request, in request order."""
    ratings, requests = _read_inputs(
        spark,
        output,
        quarantine,
        strict,
        ratings=(readers.read_ratings, ratings_path),
        requests=(readers.read_pairs, requests_path),
    )
    return _write_sorted_predictions(api.predict_item_cf(ratings, requests), output)


def predict_model_based(
    spark: SparkSession,
    folder: str,
    requests_path: str,
    output: str,
    names: FileNames = FileNames(),
    settings: TreeSettings = TreeSettings(),
    quarantine: str | None = None,
    strict: bool = False,
    on_missing: OnMissing = "fill",
    n_folds: int | None = None,
) -> DataFrame:
    """Train boosted trees on a directory's ratings, reviews and businesses; write predictions."""
    ratings, reviews, businesses, requests = _read_inputs(
        spark,
        output,
        quarantine,
        strict,
        ratings=(readers.read_ratings, f"{folder}/{names.ratings}"),
        reviews=(readers.read_reviews, f"{folder}/{names.reviews}"),
        businesses=(readers.read_businesses, f"{folder}/{names.businesses}"),
        requests=(readers.read_pairs, requests_path),
    )
    report_path = missing_features_report_path(output, quarantine)
    predictions = api.predict_model_based(
        ratings,
        reviews,
        businesses,
        requests,
        settings,
        on_missing,
        report_path,
        n_folds,
    )
    return _write_sorted_predictions(predictions, output)


def predict_hybrid(
    spark: SparkSession,
    folder: str,
    requests_path: str,
    output: str,
    names: FileNames = FileNames(),
    settings: TreeSettings = TreeSettings(),
    quarantine: str | None = None,
    strict: bool = False,
    on_missing: OnMissing = "fill",
) -> DataFrame:
    """Write hybrid predictions from a directory's ratings, users and businesses."""
    ratings, users, businesses, requests = _read_inputs(
        spark,
        output,
        quarantine,
        strict,
        ratings=(readers.read_ratings, f"{folder}/{names.ratings}"),
        users=(readers.read_users, f"{folder}/{names.users}"),
        businesses=(readers.read_businesses, f"{folder}/{names.businesses}"),
        requests=(readers.read_pairs, requests_path),
    )
    predictions = api.predict_hybrid(
        ratings,
        users,
        businesses,
        requests,
        settings,
        on_missing,
        missing_features_report_path(output, quarantine),
    )
    return _write_sorted_predictions(predictions, output)


def missing_features_report_path(output: str, quarantine: str | None = None) -> str:
    """Return the path of the missing-features report written when ``on_missing="error"``."""
    return f"{_resolve_quarantine_path(output, quarantine)}/feature-gaps"


def _resolve_quarantine_path(output: str, quarantine: str | None) -> str:
    return quarantine or f"{output.rstrip('/')}-rejected"


def _read_inputs(
    spark: SparkSession,
    output: str,
    quarantine: str | None,
    strict: bool,
    **inputs: tuple[Callable[..., DataFrame], str],
) -> list[DataFrame]:
    """Validate the output paths up front, then read all inputs concurrently."""
    quarantine = _resolve_quarantine_path(output, quarantine)
    input_paths = [path for _, path in inputs.values()]
    validate_no_path_overlap(spark, output, quarantine, *input_paths)
    validate_no_path_overlap(spark, quarantine, *input_paths)
    require_replaceable(spark, output)
    read_tasks = [
        partial(reader, spark, path, quarantine=f"{quarantine}/{name}", strict=strict)
        for name, (reader, path) in inputs.items()
    ]
    return run_concurrently(spark, *read_tasks)


def _write_sorted_predictions(predictions: DataFrame, output: str) -> DataFrame:
    """Write sorted predictions, materializing first so the sort's sampling won't recompute them."""
    predictions = materialize(predictions, "predictions")
    write_predictions(predictions, output)
    return predictions.drop("request_id")
