"""Hyperparameter grid searches scored by held-out error. Each reuses work across its trials."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.literals import explode_param_grid, create_literal_df
from starweave.functions.scores import blend, is_blended, rmse
from starweave.operators.boosting import RatingModel, TrainingSet, TreeSettings
from starweave.operators.evaluation import TrainTestSplit, group_by_settings
from starweave.operators.features import FeatureTables
from starweave.operators.hybrid import fit_and_predict_hybrid
from starweave.operators.item_cf import (
    PredictionRule,
    apply_fallbacks,
    with_neighbour_scores,
)
from starweave.operators.matrix import RatingMatrix
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently

TREE_REPORT_SCHEMA = (
    "max_depth int, n_trees int, n_train bigint, n_held_out bigint, "
    "rmse_mean double, rmse_train double, rmse_held_out double"
)


def tune_item_cf(
    split: TrainTestSplit,
    popular_above: Sequence[int] = (5, 20, 100, 1000),
    min_neighbours: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Compute the RMSE for each parameter combination.

    Neighbours are computed once, for the largest popularity threshold.
    """
    matrix = RatingMatrix.of(split.training)
    scored = with_neighbour_scores(
        matrix, split.held_out.select(*PAIR_KEY, "stars"), max(popular_above)
    )
    param_grid = {"popular_above": popular_above, "min_neighbours": min_neighbours}
    trials = scored.select("*", explode_param_grid(**param_grid))
    predictions = apply_fallbacks(
        trials, F.col("popular_above"), F.col("min_neighbours")
    )
    return group_by_settings(predictions, param_grid).agg(
        F.count("stars").alias("n_ratings"),
        F.count_if(F.col("rule") == PredictionRule.WEIGHTED.value).alias("n_weighted"),
        rmse("prediction").alias("rmse"),
    )


def tune_blend(
    split: TrainTestSplit,
    accounts: DataFrame,
    businesses: DataFrame,
    cf_percent: Sequence[int] = (0, 15, 50, 100),
    gap_tenths: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Compute the hybrid RMSE for each CF weight and maximum score gap, flagging ``is_best``."""
    _, scored = fit_and_predict_hybrid(
        split.training, accounts, businesses, split.held_out
    )
    param_grid = {"cf_percent": cf_percent, "gap_tenths": gap_tenths}
    trials = scored.select("*", explode_param_grid(**param_grid))
    cf_score = F.col("cf_score")
    model_score = F.col("model_score")
    max_gap = F.col("gap_tenths") / 10
    report = group_by_settings(trials, param_grid).agg(
        F.count("stars").alias("n_ratings"),
        rmse(cf_score).alias("rmse_cf"),
        F.count_if(is_blended(cf_score, model_score, max_gap)).alias("n_blended"),
        rmse(blend(cf_score, model_score, F.col("cf_percent") / 100, max_gap)).alias(
            "rmse"
        ),
    )
    return _mark_best(report, "rmse", *param_grid)


def tune_rating_model(
    split: TrainTestSplit,
    features: FeatureTables,
    depths: Sequence[int] = (3, 6),
    tree_counts: Sequence[int] = (10, 30),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute the model's RMSE for each depth and tree count, flagging ``is_best``.

    A smaller ensemble is a prefix of a larger one, so only one model is trained per depth.
    """
    spark = split.training.sparkSession

    def build_dataset(ratings: DataFrame) -> TrainingSet:
        return TrainingSet.of(features.attach(ratings), settings.grid)

    training, held_out = run_concurrently(
        spark,
        lambda: build_dataset(split.training),
        lambda: build_dataset(split.held_out),
    )
    depth_settings = [
        replace(settings, max_depth=depth, n_trees=max(tree_counts)) for depth in depths
    ]
    curves = run_concurrently(
        spark,
        *[partial(_compute_error_curve, training, held_out, s) for s in depth_settings],
    )
    rows = [curve[n_trees - 1] for curve in curves for n_trees in tree_counts]
    report = create_literal_df(spark, rows, TREE_REPORT_SCHEMA)
    return _mark_best(report, "rmse_held_out", "max_depth", "n_trees")


def _compute_error_curve(
    training: TrainingSet, held_out: TrainingSet, settings: TreeSettings
) -> list[tuple]:
    """Train one model and return a report row for each boosting iteration."""
    model = RatingModel.fit(training, settings)

    def to_rmse(dataset: TrainingSet, mse: float) -> float | None:
        return math.sqrt(mse) if dataset.n_rows else None

    baseline_rmse = to_rmse(
        held_out, held_out.variance + (held_out.mean - training.mean) ** 2
    )
    curves = [
        [to_rmse(dataset, mse) for mse in model.errors_by_tree(dataset)]
        for dataset in (training, held_out)
    ]
    return [
        (
            settings.max_depth,
            n_trees,
            training.n_rows,
            held_out.n_rows,
            baseline_rmse,
            *errors,
        )
        for n_trees, errors in enumerate(zip(*curves), 1)
    ]


def _mark_best(report: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``is_best`` to a report with one row per trial, true for the first by ``order_cols``."""
    entry = F.struct(
        F.struct(*order_cols).alias("merit"), F.struct(*report.columns).alias("row")
    )
    sorted_entries = report.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked = sorted_entries.select(F.posexplode("entries").alias("place", "entry"))
    return ranked.selectExpr("entry.row.*", "place = 0 AS is_best")
