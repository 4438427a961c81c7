"""Jobs for publishing a trained model or neighbour table, and for scoring with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starweave.operators.boosting import (
    RatingModel,
    TreeSettings,
    fit_rating_model,
    score_rating_model,
)
from starweave.operators.features import FEATURES, FeatureTables
from starweave.operators.matrix import RatingMatrix
from starweave.operators.pearson import N_NEIGHBOURS, top_item_neighbours
from starweave.sources.writers import write_table


def train_and_save(
    ratings: DataFrame,
    features: FeatureTables,
    model_path: str,
    settings: TreeSettings = TreeSettings(),
) -> RatingModel:
    """Train the rating model on all ratings and save it, overwriting any existing model."""
    model = fit_rating_model(ratings, features, settings)
    model.save(ratings.sparkSession, model_path)
    return model


def score_with_saved_model(
    model_path: str, features: FeatureTables, requests: DataFrame, output: str
) -> DataFrame:
    """Load a model, write every request with its ``prediction``, and return the written table."""
    model = RatingModel.load(requests.sparkSession, model_path)
    return write_table(
        score_rating_model(model, features, requests).drop(*FEATURES), output
    )


def publish_neighbours(
    matrix: RatingMatrix, output: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Write each business's top ``k`` neighbours, and return the written table."""
    return write_table(top_item_neighbours(matrix, k), output)
