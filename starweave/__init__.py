"""Similarity search, rating prediction and recommendations for star ratings, on Apache Spark."""

from starweave.api import (
    predict_hybrid,
    predict_item_cf,
    predict_model_based,
    similar_items,
)
from starweave.operators.features import MissingFeaturesError
from starweave.session import build_session
from starweave.sources.readers import (
    read_businesses,
    read_pairs,
    read_ratings,
    read_reviews,
    read_users,
)
from starweave.sources.scratch import scratch_scope
from starweave.sources.writers import write_predictions, write_similar_pairs

__all__ = [
    "MissingFeaturesError",
    "build_session",
    "predict_hybrid",
    "predict_item_cf",
    "predict_model_based",
    "read_businesses",
    "read_pairs",
    "read_ratings",
    "read_reviews",
    "read_users",
    "scratch_scope",
    "similar_items",
    "write_predictions",
    "write_similar_pairs",
]
