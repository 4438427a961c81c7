"""Similarity, blending and error formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of the CF score in the hybrid, and the difference from the model at which it is ignored.
CF_WEIGHT = 0.15
MAX_SCORE_DIFF = 0.6


def jaccard(n_common: Column, size_1: Column, size_2: Column) -> Column:
    """Compute Jaccard similarity: intersection size divided by union size."""
    return n_common / (size_1 + size_2 - n_common)


def is_blended(
    cf_score: Column, model_score: Column, max_diff: float | Column = MAX_SCORE_DIFF
) -> Column:
    """Check that the CF score is nonzero and strictly within ``max_diff`` of the model score."""
    return (cf_score != 0) & (F.abs(model_score - cf_score) < max_diff)


def blend(
    cf_score: Column,
    model_score: Column,
    cf_weight: float | Column = CF_WEIGHT,
    max_diff: float | Column = MAX_SCORE_DIFF,
) -> Column:
    """Return the weighted average of both scores if :func:`is_blended`, else the model score."""
    weighted_avg = cf_score * cf_weight + model_score * (1 - cf_weight)
    return F.when(is_blended(cf_score, model_score, max_diff), weighted_avg).otherwise(
        model_score
    )


def rmse(prediction: Column | str, label_col: str = "stars") -> Column:
    """Compute the root-mean-square error over rows where both values are non-null."""
    error = (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        label_col
    )
    return F.sqrt(F.avg(error * error))
