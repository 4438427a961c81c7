"""Pearson-style similarity weight between two businesses.

Let ``x`` and ``y`` be a co-rater's stars minus each business's *overall* mean. The weight is
``sum(x*y) / sqrt(sum(x*x) * sum(y*y))`` if ``sum(x*y)`` is positive and 0 otherwise. This differs
from Spark's ``corr``, which centres on the co-raters' mean.

Neighbour selection depends on the sign of ``sum(x*y)``, which is often exactly zero, so it must be
robust to floating-point error. Deviations are therefore computed in fixed point without division,
and a result is treated as nonzero only if it exceeds its rounding error tolerance.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Ratings with up to six decimal places scale to integers, so their sums are exact.
RATING_SCALE_FACTOR = 1_000_000

# Each term of a sum adds at most one unit of rounding error. Errors mostly cancel in long sums.
MAX_ERROR_UNITS = 4096


def _relative_error(n_terms: str) -> str:
    return f"least({n_terms} + 2, {MAX_ERROR_UNITS}) * {sys.float_info.epsilon}D"


def to_fixed_point(stars: str) -> Column:
    """Scale stars to fixed point. The result is integral for up to six decimal places."""
    scaled = f"{stars} * {RATING_SCALE_FACTOR}"
    return F.expr(
        f"if(rint({scaled}) / {RATING_SCALE_FACTOR} = {stars}, rint({scaled}), {scaled})"
    )


def scaled_deviation(scaled_rating: str, n_ratings: str, scaled_sum: str) -> Column:
    """Return the mean-centred rating, scaled by a per-business factor that cancels in the weight.

    ``n_ratings`` and ``scaled_sum`` are the count and fixed-point sum of all the business's ratings.
    """
    deviation = f"{n_ratings} * {scaled_rating} - {scaled_sum}"
    tolerance = f"{_relative_error(n_ratings)} * abs({scaled_sum})"
    return F.expr(f"if(abs({deviation}) > {tolerance}, {deviation}, 0)")


def pearson_weight(x: str, y: str, window: WindowSpec | None = None) -> Column:
    """Aggregate co-rater deviations into a weight in [0, 1], optionally over a window."""
    aggs = map(
        F.expr, (f"sum({x} * {y})", f"sum({x} * {x})", f"sum({y} * {y})", f"count({x})")
    )
    sum_xy, sum_xx, sum_yy, n_terms = (
        agg if window is None else agg.over(window) for agg in aggs
    )
    norms = F.sqrt(sum_xx * sum_yy)
    tolerance = (
        F.least(n_terms + 2, F.lit(MAX_ERROR_UNITS)) * sys.float_info.epsilon * norms
    )
    return F.when(
        sum_xy > tolerance, F.least(F.try_divide(sum_xy, norms), F.lit(1))
    ).otherwise(0)
