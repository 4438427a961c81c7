"""Approximate summaries from mergeable sketches, each computed in one pass with bounded memory per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.validity import has_ids
from starweave.operators.features import FEATURES
from starweave.operators.stats import unpivot_ids

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# Per-task sketches are first merged in this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def estimate_monthly_audience(
    reviews: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Compute ``n_rows`` and the approximate distinct count ``n_users`` per business and ``period``.

    A period is a month ("2024-03") or "all", whose sketch is the union of the monthly ones. The
    HyperLogLog sketches are nearly exact at low cardinality and within about 1% at high cardinality.
    """
    monthly = (
        reviews.filter(has_ids() & F.col("written_at").isNotNull())
        .groupBy(
            "business_id", F.trunc(F.to_date("written_at"), "month").alias("month")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("user_id"), log2_registers).alias("sketch"),
        )
    )
    month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return (
        monthly.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("business_id", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_users"),
        )
    )


def estimate_feature_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quantile ``value`` per ``feature`` and ``pct``, with at most ``rank_error`` in rank."""
    probabilities = [pct / 100 for pct in percentiles]
    accuracy = math.ceil(1 / rank_error)
    quantiles = [
        F.percentile_approx(F.col(name).cast("double"), probabilities, accuracy).alias(
            name
        )
        for name in FEATURES
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), *quantiles)
        .unpivot("n_rows", list(FEATURES), "feature", "values")
        .select("feature", "n_rows", F.posexplode("values").alias("index", "value"))
        .select(
            "feature",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "n_rows",
            "value",
        )
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the most frequent ids as ``kind``, ``id``, exact ``n_total`` and estimated ``n_rows``.

    Every id with at least ``min_share`` of its kind's rows is reported, and none with under half of
    that. The frequent-items sketch is sized to keep its error below a quarter of ``min_share``.
    """
    max_tracked = math.ceil(16 / min_share)
    max_reported = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(id, {max_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported})"
    )
    return (
        unpivot_ids(df)
        .filter(F.col("id").isNotNull())
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("kind", "group")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("n").alias("n_total"), top_k.alias("top"))
        .select("kind", "n_total", F.inline("top").alias("id", "n_rows"))
        .filter(F.col("n_rows") >= 0.75 * min_share * F.col("n_total"))
        .select("kind", "id", "n_total", "n_rows")
    )
