"""Baseline estimates that separate user bias from business bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.numbering import EncodedRows
from starweave.operators.skew import salted_join
from starweave.operators.stats import compute_global_mean
from starweave.schemas import PAIR_KEY
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize

# Iterations within one query reuse the ratings shuffles; materializing truncates the lineage.
SWEEPS_PER_CHECKPOINT = 5


def baseline_biases(
    ratings: DataFrame, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return ``kind``, ``id``, ``n_ratings`` and the ``baseline`` rating per user and business.

    Each iteration re-estimates the business biases (offsets from the global mean) with the user
    biases fixed, then vice versa. ``damping`` regularizes like that many extra ratings at the
    mean, which makes a baseline a more stable fallback than a plain mean.
    """
    if n_iterations < 1:
        raise ValueError("at least one sweep is needed")
    encoded, global_mean = run_concurrently(
        ratings.sparkSession,
        lambda: EncodedRows.of(ratings.select(*PAIR_KEY, "stars"), *PAIR_KEY),
        lambda: compute_global_mean(ratings) or 0.0,
    )

    def estimate_biases(key: str, df: DataFrame) -> DataFrame:
        bias = F.sum(F.col("stars") - global_mean - F.col("bias")) / (
            F.count("*") + damping
        )
        return df.groupBy(key).agg(F.count("*").alias("n_ratings"), bias.alias("bias"))

    def join_biases(key: str, biases: DataFrame) -> DataFrame:
        return salted_join(
            encoded.rows, biases.select(key, "bias"), key, hot=encoded.hot
        )

    def to_baselines(kind: str, biases: DataFrame) -> DataFrame:
        return encoded.decode(biases, f"{kind}_id").select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("id"),
            "n_ratings",
            (F.col("bias") + global_mean).alias("baseline"),
        )

    with_user_bias = encoded.rows.withColumn("bias", F.lit(0.0))
    for iteration in range(1, n_iterations + 1):
        business_biases = estimate_biases("business_id", with_user_bias)
        if iteration % SWEEPS_PER_CHECKPOINT == 0 or iteration == n_iterations:
            business_biases = materialize(business_biases, "business-biases")
        user_biases = estimate_biases(
            "user_id", join_biases("business_id", business_biases)
        )
        with_user_bias = join_biases("user_id", user_biases)
    return to_baselines("user", user_biases).unionByName(
        to_baselines("business", business_biases)
    )
