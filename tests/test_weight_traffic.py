"""Tests that Pearson weights are computed without shuffling partial sums per co-occurrence."""

from starweave.operators import pearson
from starweave.operators.matrix import RatingMatrix
from tests.support import collect_stage_metrics


def measure_bytes_per_cooccurrence(spark, compute_weights):
    """Return bytes per row in the shuffle with the most rows. Few business pairs share multiple raters."""
    ratings = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS rating_id",
        "concat('u', id div 20) AS user_id",
        "concat('b', pmod(hash(id), 1500)) AS business_id",
        "double(1 + pmod(hash(id, 1), 5)) AS stars",
    )
    matrix = RatingMatrix.of(ratings)
    weights, stages = collect_stage_metrics(
        spark, lambda: compute_weights(matrix).toArrow()
    )
    assert len(weights) > 1000
    largest_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
    return largest_stage.shuffleWriteBytes() / largest_stage.shuffleWriteRecords()


def test_pearson_weights_shuffle_compact_cooccurrence_rows(spark, without_broadcasts):
    assert measure_bytes_per_cooccurrence(spark, pearson.pearson_weights) < 16


def test_top_neighbours_shuffle_compact_cooccurrence_rows(spark, without_broadcasts):
    assert measure_bytes_per_cooccurrence(spark, pearson.top_item_neighbours) < 16
