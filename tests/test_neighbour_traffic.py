"""Tests that prediction shuffles each matrix cell only a few times for short rating histories."""

from starweave.operators import item_cf
from starweave.operators.matrix import RatingMatrix
from tests.support import make_clustered_ratings, measure_io_rows


def measure_shuffled_rows_per_cell(spark, predict_fn):
    matrix = RatingMatrix.of(make_clustered_ratings(spark, 100, 15))
    requests = spark.range(5).selectExpr(
        "'u' || id AS user_id", "'b' || id AS business_id"
    )
    predictions, io_rows = measure_io_rows(
        spark, lambda: predict_fn(matrix, requests).collect()
    )
    assert len(predictions) == 5
    return io_rows / matrix.cells.count()


def test_item_cf_needs_at_most_three_shuffles(spark, without_broadcasts):
    assert measure_shuffled_rows_per_cell(spark, item_cf.predict_item_cf) < 3.8


def test_top_k_cf_needs_at_most_three_shuffles(spark, without_broadcasts):
    assert measure_shuffled_rows_per_cell(spark, item_cf.predict_top_k_cf) < 3.8


def test_high_popularity_limit_needs_at_most_three_shuffles(spark, without_broadcasts):
    assert (
        measure_shuffled_rows_per_cell(
            spark, lambda *args: item_cf.with_neighbour_scores(*args, 1000)
        )
        < 3.8
    )
