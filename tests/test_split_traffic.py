"""Tests that a holdout split colocates each user's ratings for effective map-side aggregation."""

from starweave.operators.evaluation import hold_out_last
from starweave.operators.stats import count_rows_per_user
from tests.support import measure_io_rows, session_settings, collect_tuples


def test_counting_training_ratings_shuffles_one_row_per_user(spark, without_broadcasts):
    ratings = spark.range(5000, numPartitions=4).selectExpr(
        "id AS rating_id",
        "concat('u', id % 500) AS user_id",
        "'b' AS business_id",
        "3D AS stars",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        split = hold_out_last(ratings)
    counts, io_rows = measure_io_rows(
        spark, lambda: collect_tuples(count_rows_per_user(split.training))
    )
    assert sorted(n for (n,) in collect_tuples(split.held_out[["rating_id"]])) == list(
        range(4500, 5000)
    )
    assert {n for _, n in counts} == {9} and io_rows == 500
