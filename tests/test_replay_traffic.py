"""Tests that replaying requests shuffles the rating history without its string IDs."""

from starweave.operators.replay import replay_requests
from tests.support import measure_io_bytes, make_ratings_with_long_ids


def test_replay_shuffles_encoded_ids(spark, without_broadcasts):
    ratings, id_bytes = make_ratings_with_long_ids(spark)
    validity_exprs = [
        f"cast(NULL AS timestamp_ntz) AS valid_{bound}" for bound in ("from", "until")
    ]
    history = ratings.selectExpr(
        "user_id", "business_id", "stars", "0L AS change_id", *validity_exprs
    )
    requests = ratings.filter("rating_id < 5").selectExpr(
        "rating_id AS request_id", "*", "TIMESTAMP_NTZ'2025-01-01' AS requested_at"
    )
    results, io_bytes = measure_io_bytes(
        spark, lambda: replay_requests(history, requests).collect()
    )
    assert [row.n_user_ratings for row in results] == [20] * 5
    assert io_bytes < id_bytes / 2
