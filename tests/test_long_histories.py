"""Handling a user with a long rating history neither inflates shuffles nor changes predictions."""

import random

import pytest

from starweave.operators import histories, item_cf, neighbours, skew
from starweave.operators.matrix import RatingMatrix
from tests.support import (
    assert_same_rows,
    make_df,
    make_ratings_df,
    make_clustered_ratings,
    measure_io_rows,
    session_settings,
    collect_stage_metrics,
    collect_tuples,
)


def test_user_who_rated_every_business_adds_few_shuffle_rows(spark, without_broadcasts):
    heavy_user_df = spark.range(1500).selectExpr(
        "-1 - id", "'prolific'", "'b' || id", "double(1 + pmod(hash(id), 5))"
    )
    matrix = RatingMatrix.of(
        make_clustered_ratings(spark, 100, 15).union(heavy_user_df)
    )
    # Each business is requested by one user from its own cluster and four from other clusters.
    requests_df = spark.range(7500).selectExpr(
        "'u' || (id + 15 * (id div 1500)) % 1500 AS user_id",
        "'b' || id % 1500 AS business_id",
    )
    scored_rows, n_io_rows = measure_io_rows(
        spark,
        lambda: item_cf.with_neighbour_scores(matrix, requests_df, 1000).collect(),
    )
    assert sum(row.score is not None for row in scored_rows) > 1400
    # Joining to a business's 15 raters once per request would alone cost 70 rows per matrix cell.
    assert n_io_rows < 50 * matrix.cells.count()


@pytest.mark.parametrize("short_history", [0, 6])
def test_per_business_history_search_returns_same_neighbours(
    spark, monkeypatch, short_history
):
    monkeypatch.setattr(histories, "SHORT_HISTORY", short_history)
    rng = random.Random(2)
    history_sizes = [50, 35, 20, 9] + [3] * 25
    triples = [
        (f"u{user}", f"b{rng.randrange(45)}", float(rng.randint(1, 5)))
        for user, size in enumerate(history_sizes)
        for _ in range(size)
    ]
    request_rows = [
        (f"u{rng.randrange(n)}", f"b{rng.randrange(45)}") for n in [4, 29] * 50
    ]
    matrix = RatingMatrix.of(make_ratings_df(spark, triples))
    requests_df = make_df(spark, request_rows, "user_id string, business_id string")
    pairs_df = item_cf.get_unresolved_pairs(
        item_cf.enrich_requests(matrix, requests_df)
    )
    expected = collect_tuples(neighbours.find_positive_neighbours(matrix, pairs_df))
    assert len(expected) > 100
    assert_same_rows(
        neighbours.find_positive_neighbours_per_business(matrix, pairs_df), expected
    )


def test_tiled_join_task_count_scales_with_estimated_output_size(
    spark, without_broadcasts, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 20
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    df = spark.range(100).selectExpr("id", "id % 10 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        joined_df = skew.tiled_join(df, df.toDF("other", "key"), "key", 100 * n_tasks)
        joined_rows, stages = collect_stage_metrics(spark, joined_df.collect)
    assert (
        len(joined_rows) == 1000
        and max(stage.numTasks() for stage in stages) == n_tasks
    )
