"""Tests that building the rating matrix avoids unnecessary shuffles and writes."""

from pyspark.sql import functions as F

from starweave.operators.matrix import RatingMatrix
from tests.support import (
    measure_io_bytes,
    make_ratings_df,
    make_ratings_with_long_ids,
    measure_io_rows,
    collect_tuples,
)


def test_ratings_are_shuffled_once_per_id_column_and_written_once(
    spark, without_broadcasts
):
    ratings = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS rating_id",
        "concat('u', id div 100) AS user_id",
        "concat('b', id % 100) AS business_id",
        "double(id % 7) AS stars",
    )
    matrix, io_rows = measure_io_rows(spark, lambda: RatingMatrix.of(ratings))
    assert matrix.cells.count() == 20_000
    assert io_rows < 3.5 * 20_000


def test_ratings_are_shuffled_without_string_ids(spark, without_broadcasts):
    ratings, id_bytes = make_ratings_with_long_ids(spark)
    matrix, io_bytes = measure_io_bytes(spark, lambda: RatingMatrix.of(ratings))
    assert matrix.cells.agg(F.sum("n_ratings")).first()[0] == 12_000
    assert io_bytes < id_bytes / 2


def test_ids_remain_distinct_on_hash_collision(spark, monkeypatch):
    rating_rows = [(f"u{n % 7}", f"b{n % 5}", float(n % 4)) for n in range(35)]
    with monkeypatch.context() as patch:
        patch.setattr(
            F, "xxhash64", lambda *columns: F.hash(*columns).cast("bigint") % 2
        )
        matrix = RatingMatrix.of(make_ratings_df(spark, rating_rows))
    decoded_df = matrix.decode(matrix.cells)["user_id", "business_id", "stars"]
    assert sorted(collect_tuples(decoded_df)) == sorted(rating_rows)
