"""Cross-validation shuffles the ratings without their string ids, and not once per fold."""

import random

from pyspark.sql import functions as F

from starweave.operators.evaluation import cross_validate_item_cf
from starweave.plans.collaborative_sql import ERROR_BY_FOLD
from tests.support import (
    measure_io_bytes,
    make_clustered_ratings,
    make_ratings_with_long_ids,
    measure_io_rows,
)


def test_folds_use_surrogate_keys(spark, without_broadcasts):
    ratings_df, id_bytes = make_ratings_with_long_ids(spark)
    folds, n_bytes = measure_io_bytes(
        spark, lambda: cross_validate_item_cf(ratings_df, 2).collect()
    )
    assert [fold.n_ratings for fold in folds] == [6000, 6000]
    assert n_bytes < id_bytes


def test_user_histories_are_scanned_once_for_all_folds(spark, without_broadcasts):
    ratings_df = make_clustered_ratings(spark, 40, 12).withColumn(
        "rating_id", F.xxhash64("rating_id")
    )
    folds, n_io_rows = measure_io_rows(
        spark, lambda: cross_validate_item_cf(ratings_df).collect()
    )
    assert sum(fold.n_weighted for fold in folds) > ratings_df.count() / 2
    # A single pass over the histories shuffles or writes 10 rows per rating.
    assert n_io_rows < 30 * ratings_df.count()
