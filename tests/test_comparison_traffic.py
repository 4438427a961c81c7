"""Comparing predictors shuffles the ratings without their string ids."""

from pyspark.sql import functions as F

from starweave.operators import evaluation, numbering
from tests.support import (
    measure_io_bytes,
    make_df,
    make_ratings_with_long_ids,
    collect_tuples,
)


def test_predictor_comparison_uses_surrogate_keys(spark, without_broadcasts):
    ratings_df, id_bytes = make_ratings_with_long_ids(spark)
    split = evaluation.TrainTestSplit(
        ratings_df.filter("rating_id >= 600"), ratings_df.filter("rating_id < 600")
    )
    accounts_df = split.held_out.selectExpr("user_id", "3D AS average_stars")
    businesses_df = split.held_out.selectExpr(
        "business_id", "3D AS stars", "9L AS review_count"
    )
    inputs = split, accounts_df[["user_id"]], accounts_df, businesses_df.distinct()
    report, n_bytes = measure_io_bytes(
        spark, lambda: evaluation.compare_predictors(*inputs).collect()
    )
    assert {row.segment: row.n_ratings for row in report}["all"] == 600
    assert n_bytes < id_bytes / 2


def test_hash_collisions_across_tables_get_distinct_keys(spark, monkeypatch):
    dfs = [
        make_df(spark, [(user_id,)], "user_id string")
        for user_id in ("a", "b", "a", None)
    ]
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("bigint"))
    a_keys, b_keys, second_a_keys, null_keys = (
        collect_tuples(df) for df in numbering.with_short_keys(dfs, "user_id")
    )
    assert a_keys == second_a_keys != b_keys and null_keys == [(None,)]
