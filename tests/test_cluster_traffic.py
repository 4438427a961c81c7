"""Clustering businesses shuffles the ratings without their string ids."""

from starweave.plans.similarity import similar_item_clusters
from tests.support import (
    measure_io_bytes,
    make_ratings_df,
    make_ratings_with_long_ids,
    collect_tuples,
)


def test_clusters_use_surrogate_keys_and_are_labelled_with_original_ids(
    spark, without_broadcasts, tmp_path
):
    ratings_df, id_bytes = make_ratings_with_long_ids(spark)
    extra_ratings = [
        ("u", "b2", 1.0),
        ("u", "b10", None),
        (None, "b3", 1.0),
        ("u", None, 1.0),
    ]
    ratings_df.union(make_ratings_df(spark, extra_ratings)).write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    actual, n_bytes = measure_io_bytes(
        spark, lambda: collect_tuples(similar_item_clusters(spark, str(tmp_path)))
    )
    assert sorted(row for row in actual if row[2] > 1) == [
        ("b10", "b10", 2),
        ("b2", "b10", 2),
    ]
    assert len(actual) == 602 and n_bytes < id_bytes
