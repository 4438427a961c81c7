"""Comparing band widths avoids shuffling ids with every rating or signatures to every bucket."""

from starweave.operators.minhash import compare_band_widths
from tests.support import measure_io_bytes


def test_small_buckets_are_paired_without_shuffling_signatures(
    spark, without_broadcasts
):
    """The input consists of pairs of sets that share two of their three members."""
    members_df = spark.range(4000, numPartitions=2).selectExpr(
        "id",
        "explode(array(xxhash64(id div 2, 1), xxhash64(id div 2, 2), xxhash64(id))) AS member",
    )
    report, n_bytes = measure_io_bytes(spark, compare_band_widths(members_df).collect)
    assert {row.n_true for row in report} == {2000}
    assert n_bytes < 4000 * 46 * 40
