"""Parquet I/O for a corpus directory, and fold assignment for holding documents out of training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.session import build_session
from starweave.sources.publishing import require_replaceable
from starweave.sources.scratch import scratch_scope
from starweave.sources.writers import validate_no_path_overlap, write_table


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``quality``
    - ``benchmark``: ``item_id``, ``text``
    - ``pages``: ``page_id``, ``url``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    - ``embeddings``: ``vec_id``, ``embedding``
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def write_report(
    build_report: Callable[[SparkSession, str], DataFrame], data_dir: str, output: str
) -> None:
    """Build a report on a corpus directory, write it as Parquet, and clean up scratch tables."""
    spark = build_session()
    validate_no_path_overlap(spark, output, data_dir)
    require_replaceable(spark, output)
    with scratch_scope(spark):
        write_table(build_report(spark, data_dir), output)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, equals ``fold``.

    The result is false for a null ``doc_id``.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
