"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.schemas import TABLE_SCHEMAS

MAX_BATCH_BYTES = 64 * 2**30


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``, a file or a directory, using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings that have both ids and a finite ``stars`` value."""
    return load_table(spark, data_dir, "ratings").filter(is_valid_rating())


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``request_id``, ``user_id`` and ``business_id`` for requests that have both ids."""
    return (
        load_table(spark, data_dir, "requests").filter(has_ids()).drop("requested_at")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a stored table as a stream of its existing and newly arriving files."""
    # The braces turn the path into a glob, which lets the streaming source read a single file too.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(pattern)


def restore_text_file(spark: SparkSession, data_dir: str, name: str, path: str) -> str:
    """Export a line table to a new directory of text files whose names sort in line order."""
    load_table(spark, data_dir, name).orderBy("line_no").select("line").write.text(path)
    return path
