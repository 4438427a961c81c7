"""Bucketed Parquet tables for shuffle-free aggregations and joins on a single key.

Spark reads bucketing metadata only from its catalog, so each table is registered just long enough
to resolve a DataFrame. The tables are external, so dropping them does not delete the data files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MAX_BUCKETS = 100_000


def write_bucketed(
    rows: DataFrame, path: str, key: str, n_buckets: int, **options: str
) -> DataFrame:
    """Write ``rows`` to a new path and return them. Each task writes a file per non-empty bucket."""
    table_name = _generate_table_name()
    writer = rows.write.bucketBy(min(n_buckets, MAX_BUCKETS), key)
    writer.saveAsTable(table_name, "parquet", path=path, **options)
    return _load_and_drop_table(rows.sparkSession, table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`write_bucketed`. The key and bucket count must match."""
    table_name = _generate_table_name()
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet"
        f" CLUSTERED BY ({key}) INTO {min(n_buckets, MAX_BUCKETS)} BUCKETS LOCATION '{location}'"
    )
    return _load_and_drop_table(spark, table_name)


def _generate_table_name() -> str:
    return f"starweave_{uuid.uuid4().hex}"


def _load_and_drop_table(spark: SparkSession, table_name: str) -> DataFrame:
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
