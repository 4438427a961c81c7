"""Predefined queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

The directory holds the tables in :data:`starweave.schemas.TABLE_SCHEMAS` as ``<name>.parquet``.
Queries that write files, tables or models use a new scratch directory. To persist that output,
pass a dedicated ``state`` directory to a maintenance or streaming query, or call the underlying job
directly. Each module has a companion ``*_sql`` module with DuckDB SQL reference implementations of
the exact queries, which the tests compare against.
"""
