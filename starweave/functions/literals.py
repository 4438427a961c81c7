"""Helpers for building rows from literals, such as parameters or summary statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def explode_param_grid(**settings: Iterable[int]) -> Column:
    """Explode each row into one row per parameter combination, with a column per parameter."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in zip(settings, values)])
        for values in product(*settings.values())
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def to_struct(row: Sequence) -> Column:
        values = zip(row, fields, strict=True)
        return F.struct(
            *[F.lit(value).cast(f.dataType).alias(f.name) for value, f in values]
        )

    structs = [to_struct(row) for row in rows or [[None] * len(fields)]]
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
    return df if rows else df.limit(0)
