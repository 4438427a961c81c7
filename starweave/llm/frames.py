"""Column and scratch table helpers shared by the corpus operators. None of them use Python UDFs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.sources import scratch

ROW_KEY_SCHEMA = "struct<doc_id: bigint, text_hash: bigint>"

store = scratch.materialize
freeing_shuffles = scratch.freeing_shuffles
working_tables = scratch.working_tables


def row_key() -> Column:
    """Build a join key that identifies a document even if its id is null or not unique.

    Duplicate rows share the same key.
    """
    # Match the stored key's type exactly, or a join would add a cast and an extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_SCHEMA).alias("row")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns of a row.

    Spark's hash skips nulls and rejects maps, so null flags are hashed explicitly and columns
    containing maps or variants are cast to strings.
    """
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        is_hashable = not re.search(r"\b(map|variant)\b", dtype)
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def id_sort_key(key: Column, *extra_fields: Column | str) -> Column:
    """Wrap a row key, as field ``row``, in a struct that sorts by id with nulls last."""
    return F.struct(
        key["doc_id"].isNull().alias("lacks_id"), key.alias("row"), *extra_fields
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep the row with the lowest hash per ``row`` key, with its columns nested in ``doc``."""
    nested_docs = docs.select(
        row_key(), F.struct("*").alias("doc"), row_hash(docs).alias("hash")
    )
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("hash"))
    return (
        nested_docs.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row", "doc")
    )


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (max(map(len, df.columns), default=0) + 1)


def bisect(bounds: Column, n_bounds: int, value: Column) -> Column:
    """Count the ``bounds`` that are <= ``value``, using binary search.

    ``bounds`` must be sorted in ascending order and have at most ``n_bounds`` elements.
    """
    steps = F.array(
        *[F.lit(2**power) for power in range(n_bounds.bit_length(), -1, -1)]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)
