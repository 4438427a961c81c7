"""Row numbering and dictionary encoding of ids, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.skew import HotKeys, hot_keys_from_counts, salted_join
from starweave.session import run_concurrently
from starweave.sources.scratch import materialize


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Number rows from 0 in a total ``order``, and return them with the row count.

    Rows are range-sorted and numbered within their partitions. Materializing them pins the sampled
    range bounds, so one count per partition is enough to compute the global offsets.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_local": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order).withColumns(position_cols), "sorted")
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_local"), F.count("*")).collect()
    )
    offsets, total = {}, 0
    for partition_id, min_local_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = total - min_local_id
        total += n_rows
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = F.col("_local") + F.get(
        F.expr(f"array({offsets_sql})"), F.col("_partition")
    )
    return sorted_df.select(*rows.columns, row_number.alias(name)), total


def code_book(rows: DataFrame, name: str, ordered_by: str | None = None) -> DataFrame:
    """Assign each row a unique 64-bit code, and materialize the result to keep the codes stable.

    Codes are not consecutive. They preserve the sort order of ``ordered_by``, if given.
    """
    df = rows.orderBy(ordered_by) if ordered_by else rows
    return materialize(
        df.withColumn(name, F.monotonically_increasing_id()), "code-book"
    )


def short_key(book: DataFrame, column: str) -> Column:
    """Return the cheapest join key to shuffle for a materialized code ``book`` of unique ids.

    For strings this is the 64-bit hash. If any two ids in the code book collide, the id itself is
    used, so a join on this key is always exact for ids that are in the code book.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    collisions = book.groupBy(hashed).count().filter("count > 1")
    return (
        hashed
        if (column, "string") in book.dtypes and collisions.isEmpty()
        else F.col(column)
    )


def with_short_keys(tables: Sequence[DataFrame], *columns: str) -> list[DataFrame]:
    """Replace each id in ``columns`` with its :func:`short_key` in every table, without a join.

    Across all the tables, two keys are equal if and only if their ids are.
    """

    def build_key(column: str) -> Column:
        ids = [table.select(column) for table in tables if column in table.columns]
        return short_key(reduce(lambda acc, df: acc.union(df), ids).distinct(), column)

    keys = run_concurrently(
        tables[0].sparkSession, *[partial(build_key, column) for column in columns]
    )
    return [
        table.withColumns(
            {name: key for name, key in zip(columns, keys) if name in table.columns}
        )
        for table in tables
    ]


@dataclass(frozen=True)
class EncodedRows:
    """Rows with string ids dictionary-encoded as 64-bit codes, for algorithms that join them repeatedly.

    A code takes a quarter of an id's space in a shuffle, and is much faster to hash and compare.
    """

    rows: DataFrame
    hot: HotKeys
    """The codes that are hot keys."""
    books: dict[str, DataFrame]
    """The code book of each encoded column: its distinct ids with their ``code``."""

    @classmethod
    def of(
        cls, rows: DataFrame, *columns: str, ordered: Sequence[str] = ()
    ) -> EncodedRows:
        """Encode the given id columns of ``rows``, which is scanned several times.

        Codes of the ``ordered`` columns preserve the ids' sort order. Rows with a null id are dropped.
        """

        def build_code_book(column: str) -> tuple[DataFrame, Column]:
            id_counts = rows.groupBy(column).agg(F.count("*").alias("n_rows"))
            book = code_book(id_counts, "code", column if column in ordered else None)
            return book, short_key(book, column)

        results = run_concurrently(
            rows.sparkSession, *[partial(build_code_book, column) for column in columns]
        )
        books, keys = (dict(zip(columns, values)) for values in zip(*results))
        hot = hot_keys_from_counts(
            *[
                book[id_col, "n_rows"]
                for book, key in results
                for id_col in (key, "code")
            ]
        )
        encoded = rows.withColumns(keys)
        for column, book in books.items():
            encoded = salted_join(
                encoded,
                book.select(keys[column].alias(column), "code"),
                column,
                hot=hot,
            )
            encoded = encoded.drop(column).withColumnRenamed("code", column)
        books = {column: book.drop("n_rows") for column, book in books.items()}
        return cls(materialize(encoded, "encoded"), hot, books)

    def encode(self, rows: DataFrame, column: str, *target_cols: str) -> DataFrame:
        """Replace ids with codes, dropping rows with an unknown id. The inverse of :meth:`decode`."""
        return _translate(
            rows, self.books[column].select(column, "code"), target_cols or [column]
        )

    def decode(self, rows: DataFrame, column: str, *target_cols: str) -> DataFrame:
        """Restore the ids in an encoded ``column``, or in other ``target_cols`` that hold its codes."""
        return _translate(
            rows, self.books[column].select("code", column), target_cols or [column]
        )


def _translate(rows: DataFrame, book: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map the values in ``columns`` from the code book's first column to its second."""
    for name in columns:
        joined = salted_join(
            rows.withColumnRenamed(name, "_from"), book.toDF("_from", name), "_from"
        )
        rows = joined.select(*rows.columns)
    return rows
