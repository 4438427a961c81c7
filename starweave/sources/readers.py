"""Validating readers for the CSV and JSON Lines exports.

``path`` may be a file, a directory or a glob pattern; multiple files are read in path order. Every
reader takes the same two options for lines that fail validation:

``quarantine``
    a directory to write them to as Parquet, with ``file``, ``line`` and ``reason`` columns.
``strict``
    raise :class:`RejectedLineError` if any line is rejected.

Rejection counts per reason are collected as observed metrics during parsing and logged at INFO.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starweave.operators.numbering import number_rows
from starweave.operators.skew import salted_join
from starweave.sources import layouts
from starweave.sources.layouts import ACCEPTED, HEADER, CsvLayout, Layout
from starweave.sources.scratch import materialize
from starweave.sources.writers import validate_no_path_overlap, write_table

log = logging.getLogger(__name__)

# Maximum number of input splits to rank on the driver; above this, a Spark job ranks them.
FEW_SPLITS = 10_000
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class RejectedLineError(ValueError):
    """Raised when a line fails validation in strict mode."""


def _strip_carriage_return(text: DataFrame, *columns) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return text.select(*columns, line.alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per ``line``, with a ``position`` that sorts in file order."""
    position = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return _strip_carriage_return(
        spark.read.text(path, lineSep="\n"), position.alias("position")
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``file`` and ``line`` rows from text files as they arrive in ``folder``."""
    text_df = spark.readStream.text(folder, lineSep="\n")
    return _strip_carriage_return(text_df, F.col("_metadata.file_path").alias("file"))


def drop_header_rows(
    lines: DataFrame, layout: CsvLayout = layouts.RATINGS
) -> DataFrame:
    """Drop header lines at any position; ``header=True`` would drop only the first line."""
    return lines.filter(~layout.is_header())


def read_records(
    spark: SparkSession,
    path: str,
    layout: Layout,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the layout's fields from every accepted line."""
    return _read(spark, path, layout, quarantine, strict)[0].drop("position")


def read_ratings(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read ratings from CSV, keeping duplicates. ``rating_id`` increases in file order."""
    return _with_sequence_number(
        *_read(spark, path, layouts.RATINGS, quarantine, strict), "rating_id"
    )


def read_pairs(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read pairs to score from CSV, keeping duplicates. ``request_id`` increases in file order."""
    return _with_sequence_number(
        *_read(spark, path, layouts.PAIRS, quarantine, strict), "request_id"
    )


def read_businesses(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read each business's ``stars`` and ``review_count`` from its last accepted JSON line."""
    return _get_latest_per_id(
        *_read(spark, path, layouts.BUSINESSES, quarantine, strict), "business_id"
    )


def read_users(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read each user's ``average_stars`` from their last accepted JSON line."""
    return _get_latest_per_id(
        *_read(spark, path, layouts.USERS, quarantine, strict), "user_id"
    )


def read_reviews(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the author's ``user_id`` from every accepted JSON line of a review log."""
    return read_records(spark, path, layouts.REVIEWS, quarantine, strict)


def _read(
    spark: SparkSession, path: str, layout: Layout, quarantine: str | None, strict: bool
) -> tuple[DataFrame, bool]:
    """Return accepted records with their ``position``, and whether the input has multiple splits.

    The input is parsed once into a scratch table, which keeps the raw text of rejected lines only.
    """
    status = F.col("status")
    observation = Observation()
    is_rejected = ~status.isin(ACCEPTED, HEADER)
    reasons = layout.reasons()
    validated_df = layout.check(read_lines(spark, path)).observe(
        observation,
        (F.min(_input_split_id()) < F.max(_input_split_id())).alias(
            "has_several_splits"
        ),
        *[F.count_if(status == reason).alias(reason) for reason in reasons],
    )
    validated_df = validated_df.withColumn("line", F.when(is_rejected, F.col("line")))
    validated_df = materialize(validated_df, "checked-lines")
    metrics = observation.get
    rejection_counts = {
        reason: metrics[reason] for reason in reasons if metrics[reason]
    }
    log.info("rejected lines of %s: %s", path, rejection_counts or "none")

    rejected_df = validated_df.filter(is_rejected).selectExpr(
        "position.file", "line", "status AS reason"
    )
    if quarantine:
        validate_no_path_overlap(spark, quarantine, path)
        rejected_df = write_table(rejected_df, quarantine)
    if strict and rejection_counts:
        example = rejected_df.first()
        raise RejectedLineError(
            f"{example.reason} in {example.file}: {example.line!r}; in all {rejection_counts}"
        )
    accepted_df = validated_df.filter(status == ACCEPTED).select(
        *layout.schema.names, "position"
    )
    return accepted_df, bool(metrics["has_several_splits"])


def _input_split_id() -> Column:
    return F.xxhash64("position.file", "position.block").alias("split")


def _with_sequence_number(
    records: DataFrame, has_multiple_splits: bool, name: str
) -> DataFrame:
    """Replace ``position`` with an order-preserving number to avoid shuffling file paths."""
    fields = records.drop("position").columns
    row_index = F.col("position.row") % 2**_ROW_BITS
    if not has_multiple_splits:
        return records.select(*fields, row_index.alias(name))
    ranked_df = salted_join(
        records.select(*fields, _input_split_id(), row_index.alias("row")),
        _ranks(records),
        "split",
    )
    return ranked_df.select(
        *fields, (F.shiftleft("rank", _ROW_BITS) + F.col("row")).alias(name)
    )


def _ranks(records: DataFrame) -> DataFrame:
    """Return each ``split`` with its ``rank`` in file order.

    Spark chooses the join strategy based on the size of the result.
    """
    splits_df = records.select("position.file", "position.block", _input_split_id())
    sort_columns = ["file", "block"]
    collected_splits = (
        splits_df.distinct()
        .orderBy(*sort_columns)
        .limit(FEW_SPLITS + 1)
        .select("split")
        .toArrow()
    )
    if len(collected_splits) > FEW_SPLITS:
        return number_rows(splits_df.distinct(), sort_columns, "rank")[0].select(
            "split", "rank"
        )
    ranked_splits = collected_splits.append_column(
        "rank", pa.array(range(len(collected_splits)), pa.int64())
    )
    return records.sparkSession.createDataFrame(ranked_splits)


def _get_latest_per_id(
    records: DataFrame, has_multiple_splits: bool, key: str
) -> DataFrame:
    latest_values = [
        F.max_by(name, "number").alias(name)
        for name in records.drop(key, "position").columns
    ]
    return (
        _with_sequence_number(records, has_multiple_splits, "number")
        .groupBy(key)
        .agg(*latest_values)
    )
