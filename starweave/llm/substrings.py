"""Exact substring deduplication: remove long byte sequences that occur in an earlier document."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.frames import (
    row_key,
    temp_column_name,
    sanitized_text,
    working_tables,
)
from starweave.llm.suffix_index import WINDOW_BYTES, SuffixIndex, count_bytes
from starweave.operators.skew import salted_join
from starweave.sources.scratch import new_scratch_path

# One less than a power of two, so that no merge has to copy the whole index.
N_BATCHES = 7


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, n_batches: int = N_BATCHES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are read as UTF-8 and matched on their original content, before any removal. They are
    added to a :class:`SuffixIndex` in ``n_batches`` ID ranges, which limits peak shuffle file usage
    without affecting the result. See :func:`remove_duplicate_spans` for the output columns.

    All rows are preserved regardless of length, and empty input produces empty output. Null or
    empty texts count as zero bytes. Duplicates within a text or across rows with the same ID
    (including duplicate rows) are not removed. Rows with a null ID are excluded from matching.
    """
    spark = docs.sparkSession
    with working_tables(spark) as materialize:
        index = SuffixIndex(
            spark, new_scratch_path(spark, "suffix-index"), window, count_bytes(docs)
        )
        span_dfs = []
        for batch_df in _split_by_id_range(docs, n_batches):
            with index.adding(batch_df) as spans_df:
                span_dfs.append(spans_df)
        return remove_duplicate_spans(
            docs, materialize(reduce(DataFrame.union, span_dfs), "repeats")
        )


def remove_duplicate_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove the duplicate spans found by :meth:`SuffixIndex.adding` from their documents.

    Adds ``n_bytes`` (the original length), ``removed_spans``, and ``kept`` (the remaining bytes).
    ``text`` is replaced by the remaining bytes, with U+FFFD substituted for partially removed
    characters. Null texts stay null.
    """
    joined_df = salted_join(
        docs.select(row_key(), F.struct("*").alias("doc")), spans_df, "row", "left"
    )
    spans_col = temp_column_name(docs)
    with_spans_df = joined_df.select(
        "doc.*", F.coalesce("spans", F.array()).alias(spans_col)
    )
    text_bytes = sanitized_text().cast("binary")
    # Bind the text to a lambda argument so that it is converted once rather than once per span.
    kept_bytes = F.transform(
        F.array(text_bytes), lambda data: _bytes_outside_spans(data, F.col(spans_col))
    )[0]
    deduped_df = with_spans_df.withColumns(
        {
            "n_bytes": F.length(text_bytes).cast("bigint"),
            "removed_spans": F.col(spans_col),
            "kept": kept_bytes,
        }
    )
    text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string"))
    )
    return deduped_df.withColumn("text", text).drop(spans_col)


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.array_join(segments.cast("array<string>"), "").cast("binary")


def _split_by_id_range(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``docs`` into ascending ``doc_id`` ranges with roughly equal row counts."""
    quantiles = F.lit([i / n_batches for i in range(n_batches)])
    lower_bounds = docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    bound_filters = [
        F.lit(True),
        *[F.col("doc_id") >= bound for bound in sorted(set(lower_bounds))[1:]],
    ]
    return [
        docs.filter(ge_lower & ~ge_upper)
        for ge_lower, ge_upper in pairwise([*bound_filters, F.lit(False)])
    ]
