"""Filter documents that have had lines removed by both their original and current text.

After repeated lines are removed, a near duplicate may no longer resemble its source, and a
benchmark passage may fall below the contamination threshold. Both should still be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.frames import row_key, store, working_tables
from starweave.operators.skew import salted_join


def filter_by_current_and_original_text(
    filter_fn: Callable[[DataFrame], DataFrame], docs: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``filter_fn`` on both their current and original text.

    A row's original text comes from the row of ``originals`` with the same id, provided that the id
    is unique there and that text contains all of the current lines. Rows without an original text
    are filtered on their current text only.
    """
    spark = docs.sparkSession
    with working_tables(spark) as store_result:
        restored = store(_restore_original_text(docs, originals), "former-texts")
        rejected_keys = restored.select("present").join(
            filter_fn(restored), "present", "anti"
        )
        rejected_keys = store_result(rejected_keys.toDF("row"), "rejected")
    filtered_docs = filter_fn(docs).select(row_key(), F.struct("*").alias("doc"))
    return salted_join(filtered_docs, rejected_keys, "row", "anti").select("doc.*")


def _restore_original_text(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each distinct row's ``doc_id``, original ``text`` and current row key (``present``)."""
    unique_ids = (
        originals.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    )
    original_texts = salted_join(
        originals["doc_id", "text"], unique_ids, "doc_id", "semi"
    )
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    current_docs = docs.select(
        "doc_id", row_key().alias("present"), line_hashes.alias("lines")
    ).distinct()
    is_line_subset = F.array_size(F.array_except("lines", line_hashes)) == 0
    return (
        salted_join(current_docs, original_texts, "doc_id")
        .filter(is_line_subset)
        .drop("lines")
    )
