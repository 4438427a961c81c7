"""Detect training documents that contain passages from an evaluation benchmark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.frames import row_key, working_tables
from starweave.llm.positional_index import (
    WINDOW_WORDS,
    build_index,
    find_passages,
    indexed_documents,
    write_index,
)
from starweave.operators.skew import salted_join
from starweave.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document as contaminated.

    A document is contaminated if exact matches of ``window_words``-word windows from benchmark
    items cover at least ``min_percent`` of its words. Proximity matches, with up to ``slop``
    intervening words, are reported but do not count toward the threshold.
    """

    window_words: int = WINDOW_WORDS
    min_percent: int = 5
    slop: int = 2


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Index ``docs`` into a scratch table and run :func:`search_contamination` on it."""
    index = write_index(build_index(docs), new_scratch_path(docs.sparkSession, "index"))
    return search_contamination(index, benchmark, rule)


def search_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Measure each indexed row's overlap with the ``benchmark`` items (``item_id``, ``text``).

    The result has ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches), ``item_ids``
    (sorted ids of the exactly matched items), the ``contaminated`` flag, ``n_near`` (additional
    words inside proximity matches) and the ``row`` key.

    Each row is evaluated on its own text regardless of its id, and null text has no words.
    Duplicate item ids are listed once. Items with a null id count toward matches but are not
    listed. Texts and items are never truncated. An empty index returns no rows, and an empty
    benchmark produces no hits.
    """
    passages = find_passages(index, benchmark, rule.window_words, rule.slop)
    is_exact = F.col("is_exact")
    span = F.struct("start", "end")
    hits = passages.groupBy("row").agg(
        _span_union_length(F.collect_set(F.when(is_exact, span))).alias("n_hit"),
        _span_union_length(F.collect_set(span)).alias("n_covered"),
        F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.zeroifnull("n_hit")
    return salted_join(indexed_documents(index), hits, "row", "left").select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        (F.zeroifnull("n_covered") - n_hit).alias("n_near"),
        "row",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that are not contaminated, unchanged."""
    with working_tables(docs.sparkSession) as materialize_result:
        contaminated_docs = measure_contamination(docs, benchmark, rule).filter(
            "contaminated"
        )
        contaminated_keys = materialize_result(
            contaminated_docs.select("row").distinct(), "contaminated"
        )
    nested_docs = docs.select(row_key(), F.struct("*").alias("doc"))
    return salted_join(nested_docs, contaminated_keys, "row", "anti").select("doc.*")


def _span_union_length(spans: Column) -> Column:
    """Return the total length of the union of half-open spans."""

    def make_state(total: Column, end: Column) -> Column:
        return F.struct(
            total.cast("bigint").alias("total"), end.cast("bigint").alias("end")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return make_state(
            acc["total"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "total"
    ]
