"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve the schema of ``docs``.
:func:`run` checkpoints each result to shared scratch storage, so losing an executor only recomputes
its partitions of one stage.

No stage truncates long texts, and empty input produces empty output. Stage logic depends only on
``doc_id`` and ``text``; other columns may be null or share a name with an intermediate column.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import classifier, decontamination, jaccard, lines, pieces
from starweave.llm.queries import QUALITY_HOLDOUT
from starweave.llm.remnants import filter_by_current_and_original_text
from starweave.llm.tables import in_fold, load_corpus_table, write_report
from starweave.sources.scratch import IterationCheckpoint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier, excluding the holdout fold, and drop low-quality documents.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is
    scored as an empty string. If there are no valid labels, all rows are kept.
    """
    labels = load_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return classifier.drop_low_quality(
        docs, classifier.fit_quality_classifier(docs, labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that become blank, and update ``n_chars``.

    Documents that were already null, empty or blank are kept. Null ids sort last, ties are broken
    by a hash of the text, and duplicate rows are reduced to one.
    """
    deduped_df = lines.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Clustering runs on both the current text and the original text from before line deduplication.
    Texts with no words are never clustered, null ids sort last, and duplicate rows are reduced to
    one.
    """
    original_docs = load_corpus_table(spark, sf_dir, "documents")
    return filter_by_current_and_original_text(
        jaccard.drop_near_duplicates, docs, original_docs
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Overlap is measured on both the current text and the original text from before line
    deduplication. Texts with no words are kept, and duplicate rows are kept or dropped together.
    """
    benchmark = load_corpus_table(spark, sf_dir, "benchmark")
    filter_fn = partial(decontamination.drop_contaminated, benchmark=benchmark)
    return filter_by_current_and_original_text(
        filter_fn, docs, load_corpus_table(spark, sf_dir, "documents")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether decoding is lossless.

    Produces one output row per input row. Null or empty text produces no tokens.
    """
    return pieces.round_trip(docs).select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory. Each stage's checkpoint replaces the previous one."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint("documents")
    for _, stage in STAGES:
        docs = checkpoint.write(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir", help="folder that holds the corpus tables")
    parser.add_argument(
        "output", help="folder for the result; an earlier result there is replaced"
    )
    write_report(run, **vars(parser.parse_args()))
