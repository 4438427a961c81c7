"""Predefined reports that take ``(spark, data_dir)`` and apply one operator to a corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.literals import create_literal_df
from starweave.llm import (
    classifier,
    decontamination,
    jaccard,
    language,
    pieces,
    repetition,
    sharding,
    substrings,
    urls,
    whitening,
)
from starweave.llm.tables import in_fold, load_corpus_table

# (held-out fold, number of folds) for each model.
LANGUAGE_HOLDOUT = (2, 4)
QUALITY_HOLDOUT = (0, 5)
NEAR_DUPLICATE_CONFIG = jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
N_SHARDS = 40
EMBEDDING_GRID = whitening.QuantizationGrid(scale=64, offset=1_000_000)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate component."""
    docs = load_corpus_table(spark, data_dir, "documents")
    components = jaccard.find_similar_components(docs, NEAR_DUPLICATE_CONFIG)
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, training on 75% of the corpus."""
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return pieces.round_trip(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a neural network trained on labels for up to 80% of the corpus."""
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HOLDOUT)
    labels = load_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return classifier.score_quality(
        docs, classifier.fit_quality_classifier(docs, labels)
    ).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by exact and proximity matches to the benchmark."""
    docs, items = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
        "n_near",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.evaluate_repetition(
        load_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the matching rule, and whether the page is allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = urls.apply_url_rules(load_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size and checksum after a uniform shuffle."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(docs, N_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings; return each document's bytes removed and remainder digest."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.dedup_substrings(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's top 32 whitened principal components and the whitening error."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(embeddings, EMBEDDING_GRID)
    whitened = whitening.whiten(embeddings, model)
    explained_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained_ratios, "pos").alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
