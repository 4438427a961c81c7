"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

When shingles are ordered from rarest to most frequent, two similar sets must share a shingle in
their prefixes. Documents with the same set size and prefix are collapsed into a group. Pairs of
groups go through a positional filter before their members are expanded and verified (Bouros, Ge
and Mamoulis, "Spatio-textual similarity joins", 2012). Shingles unique to one document are excluded
from its prefix, so near-duplicates that differ only in unique words fall into the same group. For
near-duplicates just below the threshold, a bitmap filter avoids almost all verification (Sandes,
Teodoro and Melo, 2020).

Most documents have no similar document. A first pass prunes them using a longer prefix in hash
order, which needs no frequency counts, so their shingles are never counted or stored. Texts and
shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.frames import (
    ROW_KEY_SCHEMA,
    deduplicate_documents,
    id_sort_key,
    row_key,
    store,
    working_tables,
)
from starweave.llm.kernels import map_texts
from starweave.llm.linking import BucketJoin
from starweave.llm.ragged import Ragged, ragged_arange
from starweave.llm.words import (
    ASCII_LOWER_TABLE,
    WHITE_SPACE,
    TokenizedTexts,
    parity_bitmaps,
    shingle_sets,
)
from starweave.operators.sets import suffix_columns
from starweave.operators.skew import salted_join

# The first pass extends a prefix by one shingle for every this many shingles of required overlap.
SHARED_PER_WITNESS = 16
# Bitmap size in 64-bit words. Each shingle in a set flips one bit.
BITMAP_LENGTH = 16

_HASH_PREFIX_SCHEMA = (
    f"row {ROW_KEY_SCHEMA}, n_shingles bigint, head array<bigint>, max_own bigint"
)
_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, id bigint, size int, least_shared int, shingles array<bigint>,"
    " bitmap array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingles is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words has one shingle. A text that is null or has no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0, at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a similarity exactly equal to it matches."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> Ragged:
        words = TokenizedTexts(Ragged.of_bytes(texts), WHITE_SPACE, ASCII_LOWER_TABLE)
        return shingle_sets(words.hashes(), self.shingle_words)

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap, in shingles, that a set of each size has with any match."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)


def find_similar_components(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to its connected component in the similarity graph.

    The result has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``component_size`` (its row count), the ``row`` key and ``is_first`` (whether the row is the
    first in its component). Rows that share an id are compared by their own texts, and duplicate
    rows match like any other exact duplicates. A null id is the smallest only if the component has
    no other id. Texts are never truncated, and empty input returns no rows.
    """
    hash_prefixes, sets = _build_shingle_sets(docs, rule)
    labels = _build_prefix_join(sets, rule).components(_build_frequency_prefixes(sets))
    rows = hash_prefixes.select("row", "n_shingles", F.col("row.text_hash").alias("id"))
    labelled = salted_join(rows, labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )
    labelled = store(labelled.drop("id"), "labels")
    components = (
        labelled.filter(F.col("n_shingles") > 0)
        .groupBy("label")
        .agg(
            F.min(id_sort_key(F.col("row")))["row"].alias("first"),
            F.count("*").alias("size"),
        )
    )
    first_key = F.coalesce("first", "row")
    return salted_join(labelled, components, "label", "left").select(
        "row.doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        "row",
        (first_key == F.col("row")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, and drop duplicate rows."""
    with working_tables(docs.sparkSession) as materialize_result:
        duplicates = find_similar_components(docs, rule).filter(~F.col("is_first"))
        duplicate_keys = materialize_result(
            duplicates.select("row").distinct(), "near-duplicates"
        )
    return (
        deduplicate_documents(docs).join(duplicate_keys, "row", "anti").select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``doc_id_1``, ``doc_id_2``, ``similarity``.

    Exact duplicates are represented by their smallest id. ``doc_id_1`` is the smaller of the pair.
    """
    _, sets = _build_shingle_sets(docs, rule)
    sorted_ids = F.sort_array(F.array("doc_id_1", "doc_id_2"))
    pairs = _build_prefix_join(sets, rule).links(_build_frequency_prefixes(sets))
    return pairs.select(
        sorted_ids[0].alias("doc_id_1"), sorted_ids[1].alias("doc_id_2"), "similarity"
    )


def _build_shingle_sets(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, set size and hash prefix, and the full sets of distinct candidates."""

    def compute_prefixes(keys: pa.Array, texts: pa.Array) -> list:
        sets = rule.sets(texts)
        return [keys, sets.lengths, *_hash_order_prefixes(sets, rule)]

    def compute_sets(keys: pa.Array, texts: pa.Array) -> list:
        sets = rule.sets(texts)
        sizes = sets.lengths, rule.least_shared(sets.lengths)
        return [
            *keys.flatten(),
            *sizes,
            sets.to_lists(),
            parity_bitmaps(sets, BITMAP_LENGTH),
        ]

    hash_prefixes = store(
        map_texts(docs, compute_prefixes, _HASH_PREFIX_SCHEMA), "heads"
    )
    candidates = salted_join(
        docs.select(row_key(), "doc_id", "text"),
        _find_candidate_keys(hash_prefixes),
        "row",
        "semi",
    )
    return hash_prefixes, store(
        map_texts(candidates.drop("row").distinct(), compute_sets, _SHINGLE_SET_SCHEMA),
        "sets",
    )


def _hash_order_prefixes(
    sets: Ragged, rule: SimilarityConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return each set's hash-order prefix and the most unique shingles it can have and still match.

    A shingle is unique if it appears in no other set's prefix. Each prefix is long enough to
    contain the first k shingles that the set shares with any match, where k is its prefix overlap.
    The matching set's prefix contains them too, up to its own prefix overlap.
    """

    def prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-rule.least_shared(sizes) // SHARED_PER_WITNESS)

    min_match_sizes = rule.least_shared(sets.lengths)
    prefix_lengths = sets.lengths - min_match_sizes + prefix_overlap(sets.lengths)
    indices = ragged_arange(sets.offsets[:-1], prefix_lengths)
    prefixes = Ragged(sets.values[indices.values], indices.offsets)
    return prefixes.to_lists(), prefix_lengths - prefix_overlap(min_match_sizes)


def _find_candidate_keys(hash_prefixes: DataFrame) -> DataFrame:
    """Return one ``row`` key per distinct text that passes the hash-order prefix filter."""
    texts = hash_prefixes.filter(F.col("n_shingles") > 0).select(
        "row.*", "head", "max_own"
    )
    texts_by_shingle = (
        texts.select("text_hash", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("other"))
    )
    unique_counts = (
        texts_by_shingle.filter(F.col("text_hash") == F.col("other"))
        .groupBy("text_hash")
        .count()
    )
    distinct_texts = texts.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("max_own").alias("max_own")
    )
    candidates = distinct_texts.join(unique_counts, "text_hash", "left").filter(
        "nvl(count, 0) <= max_own"
    )
    return candidates.select(F.struct("doc_id", "text_hash").alias("row"))


def _build_frequency_prefixes(sets: DataFrame) -> DataFrame:
    """Return each set's ``bitmap`` and ``signature`` (its size and prefix, rarest shingle last).

    A shingle is in the prefix if it and the more frequent shingles can reach the minimum overlap.
    """
    shingles = sets.select(
        "id", "size", "least_shared", F.explode("shingles").alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    prefix = F.sort_array(F.collect_list(F.struct("remaining", "shingle")))["shingle"]
    return (
        salted_join(shingles, frequencies, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(F.col("remaining") >= F.col("least_shared"))
        .groupBy("id", "size", "least_shared")
        .agg(prefix.alias("prefix"))
        .select("id", F.struct("size", "least_shared", "prefix").alias("signature"))
        .join(sets.select("id", "bitmap"), "id")
    )


def _build_prefix_join(sets: DataFrame, rule: SimilarityConfig) -> BucketJoin:
    numerator, denominator = rule.ratio

    def meets_threshold(overlap: Column, size_1: Column, size_2: Column) -> Column:
        total_size = size_1.cast("bigint") + size_2
        return (numerator + denominator) * overlap.cast(
            "bigint"
        ) >= numerator * total_size

    def build_buckets(signature: Column) -> Column:
        def build_entry(shingle: Column, index: Column) -> Column:
            size = signature["size"]
            remaining = signature["least_shared"] + index
            metadata = F.struct(size.alias("size"), remaining.alias("remaining")).alias(
                "facts"
            )
            return F.struct(
                shingle.alias("bucket"), (size - remaining).alias("rank"), metadata
            )

        return F.transform(signature["prefix"], build_entry)

    def passes_positional_filter(left: Column, right: Column) -> Column:
        """Bound the overlap by the shorter suffix that starts at the rarest common shingle."""
        max_overlap = F.least(left["remaining"], right["remaining"])
        return meets_threshold(max_overlap, left["size"], right["size"])

    def max_hamming_distance(left: Column, right: Column) -> Column:
        total_size = left["size"].cast("bigint") + right["size"]
        return (denominator - numerator) * total_size / (denominator + numerator)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        full_sets = sets.drop("bitmap")
        joined = salted_join(
            salted_join(pairs, suffix_columns(full_sets, 1), "id_1"),
            suffix_columns(full_sets, 2),
            "id_2",
        )
        overlap = F.array_size(F.array_intersect("shingles_1", "shingles_2"))
        sizes = F.col("size_1"), F.col("size_2")
        similarity = overlap / (sizes[0] - overlap + sizes[1])
        return joined.filter(meets_threshold(overlap, *sizes)).withColumn(
            "similarity", similarity
        )

    return BucketJoin(
        build_buckets,
        passes_positional_filter,
        verify_pairs,
        BITMAP_LENGTH,
        max_hamming_distance,
    )
