"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes
of text. This bounds every posting list, even the most frequent term's, by the segment size, and
building the index needs no shuffle. A search splits its items into excerpts of a few windows and
joins each excerpt to the segments that contain its rarest term. Within a segment, each window takes
the postings of its own rarest term, shifts them by that term's offset, and intersects them with the
remaining terms' postings in order of increasing frequency. Regardless of the number of items, the
terms are scanned twice and the postings once.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.bucketing import write_bucketed
from starweave.llm.frames import ROW_KEY_SCHEMA, store, sanitized_text
from starweave.llm.kernels import limit_arrow_batch_size, map_texts
from starweave.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    ragged_arange,
    slice_by_size,
    merge_spans,
)
from starweave.llm.words import ASCII_LOWER_TABLE, NOT_ALPHANUMERIC, TokenizedTexts
from starweave.operators.skew import salted_join, semi_join, tiled_join

WINDOW_WORDS = 13
SEGMENT_BYTES = 2**23
# Approximate limit on the characters of excerpt text searched against a segment at a time.
BLOCK_CHARS = 2**22
# Approximate number of candidate positions checked per batch within a segment.
POSITION_BATCH_SIZE = 2**19

SEGMENT_SCHEMA = (
    f"rows array<{ROW_KEY_SCHEMA}>, n_words array<bigint>, terms array<string>, counts array<int>,"
    " positions binary"
)
_MATCH_COLUMNS = ("row", "item_id", "start", "end", "is_exact")
# Sort keys pack a position into this many low bits, and a term or item into the high bits.
_POSITION_BITS = 32


def build_index(docs: DataFrame) -> DataFrame:
    """Index all texts into :data:`SEGMENT_SCHEMA` rows. Write them as Parquet for repeated searches.

    Each segment lists its documents' row keys (``rows``) and word counts (``n_words``).
    ``positions`` holds word positions across the whole segment as 32-bit little-endian integers,
    grouped by term in order: ``counts[i]`` positions for ``terms[i]``.
    """
    segments = map_texts(docs, _build_segment, SEGMENT_SCHEMA, SEGMENT_BYTES)
    return segments.withColumn("segment", F.xxhash64("rows"))


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write an index bucketed by ``segment``, so that searching the result never shuffles it."""
    n_buckets = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_bucketed(index, path, "segment", n_buckets)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``row`` key and ``n_words`` of every indexed row."""
    return index.select(F.inline(F.arrays_zip("rows", "n_words"))).toDF(
        "row", "n_words"
    )


def find_passages(
    index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Find document spans that match windows of ``window_words`` consecutive words from ``items``.

    Each item has an ``item_id`` and a ``text``. An item shorter than a window counts as a single
    window; a text that is null or has no words matches nothing. ``is_exact`` is true if the
    window's words are adjacent, and false for a proximity match, where they appear in order with
    at most ``slop`` other words between them.

    Overlapping or adjacent matches of the same item and match type are merged into one row with
    the document's ``row`` key, the ``item_id``, and the half-open word range ``[start, end)``.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("a window needs a word, and slop must not be negative")
    limit_arrow_batch_size(index.sparkSession)
    id_type = items.schema["item_id"].dataType.simpleString()
    column_types = (ROW_KEY_SCHEMA, id_type, "bigint", "bigint", "boolean")
    schema = ", ".join(map(" ".join, zip(_MATCH_COLUMNS, column_types)))
    blocks = _route_excerpts_to_segments(
        index, store(_build_excerpts(items, window_words), "excerpts")
    )
    search = partial(_search_segments, window_words=window_words, slop=slop)
    return store(index.join(blocks, "segment").mapInArrow(search, schema), "passages")


def _build_excerpts(items: DataFrame, window_words: int) -> DataFrame:
    """Split items into excerpts of a few consecutive windows, with the ``terms`` those all share."""
    lowered = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    n_windows = (window_words + 1) // 2
    starts_sql = (
        f"sequence(1, greatest(size(words) - {window_words - 1}, 1), {n_windows})"
    )
    slices_sql = f"transform({starts_sql}, start -> slice(words, start, {window_words + n_windows - 1}))"
    n_extra_sql = f"greatest(size(words) - {window_words}, 0)"
    return (
        items.select(
            "item_id", F.xxhash64("item_id", "text").alias("item"), words.alias("words")
        )
        .withColumn("words", F.explode(F.expr(slices_sql)))
        .distinct()
        .selectExpr(
            "item_id",
            "item",
            "array_join(words, ' ') AS text",
            f"slice(words, {n_extra_sql} + 1, {window_words} - {n_extra_sql}) AS terms",
        )
    )


def _route_excerpts_to_segments(index: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Group excerpts into bounded blocks for each segment containing their globally rarest term."""
    query_terms = excerpts.withColumn("term", F.explode("terms")).drop("terms")
    vocabulary = store(query_terms.select("term").distinct(), "item-terms")
    index_terms = index.select("segment", F.inline(F.arrays_zip("terms", "counts")))
    term_segments = store(
        semi_join(index_terms.toDF("segment", "term", "n"), vocabulary, "term"),
        "holders",
    )
    term_counts = salted_join(
        query_terms,
        term_segments.groupBy("term").agg(F.sum("n").alias("n")),
        "term",
        "left",
    )
    rarest_term = F.min(F.struct(F.zeroifnull("n"), "term"))["term"].alias("term")
    keyed_excerpts = store(
        term_counts.groupBy("item_id", "item", "text").agg(rarest_term),
        "anchored-excerpts",
    )

    n_chars = keyed_excerpts.agg(F.sum(F.length("text"))).first()[0] or 1
    return (
        tiled_join(keyed_excerpts, term_segments.drop("n"), "term")
        .groupBy("segment", F.pmod("item", F.lit(math.ceil(n_chars / BLOCK_CHARS))))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("excerpts"))
        .select("segment", "excerpts")
    )


class _Phrases:
    """The distinct windows of a block of excerpts, encoded as indices into ``vocabulary``."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words, self.vocabulary = _dictionary_encode_words(texts)
        encoded_items = item_ids.dictionary_encode(null_encoding="encode")
        n_windows = np.maximum(words.lengths - window_words + 1, words.lengths > 0)
        window_starts = ragged_arange(words.offsets[:-1], n_windows)
        self.item_ids = encoded_items.dictionary
        self.words = words.values
        self.width = window_words
        self.starts = window_starts.values
        self.items = encoded_items.indices.to_numpy().astype(np.int64).repeat(n_windows)
        self.lengths = np.minimum(words.lengths, window_words).repeat(n_windows)
        window_terms = self.words[self.starts[:, None] + self.offsets(slice(None))]
        keys = np.column_stack([self.items.astype(np.int32), window_terms])
        self.distinct = np.unique(
            keys.view(f"V{4 * keys.shape[1]}"), return_index=True
        )[1]

    def offsets(self, windows: np.ndarray | slice) -> np.ndarray:
        """Return each window's word offsets, padding short windows by repeating the last offset."""
        return np.minimum(np.arange(self.width), self.lengths[windows, None] - 1)


class _Segment:
    """One row of the index, decoded for searching."""

    def __init__(self, row: pa.StructScalar):
        self._rows = row["rows"].values
        self._terms = row["terms"].values
        self._document_starts = lengths_to_offsets(row["n_words"].values.to_numpy())
        positions = np.frombuffer(row["positions"].as_buffer(), "<i4")
        self._postings = Ragged(
            positions, lengths_to_offsets(row["counts"].values.to_numpy())
        )
        keys = self._postings.owners() << _POSITION_BITS | positions
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def passages(self, phrases: _Phrases, slop: int) -> pa.RecordBatch:
        """Return the matches in this segment, merged per document, item and match type."""
        starts = ends = np.zeros(0, np.int64)
        for windows, first, last in self._matches(phrases, slop):
            doc_indices = np.searchsorted(self._document_starts, first, "right") - 1
            is_within_doc = last < self._document_starts[doc_indices + 1]
            group_keys = 2 * phrases.items[windows] + (
                last - first < phrases.lengths[windows]
            )
            # Pad each document by one position so that spans never merge across documents.
            base_offsets = (group_keys << _POSITION_BITS) + doc_indices
            starts, ends = merge_spans(
                np.append(starts, (base_offsets + first)[is_within_doc]),
                np.append(ends, (base_offsets + last + 1)[is_within_doc]),
            )
        group_keys, padded_positions = np.divmod(starts, 2**_POSITION_BITS)
        base_offsets = self._document_starts + np.arange(len(self._document_starts))
        doc_indices = np.searchsorted(base_offsets, padded_positions, "right") - 1
        first = padded_positions - base_offsets[doc_indices]
        columns = [
            self._rows.take(doc_indices),
            phrases.item_ids.take(group_keys // 2),
            first,
        ]
        return pa.record_batch(
            [*columns, first + ends - starts, group_keys % 2 == 1], _MATCH_COLUMNS
        )

    def _matches(
        self, phrases: _Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matching windows with the first and last word position of each match."""
        vocab_to_term_id = (
            pc.index_in(phrases.vocabulary, self._terms).fill_null(-1).to_numpy()
        )
        term_ids = vocab_to_term_id[phrases.words]
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )
        windows = phrases.distinct[has_all_terms[phrases.distinct]]
        term_counts = self._postings.lengths
        for batch in slice_by_size(
            np.full(len(windows), phrases.width), POSITION_BATCH_SIZE
        ):
            offsets = phrases.offsets(windows[batch])
            terms = term_ids[phrases.starts[windows[batch], None] + offsets].astype(
                np.int64
            )
            for sub_batch in slice_by_size(
                term_counts[terms].min(axis=1) * (slop + 1), POSITION_BATCH_SIZE
            ):
                rarest_first = np.argsort(term_counts[terms[sub_batch]], axis=1)
                rows, first = self._intersect(
                    terms[sub_batch], offsets[sub_batch], rarest_first, slop
                )
                rows, first, last = self._in_order(
                    terms[sub_batch], offsets[sub_batch], rows, first, slop
                )
                yield windows[batch][sub_batch][rows], first, last

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate windows and starts with each word at most ``slop`` past its offset."""
        terms, offsets = (
            np.take_along_axis(array, order, axis=1).T for array in (terms, offsets)
        )
        anchors = self._postings.take(terms[0])
        rows = anchors.owners()
        starts = (
            (anchors.values - offsets[0][rows])[:, None] - np.arange(slop + 1)
        ).ravel()
        rows = np.repeat(rows, slop + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for term, offset in zip(terms[1:], offsets[1:]):
            expected_positions = starts + offset[rows]
            within_slop = (
                self._next(term[rows], expected_positions) <= expected_positions + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]
        return rows, starts

    def _in_order(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        rows: np.ndarray,
        first: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates whose words occur in order from ``first``, with their earliest end."""
        last = first
        for word_index in range(terms.shape[1]):
            should_advance = (word_index > 0) & (
                offsets[rows, word_index] == word_index
            )
            last = self._next(terms[rows, word_index], last + should_advance)
            within_slop = last <= first + offsets[rows, word_index] + (
                slop if word_index else 0
            )
            rows = rows[within_slop]
            first = first[within_slop]
            last = last[within_slop]
        return rows, first, last

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find each term's first occurrence at or after a position; past the segment end if none."""
        base_keys = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )


def _dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's words as integer ids, and the vocabulary that the ids index into."""
    words = TokenizedTexts(Ragged.of_bytes(texts), NOT_ALPHANUMERIC, ASCII_LOWER_TABLE)
    encoded = words.spellings.to_binary().dictionary_encode()
    return Ragged(encoded.indices.to_numpy(), words.offsets), encoded.dictionary.cast(
        pa.string()
    )


def _build_segment(keys: pa.Array, texts: pa.Array) -> list:
    words, terms = _dictionary_encode_words(texts)
    postings = words.values.astype(np.int64) << _POSITION_BITS | np.arange(
        len(words.values)
    )
    list_columns = (keys, words.lengths, terms, np.bincount(words.values))
    positions = np.sort(postings).astype("<i4").tobytes()
    return [
        *(
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in list_columns
        ),
        [positions],
    ]


def _search_segments(
    batches: Iterator[pa.RecordBatch], window_words: int, slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            phrases = _Phrases(*row["excerpts"].values.flatten(), window_words)
            yield _Segment(row).passages(phrases, slop)
