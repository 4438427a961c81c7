"""Quality filters for texts that are too short or too repetitive.

A suffix array over each text's words finds maximal repeats of any length, whereas n-gram filters
only detect the lengths they are configured for. Each text is evaluated independently, so the
operator runs in a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.kernels import add_kernel_columns
from starweave.llm.ragged import Ragged, merge_spans
from starweave.llm.suffix_array import SuffixArray
from starweave.llm.words import WHITE_SPACE, TokenizedTexts

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, covered_fraction double, longest_repeat bigint,"
    " repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must satisfy to be kept. Lengths are measured in words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat: int = 5
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 50


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each row. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in those words, and
      characters from :data:`SYMBOLS`.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs at least twice.
    - ``repeat_spans``: the union of all maximal repeats of at least ``min_repeat`` words, as
      half-open ranges of word indices. ``covered_fraction`` is their share of ``word_chars``, and
      ``longest_repeat`` is the length in words of the longest such repeat. Occurrences may overlap.
    - ``base_failed``: the text has too few words, or its share of ``n_repeat_words`` is too high.
    - ``kept``: ``base_failed`` is false, and both the covered fraction and the longest repeat are
      within their thresholds.

    Each row is evaluated independently on its full text, regardless of length. Null or empty texts
    get zero for every metric and are not kept. Empty input produces empty output.
    """
    if rules.min_repeat < 1:
        raise ValueError("min_repeat must be at least 1")
    metrics_df = add_kernel_columns(
        docs, partial(_compute_metrics, min_repeat=rules.min_repeat), METRICS_SCHEMA
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    within_limits = (F.col("covered_fraction") <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    base_failed = too_short | too_repetitive
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> list:
    words = TokenizedTexts(Ragged.of_bytes(texts), WHITE_SPACE)
    word_bytes = words.spellings
    continuation_positions = np.flatnonzero(word_bytes.values >> 6 == 2)
    char_offsets = word_bytes.offsets - np.searchsorted(
        continuation_positions, word_bytes.offsets
    )
    word_chars = np.diff(char_offsets[words.offsets])
    text_indices, starts, lengths = _maximal_repeats(
        words, min(min_repeat, WINDOW_WORDS)
    )

    def merge_repeats(min_length: int) -> tuple[Ragged, np.ndarray]:
        mask = lengths >= min_length
        start, end = merge_spans(starts[mask], starts[mask] + lengths[mask])
        text_idx = (
            np.searchsorted(words.offsets + np.arange(len(texts) + 1), start, "right")
            - 1
        )
        return (
            Ragged(start - text_idx, np.searchsorted(start - text_idx, words.offsets)),
            end - text_idx,
        )

    window_starts, window_ends = merge_repeats(WINDOW_WORDS)
    span_starts, span_ends = merge_repeats(min_repeat)
    covered_chars = span_starts.sums(
        char_offsets[span_ends] - char_offsets[span_starts.values]
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths * (lengths >= min_repeat))
    text_offsets = words.offsets[span_starts.owners()]
    span_structs = pa.StructArray.from_arrays(
        [span_starts.values - text_offsets, span_ends - text_offsets], ["start", "end"]
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        np.diff(words.offsets),
        word_chars,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        window_starts.sums(window_ends - window_starts.values),
        covered_chars / np.maximum(word_chars, 1),
        longest_repeat,
        pa.ListArray.from_arrays(span_starts.offsets, span_structs),
    ]


def _maximal_repeats(
    words: TokenizedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and length of each maximal repeat occurrence.

    Start positions account for one sentinel token appended to every text.
    """
    encoded = words.spellings.to_binary().dictionary_encode()
    sentinel = len(encoded.dictionary)
    token_ids = np.insert(encoded.indices.to_numpy(), words.offsets[1:], sentinel)
    text_indices = Ragged(
        token_ids, words.offsets + np.arange(len(words.offsets))
    ).owners()
    starts, lengths = SuffixArray(
        text_indices * (sentinel + 1) + token_ids
    ).maximal_repeats(min_length)
    return text_indices[starts], starts, lengths


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))
