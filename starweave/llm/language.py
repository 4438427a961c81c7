"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over hashed byte n-grams. A document is split into short
spans, each assumed to be monolingual, and expectation-maximisation (EM) estimates the language
proportions. A language is selected only if it improves the log-likelihood by more than a penalty
(after Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents", 2014). Training is a single pass that shuffles only counts; inference needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.frames import sanitized_text
from starweave.llm.kernels import (
    add_kernel_columns,
    limit_arrow_batch_size,
    broadcast_with_classes,
    iter_batch_slices,
)
from starweave.llm.ragged import Ragged, lengths_to_offsets, ragged_arange
from starweave.llm.words import NOT_ALPHANUMERIC

UNDETERMINED = "und"
GRAM_BYTES = 4
BUCKET_BITS = 16
SPAN_GRAMS = 32
SMOOTHING = 0.1
EM_STEPS = 10
# Caps the broadcast model at 64 MiB.
MAX_LANGUAGES = 256

PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"

_NOT_LETTERS = NOT_ALPHANUMERIC + string.digits.encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and a matrix of log-probabilities indexed by (n-gram bucket, language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the full ``text`` of rows with a letter and a non-null ``lang``."""
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    partial_counts = labelled.select(
        F.col("lang").cast("string"), sanitized_text()
    ).mapInArrow(_count_ngrams, "lang string, bucket bigint, count bigint")
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    profiles = totals.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "count")).alias("seen")
    )
    profile_table = profiles.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(profile_table) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    count_matrix = np.zeros((2**BUCKET_BITS, len(profile_table)))
    for lang_index, profile in enumerate(profile_table["seen"]):
        buckets, counts = profile.values.flatten()
        count_matrix[buckets.to_numpy(), lang_index] = counts.to_numpy()
    # Smooth with a uniform distribution so unseen n-grams are equally unlikely in every language.
    probs = (1 - SMOOTHING) * count_matrix / count_matrix.sum(axis=0) + SMOOTHING / len(
        count_matrix
    )
    return LanguageModel(
        tuple(profile_table["lang"].to_pylist()), np.log(probs).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add each text's primary language and its detected ``languages``, by descending proportion.

    ``lang_pred`` is the primary language and ``score`` is its mean probability over the text's
    spans. Each additional language must improve the log-likelihood by ``penalty`` times the log of
    the n-gram count. Ties go to the language that sorts first.

    Null texts and texts without letters get ``und``, a score of 0 and no languages, as does every
    text if the model has no languages. Only the text column is read, and it is never truncated.
    All rows are preserved, and empty input gives empty output.
    """
    broadcast_model = broadcast_with_classes(docs.sparkSession, model)
    return add_kernel_columns(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        PREDICTION_SCHEMA,
    )


def _hash_ngrams(texts: pa.Array) -> Ragged:
    """Hash each text's n-grams to buckets, after lowercasing and delimiting words by single spaces."""
    lowered = Ragged.of_bytes(pc.utf8_lower(texts))
    prefixed = np.insert(lowered.values, lowered.offsets[:-1], ord(" "))
    data = np.frombuffer(prefixed.tobytes().translate(_NON_LETTERS_TO_SPACES), np.uint8)
    letters = Ragged(data, lengths_to_offsets(lowered.lengths + 1))
    letters = letters.keep((data != ord(" ")) | letters.run_starts())

    padded = np.insert(
        letters.values, np.repeat(letters.offsets[1:], GRAM_BYTES), ord(" ")
    )
    windows = np.ndarray(len(padded) - GRAM_BYTES + 1, "<u4", padded, strides=(1,))
    buckets = (windows * _HASH_MULTIPLIER) >> (32 - BUCKET_BITS)
    starts = ragged_arange(
        letters.offsets[:-1] + GRAM_BYTES * np.arange(len(texts)), letters.lengths
    )
    return Ragged(buckets[starts.values], starts.offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket, pre-aggregating before the shuffle."""
    counts_by_lang: dict[str, np.ndarray] = {}
    for languages, texts in (batch.columns for batch in batches):
        for language in languages.unique().to_pylist():
            lang_texts = texts.filter(pc.equal(languages, language))
            counts = counts_by_lang.setdefault(
                language, np.zeros(2**BUCKET_BITS, np.int64)
            )
            for batch_slice in iter_batch_slices(lang_texts):
                counts += np.bincount(
                    _hash_ngrams(lang_texts[batch_slice]).values, minlength=len(counts)
                )
    for language, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        columns = [pa.repeat(language, len(buckets)), buckets, counts[buckets]]
        yield pa.record_batch(columns, ["lang", "bucket", "count"])


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> list:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    valid_rows = np.flatnonzero(has_letter & bool(model.languages))
    proportions = np.zeros((len(texts), len(model.languages)))
    primary_lang = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if len(valid_rows):
        ngrams = _hash_ngrams(texts.take(valid_rows))
        spans = _span_likelihoods(ngrams, model)
        proportions[valid_rows] = _select_languages(
            spans, penalty * np.log(ngrams.lengths + 1)
        )
        primary_lang[valid_rows] = proportions[valid_rows].argmax(axis=1)
        mean_probs = spans.sums(spans.values, float) / spans.lengths[:, None]
        scores[valid_rows] = mean_probs[
            np.arange(len(valid_rows)), primary_lang[valid_rows]
        ]

    order = np.argsort(-proportions, axis=1, kind="stable")
    sorted_proportions = np.take_along_axis(proportions, order, axis=1)
    is_selected = sorted_proportions > 0
    entries = pa.StructArray.from_arrays(
        [lang_names.take(order[is_selected]), sorted_proportions[is_selected]],
        ["lang", "proportion"],
    )
    mixtures = pa.ListArray.from_arrays(
        lengths_to_offsets(is_selected.sum(axis=1)), entries
    )
    return [lang_names.take(primary_lang), scores.clip(0, 1), mixtures]


def _span_likelihoods(ngrams: Ragged, model: LanguageModel) -> Ragged:
    """Return each text's per-language likelihoods, one row per span, normalised to sum to 1."""
    starts = ragged_arange(
        ngrams.offsets[:-1], -(-ngrams.lengths // SPAN_GRAMS), SPAN_GRAMS
    )
    buckets = ngrams.values.astype(np.intp)
    sum_by_span = partial(np.add.reduceat, indices=starts.values)
    log_probs = np.array(
        [sum_by_span(column.take(buckets)) for column in model.log_probabilities.T],
        float,
    )
    # N-grams overlap, so correct for each byte being counted GRAM_BYTES times.
    likelihoods = np.exp((log_probs - log_probs.max(axis=0)) / GRAM_BYTES)
    return Ragged((likelihoods / likelihoods.sum(axis=0)).T, starts.offsets)


def _select_languages(spans: Ragged, penalties: np.ndarray) -> np.ndarray:
    """Select each text's languages by penalised likelihood and return their proportions.

    Greedy forward selection starts from the most likely single language. The others are tried in
    order of their weight in the full mixture, until one fails to gain more than the penalty.
    """
    single_loglik = spans.sums(np.log(spans.values), float)
    loglik = single_loglik.max(axis=1)
    proportions = np.eye(single_loglik.shape[1])[single_loglik.argmax(axis=1)]
    # No mixture beats assigning each span its best language, so this bound lets most texts skip EM.
    upper_bound = spans.sums(np.log(spans.values.max(axis=1)), float)
    active = np.flatnonzero(upper_bound - loglik > penalties)
    lang_mask = proportions[active] > 0
    full_mixture, _ = _run_em(spans.take(active), np.ones_like(lang_mask))
    while len(active) and not lang_mask.all():
        lang_mask[
            np.arange(len(active)), np.where(lang_mask, -1, full_mixture).argmax(axis=1)
        ] = True
        mixture, new_loglik = _run_em(spans.take(active), lang_mask)
        improved = new_loglik - loglik[active] > penalties[active]
        active = active[improved]
        lang_mask = lang_mask[improved]
        full_mixture = full_mixture[improved]
        proportions[active], loglik[active] = mixture[improved], new_loglik[improved]
    return proportions


def _run_em(spans: Ragged, lang_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``lang_mask`` and return proportions and log-likelihoods."""
    proportions = lang_mask / lang_mask.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        joint = spans.values * np.repeat(proportions, spans.lengths, axis=0)
        responsibilities = joint / joint.sum(axis=1, keepdims=True)
        proportions = spans.sums(responsibilities, float) / spans.lengths[:, None]
    joint = spans.values * np.repeat(proportions, spans.lengths, axis=0)
    return proportions, spans.sums(np.log(joint.sum(axis=1)), float)
