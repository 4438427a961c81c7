"""Tests that mixture inference recovers languages and their proportions in synthetic texts."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starweave.llm import language
from starweave.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import make_df

SYLLABLES_BY_LANGUAGE = {
    "north": SYLLABLES,
    "south": "ba ke sch ül ei ung ach pf ra".split(),
    "east": "да ко ми ну ре то".split(),
}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, prose(seed, 200, SYLLABLES_BY_LANGUAGE[lang]))
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(9)
    ]
    return make_labelled_df(
        spark, [*rows, (None, "unlabelled"), ("silent", None), ("numeric", "12 34")]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def run_language_identification(spark, model, texts, **options):
    docs = make_documents_df(spark, list(enumerate(texts)))
    return collect_dicts(identify_languages(docs, model, **options).orderBy("doc_id"))


def test_fit_uses_only_labelled_texts_with_letters_regardless_of_partitioning(
    training, model
):
    assert model.languages == ("east", "north", "south")
    assert np.allclose(np.exp(model.log_probabilities.astype(float)).sum(axis=0), 1)
    refit_model = fit_language_model(
        add_conflicting_columns(training.repartition(5), "bucket")
    )
    assert np.array_equal(refit_model.log_probabilities, model.log_probabilities)


def brute_force_best_mixture(text, model, penalty):
    """Run expectation-maximisation to convergence on each language subset; return the best fit."""
    (ngrams,) = language._hash_ngrams(pa.array([text]))
    spans = np.split(
        ngrams, range(language.SPAN_GRAMS, len(ngrams), language.SPAN_GRAMS)
    )
    log_likelihoods = np.array(
        [model.log_probabilities[span].sum(axis=0, dtype=float) for span in spans]
    )
    likelihoods = np.exp(log_likelihoods / language.GRAM_BYTES)
    candidates = []
    for size in range(1, len(model.languages) + 1):
        for subset in map(list, combinations(range(len(model.languages)), size)):
            proportions = np.full(size, 1 / size)
            for _ in range(200):
                joint = likelihoods[:, subset] * proportions
                proportions = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
            score = np.log(joint.sum(axis=1)).sum() - penalty * size * np.log(
                len(ngrams) + 1
            )
            candidates.append(
                (
                    score,
                    {
                        model.languages[i]: proportion
                        for i, proportion in zip(subset, proportions)
                    },
                )
            )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def test_mixture_matches_brute_force(spark, model):
    word_counts = [
        (200, 0, 0),
        (200, 1, 1),
        (150, 60, 0),
        (2, 90, 40),
        (80, 80, 80),
        (300, 25, 12),
    ]
    texts = [
        " ".join(map(prose, range(50, 53), counts, SYLLABLES_BY_LANGUAGE.values()))
        for counts in word_counts
    ]
    for text, row in zip(
        texts, run_language_identification(spark, model, texts, penalty=4), strict=True
    ):
        actual = {entry["lang"]: entry["proportion"] for entry in row["languages"]}
        assert actual == pytest.approx(
            brute_force_best_mixture(text, model, 4), abs=1e-3
        )


def test_detects_single_language_in_unseen_monolingual_texts(spark, model):
    cases = [
        (lang, prose(100 + n, n, SYLLABLES_BY_LANGUAGE[lang]))
        for lang in SYLLABLES_BY_LANGUAGE
        for n in (4, 30, 900)
    ]
    for (lang, _), row in zip(
        cases,
        run_language_identification(spark, model, [text.upper() for _, text in cases]),
    ):
        assert row["languages"] == [{"lang": lang, "proportion": 1.0}]
        assert row["lang_pred"] == lang and row["score"] > 0.7


@pytest.mark.parametrize(
    "words", [{"south": 300, "north": 100}, {"east": 200, "north": 150, "south": 30}]
)
def test_recovers_mixture_proportions(spark, model, words):
    segments = {
        lang: prose(200, count, SYLLABLES_BY_LANGUAGE[lang])
        for lang, count in words.items()
    }
    text = " ".join(reversed(segments.values()))
    (row,) = run_language_identification(spark, model, [text])
    proportions = [
        len(segment.encode()) / len(text.encode()) for segment in segments.values()
    ]
    assert [entry["lang"] for entry in row["languages"]] == list(words)
    assert [entry["proportion"] for entry in row["languages"]] == pytest.approx(
        proportions, abs=0.02
    )
    assert row["score"] == pytest.approx(proportions[0], abs=0.02)


def test_second_language_requires_likelihood_gain_above_penalty(spark, model):
    text = prose(300, 300) + " " + prose(301, 12, SYLLABLES_BY_LANGUAGE["south"])
    results = [
        run_language_identification(spark, model, [text], penalty=penalty)[0]
        for penalty in (4, 100)
    ]
    assert [len(row["languages"]) for row in results] == [2, 1]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_documents(), (1, "12 + 34 — € \U0001f600"), (2, "x")]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "score", "lang_pred", "lang"
    )
    results = collect_dicts(identify_languages(docs, model))
    assert len(results) == len(rows)
    for row in results:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES_BY_LANGUAGE and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_handles_empty_inputs(spark, model):
    assert run_language_identification(spark, model, []) == []
    (row,) = run_language_identification(
        spark, fit_language_model(make_labelled_df(spark, [])), ["some words"]
    )
    assert row["lang_pred"] == "und"


def test_fit_rejects_too_many_languages(training, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(training)
