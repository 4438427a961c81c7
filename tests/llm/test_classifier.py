"""Tests for the byte-level quality classifier: gradients, chunking and synthetic training."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starweave.llm import network
from starweave.llm.classifier import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_classifier,
    sample_labelled_documents,
    score_quality,
)
from starweave.llm.ragged import Ragged
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import make_df

SHORT_TRAINING = TrainingConfig(n_steps=120)


def chunk_texts(texts):
    return network.split_into_chunks(Ragged.of_bytes(pa.array(texts)))


def make_labelled_example(seed):
    """Return a (text, quality) pair. Even seeds produce deliberately corrupted text."""
    text = prose(seed, 20 + seed % 50)
    corrupted = (
        text.upper().replace(" ", "!! ") if seed % 4 else text.replace(" ", " | ")
    )
    return (text, 1) if seed % 2 else (corrupted, 0)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def corpus(spark):
    docs = make_documents_df(
        spark,
        [(n, make_labelled_example(n)[0]) for n in range(300)]
        + make_edge_case_documents(),
    )
    edge_case_labels = [
        (None, 1),
        (200, None),
        (777, 0),
        (-5, 0),
        (9001, 1),
        (9001, 1),
        (2**62, 1),
    ]
    return docs, make_labels_df(
        spark, [(n, make_labelled_example(n)[1]) for n in range(200)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def weights(corpus):
    return fit_quality_classifier(*corpus, SHORT_TRAINING)


@given(st.lists(st.binary(max_size=300), min_size=1, max_size=3))
def test_chunks_contain_exactly_the_source_text_windows(texts):
    def sliding_windows(symbols):
        starts = range(len(symbols) - network.FILTER_BYTES + 1)
        return {
            tuple(symbols[start : start + network.FILTER_BYTES]) for start in starts
        }

    for text, chunks in zip(texts, chunk_texts(texts), strict=True):
        windows = set().union(*map(sliding_windows, chunks.tolist()))
        assert len(chunks) and {
            window for window in windows if max(window) < 256
        } == sliding_windows(text)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in network.init_weights(rng)]
    params = network.Weights(*[rng.normal(0, 0.3, shape) for shape in shapes])
    chunks = chunk_texts([prose(1, 40), "", "Hi!", "ab" * 90])
    labels = np.array([1, 0, 1, 0])

    def loss(name, step):
        perturbed = params._replace(**{name: getattr(params, name) + step})
        return -np.log(
            np.abs(network.probabilities(perturbed, chunks) + labels - 1)
        ).mean()

    for name, grad in network.gradient(params, chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, grad.shape)
        loss_delta = (loss(name, step) - loss(name, -step)) / 2
        assert loss_delta == pytest.approx((grad * step).sum(), rel=1e-4, abs=0)


def test_forward_pass_matches_reference_implementation(monkeypatch):
    monkeypatch.setattr(network, "CHUNKS_AT_ONCE", 2)
    rng = np.random.default_rng(1)
    shapes = [param.shape for param in network.init_weights(rng)]
    params = network.Weights(*[rng.normal(0, 0.3, shape) for shape in shapes])

    def encode_chunk(chunk):
        starts = range(len(chunk) - network.FILTER_BYTES + 1)
        windows = [
            params.embedding[chunk[i : i + network.FILTER_BYTES]].ravel()
            for i in starts
        ]
        pooled = [
            max(window @ kernel for window in windows) for kernel in params.filters.T
        ]
        return np.tanh(pooled @ params.hidden + params.hidden_bias)

    def predict_probability(text):
        symbols = [*text.encode(), *[256] * (network.CHUNK_BYTES - len(text.encode()))]
        last_start = len(symbols) - network.CHUNK_BYTES
        starts = [*range(0, last_start, network.CHUNK_STRIDE), last_start]
        chunk_features = [
            encode_chunk(symbols[i : i + network.CHUNK_BYTES]) for i in starts
        ]
        doc_features = [
            *np.mean(chunk_features, axis=0),
            *np.max(chunk_features, axis=0),
        ]
        return 1 / (1 + np.exp(-(doc_features @ params.output + params.output_bias[0])))

    texts = [prose(1, 60), "", "Hé!", "a" * 53, "ab" * 27]
    expected = [predict_probability(text) for text in texts]
    assert network.probabilities(params, chunk_texts(texts)) == pytest.approx(expected)


def test_training_step_uses_all_chunks_of_long_text(spark, monkeypatch):
    text = prose("long", 20_000)
    batches = []
    original_gradient = network.gradient
    monkeypatch.setattr(
        network,
        "gradient",
        lambda *args: batches.append(args[1]) or original_gradient(*args),
    )
    fit_quality_classifier(
        make_documents_df(spark, [(1, text)]),
        make_labels_df(spark, [(1, 1)]),
        TrainingConfig(n_steps=1),
    )
    assert np.array_equal(batches[0].values, chunk_texts([text]).values)


def test_training_does_not_copy_full_sample(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 128) AS text"
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    tracemalloc.start()
    try:
        fit_quality_classifier(docs, labels, TrainingConfig(n_steps=2, batch_rows=2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Allow for the sample itself, which may be collected as Python bytes.
    assert peak_bytes < 2 * 2000 * 32 * 128


def test_classifies_held_out_texts_and_scores_edge_cases(corpus, weights):
    scored = collect_dicts(
        score_quality(add_conflicting_columns(corpus[0], "score", "predicted"), weights)
    )
    assert len(scored) == 300 + len(make_edge_case_documents())
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored)
    by_id = {row["doc_id"]: row for row in scored}
    assert [by_id[n]["predicted"] for n in range(200, 300)] == [
        n % 2 for n in range(200, 300)
    ]
    assert by_id[-4]["score"] == pytest.approx(by_id[-3]["score"])


def test_score_uses_end_of_long_text_and_is_independent_of_batch(weights):
    prefix = prose("start", 5000)
    texts = [prefix, prefix + make_labelled_example(2)[0] * 600]
    batch_scores = network.probabilities(weights, chunk_texts(texts))
    assert batch_scores[0] > 0.9 and batch_scores[1] < 0.3
    individual_scores = [
        network.probabilities(weights, chunk_texts([text]))[0] for text in texts
    ]
    assert individual_scores == pytest.approx(batch_scores)


def test_training_is_independent_of_partitioning_and_extra_columns(corpus, weights):
    docs = add_conflicting_columns(corpus[0].repartition(7), "quality", "draw")
    refit_weights = fit_quality_classifier(
        docs, add_conflicting_columns(corpus[1], "text"), SHORT_TRAINING
    )
    assert all(map(np.array_equal, refit_weights, weights))


def test_sample_respects_row_and_byte_limits(corpus):
    assert (
        len(sample_labelled_documents(*corpus, replace(SHORT_TRAINING, max_rows=10)))
        == 10
    )
    sample = sample_labelled_documents(*corpus, replace(SHORT_TRAINING, max_bytes=3000))
    assert 2000 < len("".join(sample["text"].to_pylist())) <= 3000


def test_drop_low_quality_leaves_remaining_rows_unchanged(spark, weights):
    docs = add_conflicting_columns(
        make_documents_df(spark, [(n, make_labelled_example(n)[0]) for n in (1, 2)]),
        "score",
    )
    assert [
        (row["doc_id"], row["score"])
        for row in collect_dicts(drop_low_quality(docs, weights))
    ] == [(1, "mine")]


def test_handles_empty_inputs(spark, corpus, weights):
    assert collect_dicts(score_quality(make_documents_df(spark, []), weights)) == []
    untrained = fit_quality_classifier(corpus[0], make_labels_df(spark, []))
    assert network.probabilities(untrained, chunk_texts(["any", ""])).tolist() == [
        0.5,
        0.5,
    ]
