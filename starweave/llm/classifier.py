"""Byte-level quality classifier, trained on a bounded sample and applied to the full corpus."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm import network
from starweave.llm.frames import store, sanitized_text
from starweave.llm.kernels import add_kernel_columns
from starweave.llm.network import Weights
from starweave.llm.ragged import Ragged

DEFAULT_QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the network.

    The sample contains at most ``max_rows`` untruncated labelled documents and at most
    ``max_bytes`` of text in total. It is selected by hash, so it does not depend on partitioning.
    Each step samples ``batch_rows`` texts and reads all of their chunks, just as scoring does.
    """

    max_rows: int = 6000
    max_bytes: int = 2**25
    n_steps: int = 450
    batch_rows: int = 16
    learning_rate: float = 0.04
    weight_decay: float = 0.01
    seed: int = 0


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train the network to predict each ``doc_id``'s ``quality`` label (0 or 1) from its text.

    Null labels and labels with no matching document are ignored, and multiple labels for one id
    are averaged. If no labels remain, the network scores every text 0.5.
    """
    rng = np.random.default_rng(config.seed)
    weights = network.init_weights(rng)
    _train_with_adam(
        weights, sample_labelled_documents(docs, labels, config), config, rng
    )
    # Otherwise Arrow would hold the sample's memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    return weights


def score_quality(
    docs: DataFrame, weights: Weights, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, and ``predicted``, which is 1 if score >= ``threshold``.

    Null text is scored as an empty string. All rows are preserved. Only the text column is used,
    and it is never truncated. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list:
        return [
            network.probabilities(
                weights, network.split_into_chunks(Ragged.of_bytes(texts))
            )
        ]

    scored_docs = add_kernel_columns(docs, score_batch, "score double")
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, weights: Weights, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    nested_docs = docs.select("text", F.struct("*").alias("doc"))
    return (
        score_quality(nested_docs, weights, threshold)
        .filter("predicted = 1")
        .select("doc.*")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect the ``text`` and ``quality`` of the training sample.

    Ids are sampled first, so text outside the sample is never shuffled.
    """
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    valid_labels = labels.dropna(subset="quality").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    sampled_labels = F.broadcast(
        mean_labels.orderBy(sample_hash, "doc_id").limit(config.max_rows)
    )
    candidates = docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
    candidates = candidates.select(
        F.xxhash64(sample_hash, "text").alias("draw"), sanitized_text(), "quality"
    )
    candidates = store(candidates, "training-sample")

    sizes = (
        candidates.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .take(config.max_rows)
    )
    sizes = [(row_hash, size) for row_hash, size in sizes if size <= config.max_bytes]
    running_totals = accumulate(size for _, size in sizes)
    sampled_hashes = [
        row_hash
        for (row_hash, _), total in zip(sizes, running_totals)
        if total <= config.max_bytes
    ]
    is_sampled = F.col("draw") <= sampled_hashes[-1] if sampled_hashes else F.lit(False)
    sample = candidates.filter(
        is_sampled & (F.octet_length("text") <= config.max_bytes)
    )
    table = sample.toArrow()
    # Reorder with zero-copy slices, since sorting the table would copy the texts twice.
    sorted_slices = [
        table.slice(row, 1)
        for row in np.argsort(table["draw"].to_numpy(), kind="stable")
    ]
    return pa.concat_tables(sorted_slices or [table])


def _train_with_adam(
    weights: Weights, sample: pa.Table, config: TrainingConfig, rng: np.random.Generator
) -> None:
    """Update ``weights`` in place using Adam with decoupled weight decay and linear LR decay.

    Texts are chunked one batch at a time, because chunking uses several times their size in memory.
    """
    if not len(sample):
        return
    texts = sample["text"]
    labels = sample["quality"].to_numpy()
    moments = [(np.zeros(param.shape), np.zeros(param.shape)) for param in weights]
    for step in range(1, config.n_steps + 1):
        batch_indices = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        batch = Ragged.of_bytes(pa.array([texts[i] for i in batch_indices]))
        grads = network.gradient(
            weights, network.split_into_chunks(batch), labels[batch_indices]
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.n_steps)
        for param, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + config.weight_decay * param)
