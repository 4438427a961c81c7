"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks that cover all of it. A chunk passes through a byte
embedding, a 1D convolution, max pooling and a hidden layer. The hidden activations are then
mean- and max-pooled across chunks to produce one probability per text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starweave.llm.ragged import Ragged, ragged_arange

EMBEDDING_SIZE = 4
FILTER_BYTES = 6
N_FILTERS = 24
N_HIDDEN = 24
# Offset between chunk starts. Chunks overlap so that every FILTER_BYTES window fits within one.
CHUNK_STRIDE = 48
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1
# Number of chunks per convolution batch, regardless of text length.
CHUNKS_AT_ONCE = 96

# Padding symbol for texts shorter than one chunk.
_PADDING = 256


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise the weights. The untrained network predicts 0.5 for every text."""

    def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs))

    return Weights(
        embedding=rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_SIZE)).astype(np.float32),
        filters=init_layer(FILTER_BYTES * EMBEDDING_SIZE, N_FILTERS).astype(np.float32),
        hidden=init_layer(N_FILTERS, N_HIDDEN),
        hidden_bias=np.zeros(N_HIDDEN),
        output=np.zeros(2 * N_HIDDEN),
        output_bias=np.zeros(1),
    )


def split_into_chunks(texts: Ragged) -> Ragged:
    """Split each text into one row of symbols per chunk, aligning the last chunk to its end."""
    last_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    starts = ragged_arange(0, -(-last_starts // CHUNK_STRIDE) + 1, CHUNK_STRIDE)
    text_indices = starts.owners()
    pad_positions = np.repeat(texts.offsets[1:], CHUNK_BYTES)
    padded = np.insert(texts.values.astype(np.uint16), pad_positions, _PADDING)
    text_offsets = texts.offsets[text_indices] + CHUNK_BYTES * text_indices
    chunk_offsets = text_offsets + np.minimum(starts.values, last_starts[text_indices])
    return Ragged(
        sliding_window_view(padded, CHUNK_BYTES)[chunk_offsets], starts.offsets
    )


def probabilities(weights: Weights, chunks: Ragged) -> np.ndarray:
    """Run the forward pass and return the predicted probability for each text."""
    pooled = [
        _convolve(weights, batch).max(axis=0) for batch in _batch_chunks(chunks.values)
    ]
    return _ClassifierHead(
        weights, Ragged(np.concatenate(pooled), chunks.offsets)
    ).probabilities


def gradient(weights: Weights, chunks: Ragged, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss between predictions and ``labels``."""
    pooled, peaks = map(
        np.concatenate,
        zip(*[_max_pool(weights, b) for b in _batch_chunks(chunks.values)]),
    )
    head = _ClassifierHead(weights, Ragged(pooled, chunks.offsets))

    errors = (head.probabilities - labels) / len(labels)
    text_indices = chunks.owners()
    mean_weights, max_weights = np.split(weights.output, 2)
    is_max = head.described == head.summary[text_indices, N_HIDDEN:]
    effective_weights = (
        mean_weights / chunks.lengths[text_indices, None]
        + max_weights * is_max / chunks.sums(is_max)[text_indices]
    )
    grad_hidden = (
        errors[text_indices, None] * effective_weights * (1 - head.described**2)
    )
    grad_pooled = grad_hidden @ weights.hidden.T
    grad_symbols = sum(
        map(
            _accumulate_symbol_gradients,
            _batch_chunks(chunks.values),
            _batch_chunks(peaks),
            _batch_chunks(grad_pooled),
        )
    )
    conv_kernel = weights.filters.reshape(FILTER_BYTES, EMBEDDING_SIZE, N_FILTERS)
    return Weights(
        embedding=np.einsum("fps,pef->se", grad_symbols, conv_kernel),
        filters=(grad_symbols @ weights.embedding).reshape(N_FILTERS, -1).T,
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=errors @ head.summary,
        output_bias=errors.sum(keepdims=True),
    )


class _ClassifierHead:
    """Forward pass of the layers after max pooling, keeping activations for backpropagation."""

    def __init__(self, weights: Weights, pooled: Ragged):
        self.described = np.tanh(pooled.values @ weights.hidden + weights.hidden_bias)
        means = pooled.sums(self.described, float) / pooled.lengths[:, None]
        self.summary = np.hstack(
            [means, np.maximum.reduceat(self.described, pooled.offsets[:-1])]
        )
        logits = self.summary @ weights.output + weights.output_bias
        self.probabilities = (1 + np.tanh(logits / 2)) / 2


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start:][:CHUNKS_AT_ONCE]
        for start in range(0, len(chunks), CHUNKS_AT_ONCE)
    ]


def _max_pool(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation in each chunk, and its position."""
    activations = _convolve(weights, chunks)
    return activations.max(axis=0), activations.argmax(axis=0).astype(np.uint8)


def _accumulate_symbol_gradients(
    chunks: np.ndarray, peaks: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Sum the ``errors`` at the argmax positions (``peaks``) by filter, filter offset and symbol."""
    symbols = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
        np.arange(len(peaks)), peaks.T
    ]
    bin_offsets = np.arange(N_FILTERS * FILTER_BYTES).reshape(N_FILTERS, 1, -1) * (
        _PADDING + 1
    )
    return np.bincount(
        (bin_offsets + symbols).ravel(),
        np.repeat(errors.T, FILTER_BYTES),
        bin_offsets.size * (_PADDING + 1),
    ).reshape(N_FILTERS, FILTER_BYTES, -1)


def _convolve(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Embed and convolve the chunks, returning activations indexed by (position, chunk, filter)."""
    embedded = weights.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(weights.filters), axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    inputs = windows.transpose(1, 0, 2).reshape(-1, len(weights.filters))
    return (np.ascontiguousarray(inputs) @ weights.filters).reshape(
        -1, len(chunks), N_FILTERS
    )
