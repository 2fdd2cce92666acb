"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution, global max
pooling and a tanh hidden layer that captures which features are present or absent. The hidden activations are averaged
over all chunks to produce one probability per text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rentlake.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

CHUNK_BYTES, OVERLAP_BYTES = 256, 16
EMBEDDING_SIZE = 8
FILTER_BYTES = 5
FILTERS = 32
HIDDEN_UNITS = 16
# Padding token for texts shorter than one chunk.
PADDING = 256

_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 3
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.1


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly spaced chunks covering all its bytes. Return the chunks and the count per text."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(
        1, -((OVERLAP_BYTES - lengths) // (CHUNK_BYTES - OVERLAP_BYTES))
    )
    text_idx = parent_indices(counts)
    starts = (
        concat_ranges(0, counts)
        * np.maximum(0, lengths - CHUNK_BYTES)[text_idx]
        // np.maximum(1, counts - 1)[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        offsets[text_idx] + starts
    ].astype(np.uint16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING
    return chunks, counts


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(self._windows(batch)).max(axis=0) for batch in batches]
        )
        chunk_logits = (
            self._describe(pooled + self.filter_bias).astype(np.float64) @ self.output
        )
        return _sigmoid(
            np.add.reduceat(chunk_logits, lengths_to_offsets(counts)[:-1]) / counts
            + self.output_bias
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss.

        ``chunks`` must contain the same number of consecutive chunks for each text, in the order of ``labels``.
        """
        chunks_per_text = len(chunks) // len(labels)
        chunk_idx = np.arange(len(chunks))[:, None]
        windows = self._windows(chunks)
        max_idx = self._responses(windows).argmax(axis=0)
        max_windows = windows[max_idx, chunk_idx]
        pooled = np.einsum("cfw,wf->cf", max_windows, self.filters) + self.filter_bias
        activations = self._describe(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_chunk_logits = np.repeat(
            _sigmoid(logits) - labels, chunks_per_text
        ).astype(pooled.dtype) / len(chunks)
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        byte_ids = chunks[
            chunk_idx[:, :, None], max_idx[:, :, None] + np.arange(FILTER_BYTES)
        ].ravel()
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(byte_ids, column, PADDING + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            np.einsum("cfw,cf->wf", max_windows, grad_pooled),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunk_logits @ activations,
            grad_chunk_logits.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return filter-sized sliding windows over the byte embeddings, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(windows.swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return (windows.reshape(-1, windows.shape[2]) @ self.filters).reshape(
            *windows.shape[:2], FILTERS
        )

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def fit_network(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with AdamW on random chunks of randomly sampled texts. With no training data, the network predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng, base_rate=(labels.sum() + 1) / (len(labels) + 2))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    offsets = lengths_to_offsets(counts)
    for step in range(1, steps + 1 if len(labels) else 0):
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        repeated_idx = np.repeat(text_idx, _CHUNKS_PER_TEXT)
        grads = network.gradient(
            chunks[offsets[repeated_idx] + rng.integers(counts[repeated_idx])],
            labels[text_idx],
        )
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (
                update + _WEIGHT_DECAY * weights * (weights.ndim > 1)
            )
    return network


def _init_network(rng: np.random.Generator, base_rate: float) -> ByteNetwork:
    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    weights = (
        rng.normal(0, 0.1, (PADDING + 1, EMBEDDING_SIZE)),
        rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
        np.zeros(FILTERS),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.log([base_rate / (1 - base_rate)]),
    )
    return ByteNetwork(*(values.astype(np.float32) for values in weights))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
