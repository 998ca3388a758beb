"""A byte-level convolutional quality classifier that needs no tokenizer or word lists.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved with learned filters and
max-pooled, and a hidden layer maps the pooled features to a logit. The text's probability is the sigmoid of the
length-weighted mean of its chunk logits.

Max-pooling discards occurrence counts, so each byte has a second embedding that marks locally repeated text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from tieweave.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_row_indices,
    concat_ranges,
    sigmoid,
)
from tieweave.llm.descent import optimize_adam, noisy_loss_gradient, prior_logit
from tieweave.llm.samples import draw_sample, select_labelled_texts
from tieweave.llm.workers import map_texts

MIN_QUALITY = 0.3

CHUNK_BYTES, CHUNK_STRIDE = 256, 240
EMBEDDING_SIZE = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 16

_PADDING_ID = 256
_NUM_SYMBOLS = 2 * (_PADDING_ID + 1)
_MAX_REPEAT_PERIOD = 24
_CHUNKS_PER_BATCH = 24
_TEXTS_PER_STEP = 48
_SHORTENED_PER_STEP = 4
_CHUNKS_PER_TEXT = 3


class ByteNetwork(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        data, offsets = get_bytes_and_offsets(texts)
        chunk_counts = (
            1
            + np.maximum(np.diff(offsets) - CHUNK_BYTES + CHUNK_STRIDE - 1, 0)
            // CHUNK_STRIDE
        )
        rows = lengths_to_row_indices(chunk_counts)
        starts, ends = (
            offsets[rows] + concat_ranges(0, chunk_counts) * CHUNK_STRIDE,
            offsets[rows + 1],
        )
        weights = np.clip(ends - starts, 1, CHUNK_BYTES)
        # Shift the last chunk back so that it is full length, like the chunks seen in training.
        starts = np.maximum(np.minimum(starts, ends - CHUNK_BYTES), offsets[rows])
        batches = (
            slice(i, i + _CHUNKS_PER_BATCH)
            for i in range(0, len(rows), _CHUNKS_PER_BATCH)
        )
        pooled = [
            self._convolve(_extract_windows(data, starts[batch], ends[batch])).max(
                axis=0
            )
            for batch in batches
        ]
        logits = self._activate(np.concatenate(pooled)) @ self.output + self.output_bias
        return sigmoid(np.bincount(rows, logits * weights) / np.bincount(rows, weights))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean loss. Each label must have the same number of consecutive chunks."""
        feature_maps = self._convolve(windows)
        pooled = feature_maps.max(axis=0)
        activations = self._activate(pooled)
        logits = (activations @ self.output + self.output_bias).reshape(len(labels), -1)

        grad_logits = (
            np.repeat(noisy_loss_gradient(logits.mean(axis=1), labels), logits.shape[1])
            / logits.size
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max-pooling propagates the gradient only to each filter's argmax window.
        max_windows = windows[
            feature_maps.argmax(axis=0), np.arange(len(pooled))[:, None]
        ]
        grad_filters = np.einsum(
            "cfi,cf->if",
            self.embedding[max_windows].reshape(*pooled.shape, -1),
            grad_pooled,
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(max_windows.ravel(), column, _NUM_SYMBOLS)
                for column in grad_inputs.T
            ],
            axis=1,
        )
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(),
        )

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*windows.shape[:2], FILTERS)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def train_quality(
    examples: DataFrame,
    text: str = "text",
    label: str = "quality",
    max_examples: int = 8000,
    max_bytes: int = 32 * 2**20,
    steps: int = 500,
) -> ByteNetwork:
    """Fit the network on a sample of at most ``max_examples`` labelled rows and ``max_bytes`` of text.

    Rows without a label of 0 or 1 are ignored. If either class is missing, the network predicts the smoothed
    positive rate for every text, which is 0.5 when there are no examples.
    """
    return fit_network(
        *draw_sample(
            select_labelled_texts(examples, text, label), max_examples, max_bytes
        ),
        steps,
    )


def quality_score(network: ByteNetwork, text: Column | str = "text") -> Column:
    """Return a column with the probability that each text is high quality.

    Texts are never truncated. Null is treated as an empty text and scored as one chunk of padding.
    Identical texts get identical scores.
    """
    return map_texts(
        lambda texts: pa.array(network.probabilities(texts)), text, "double"
    )


def filter_by_quality(
    docs: DataFrame,
    network: ByteNetwork,
    text: str = "text",
    minimum: float = MIN_QUALITY,
) -> DataFrame:
    """Keep rows with a quality score of at least ``minimum``, preserving duplicates and the schema."""
    return docs.filter(quality_score(network, text) >= minimum)


def fit_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train the network with Adam, estimating each text's mean logit from a few random chunks per step."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng, prior_logit(labels))
    if len(np.unique(labels)) < 2:
        return network
    data, offsets = get_bytes_and_offsets(texts)

    def compute_gradients() -> ByteNetwork:
        batch_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        text_starts = np.repeat(offsets[batch_idx], _CHUNKS_PER_TEXT)
        ends = np.repeat(offsets[batch_idx + 1], _CHUNKS_PER_TEXT)
        starts = rng.integers(
            text_starts, np.maximum(ends - CHUNK_BYTES, text_starts), endpoint=True
        )
        # Very short texts are too rare to learn from, so truncate some chunks to simulate them.
        lengths = np.repeat(
            CHUNK_BYTES ** rng.random(_SHORTENED_PER_STEP), _CHUNKS_PER_TEXT
        ).astype(int)
        ends[: len(lengths)] = np.minimum(
            ends[: len(lengths)], starts[: len(lengths)] + lengths
        )
        return network.gradients(
            _extract_windows(data, starts, ends), labels[batch_idx]
        )

    optimize_adam(network, compute_gradients, steps, rate=0.01)
    return network


def _init_network(rng: np.random.Generator, initial_bias: float) -> ByteNetwork:
    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS))
    weights = ByteNetwork(
        embedding=rng.normal(0, 0.3, (_NUM_SYMBOLS, EMBEDDING_SIZE)),
        filters=rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
        # Max-pooled features are all positive, so zero-centre each unit's weights to avoid initial saturation.
        hidden=hidden - hidden.mean(axis=0),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.array(initial_bias),
    )
    return ByteNetwork(*(values.astype(np.float32) for values in weights))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the convolution windows, indexed by position and chunk. Chunks are padded past the end of the text."""
    positions = np.arange(CHUNK_BYTES)[:, None] + starts
    chunks = np.where(
        positions < ends,
        data.take(positions, mode="clip") if len(data) else 0,
        np.uint16(_PADDING_ID),
    )
    return sliding_window_view(
        (2 * chunks + _detect_repeats(chunks)).astype(np.intp), FILTER_WIDTH, axis=0
    )


def _detect_repeats(chunks: np.ndarray) -> np.ndarray:
    """Flag positions whose trailing 16 bytes also occur up to ``_MAX_REPEAT_PERIOD`` bytes earlier in the chunk."""
    hashes = chunks.astype(np.uint32)
    for width in (1, 2, 4, 8):
        hashes = (
            hashes[:-width] * np.uint32(pow(_PADDING_ID + 7, width, 2**32))
            + hashes[width:]
        )
    is_repeat = np.zeros(chunks.shape, bool)
    for period in range(1, _MAX_REPEAT_PERIOD + 1):
        is_repeat[period - len(hashes) :] |= hashes[period:] == hashes[:-period]
    return is_repeat
