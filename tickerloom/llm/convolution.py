"""A small convolutional text classifier (Kim, 2014) on hashed word embeddings.

Each word is looked up in several hash tables to reduce the impact of collisions. Its prefix is
looked up in the same number of tables, so inflected forms share features. Convolution filters of
several widths are applied to the embedded text, followed by max pooling and a logistic layer.

Max pooling propagates gradients to only a few words of a long text, so training from a random
initialisation would rarely find the discriminative words. One dimension of each table is therefore
initialised from the probability that its words indicate label 1 (Li et al., EMNLP 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import sizes_to_offsets, mix64
from tickerloom.llm.frames import CHUNK_BYTES, rebatch
from tickerloom.llm.samples import LabelledSample, sigmoid
from tickerloom.llm.words import TextBuffer, hash_byte_ranges

_NUM_HASH_TABLES = 4
_STEM_BYTES = 6
# Number of positions convolved at a time, regardless of text length.
_CHUNK_SIZE = 2**13
# The prior odds that a word is an indicator of label 1, and the frequency of an indicator in
# label 0 texts relative to a neutral word.
_MARKER_ODDS, _MARKER_STRAYS = 1e-4, 0.05
_EVIDENCE_SCALE = 3


class NetworkSettings(NamedTuple):
    """Network architecture and training hyperparameters."""

    table_bits: int = 18
    table_width: int = 2
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.5
    word_dropout: float = 0.05
    seed: int = 0


class TextNetwork:
    """The classifier's weights. Row 0 of ``embeddings`` is reserved for padding and stays zero."""

    def __init__(self, settings: NetworkSettings, prior: float):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self.span = max(settings.filter_widths)
        n_embeddings = 1 + (_NUM_HASH_TABLES << settings.table_bits)
        self.embeddings = np.zeros((n_embeddings, settings.table_width), np.float32)
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        shape = len(widths), self.span, _NUM_HASH_TABLES, settings.table_width
        # All filters are stored at the maximum width; narrower ones have unused positions masked.
        mask = np.broadcast_to(
            (np.arange(self.span) < widths[:, None])[..., None, None], shape
        )
        filters = rng.normal(0, 0.1, shape)
        filters[:, 0, :, 0] += 1 / _NUM_HASH_TABLES
        self.mask = mask.reshape(len(widths), -1).astype(np.float32)
        self.filters = filters.reshape(self.mask.shape).astype(np.float32) * self.mask
        self.biases = -rng.uniform(0, 1, len(widths)).astype(np.float32)
        self.output = np.full(len(widths), 0.1, np.float32)
        self.intercept = np.array([np.log(prior / (1 - prior))], np.float32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of all words, padded after each text, and text offsets."""
        words = TextBuffer.lower_case(column).letter_words()
        stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
        hashes = mix64(words.hashes()), mix64(
            hash_byte_ranges(words.texts.data, words.starts, stem_ends)
        )
        bits = self.settings.table_bits
        buckets = np.column_stack(hashes).view(np.uint32) >> (32 - bits)
        indices = buckets.view(np.int32) + (
            1 + (np.arange(_NUM_HASH_TABLES, dtype=np.int32) << bits)
        )
        padded = np.zeros(
            (len(indices) + self.span * len(column), _NUM_HASH_TABLES), np.int32
        )
        padded[np.arange(len(indices)) + self.span * words.rows()] = indices
        return padded, sizes_to_offsets(words.counts + self.span)

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        indices, offsets = self.encode(column)
        pooled = np.full((len(self.filters), len(column)), -np.inf, np.float32)
        for start in range(0, len(indices) - self.span + 1, _CHUNK_SIZE):
            responses = self.responses(
                indices[start : start + _CHUNK_SIZE + self.span - 1]
            )
            first, last = np.searchsorted(
                offsets, [start, start + responses.shape[1] - 1], "right"
            )
            text_slice = slice(first - 1, last)
            chunk_max = np.maximum.reduceat(
                responses, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        activations = np.maximum(pooled.T.astype(np.float64) + self.biases, 0)
        return sigmoid((activations * self.output).sum(axis=1) + self.intercept)

    def responses(self, indices: np.ndarray) -> np.ndarray:
        """Compute each filter's response to each window. Windows starting on padding give 0."""
        embedded = self.embeddings.take(indices, axis=0).reshape(len(indices), -1)
        n_windows = len(indices) - self.span + 1
        windows = np.hstack(
            [embedded[shift : shift + n_windows] for shift in range(self.span)]
        )
        windows[indices[:n_windows, 0] == 0] = 0
        return self.filters @ windows.T

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute log loss gradients for ``dense_weights`` and the affected ``embeddings`` rows."""
        indices = np.stack([self._strongest_windows(text) for text in texts])
        windows = self.embeddings[indices].reshape(len(texts), *self.filters.shape)
        activations = np.maximum((windows * self.filters).sum(axis=2) + self.biases, 0)
        errors = (sigmoid(activations @ self.output + self.intercept) - labels) / len(
            texts
        )
        pooled_grads = errors[:, None] * self.output * (activations > 0)
        filter_grads = np.einsum("tf,tfw->fw", pooled_grads, windows) * self.mask
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            errors @ activations,
            errors.sum(keepdims=True),
        ]
        return (
            dense_grads,
            indices.ravel(),
            (pooled_grads[:, :, None] * self.filters).reshape(indices.size, -1),
        )

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.biases, self.output, self.intercept]

    def _strongest_windows(self, text: np.ndarray) -> np.ndarray:
        """Return the embedding indices of the window that max pooling selects for each filter."""
        running_max = np.full(len(self.filters), -np.inf)
        positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(text) - self.span + 1, _CHUNK_SIZE):
            responses = self.responses(
                text[start : start + _CHUNK_SIZE + self.span - 1]
            )
            chunk_argmax = responses.argmax(axis=1)
            chunk_max = responses[np.arange(len(chunk_argmax)), chunk_argmax]
            positions = np.where(
                chunk_max > running_max, start + chunk_argmax, positions
            )
            running_max = np.maximum(running_max, chunk_max)
        return text[positions[:, None] + np.arange(self.span)]


def train_network(sample: LabelledSample, settings: NetworkSettings) -> TextNetwork:
    """Train on mini-batches, using Adam for the dense weights and SGD for the embeddings."""
    network = TextNetwork(settings, sample.prior)
    rng = np.random.default_rng(settings.seed)
    if len(set(sample.labels)) < 2:
        return network
    texts = []
    for chunk in rebatch(
        [pa.record_batch({"text": sample.texts})], "text", CHUNK_BYTES
    ):
        indices, offsets = network.encode(chunk["text"])
        texts += np.split(indices, offsets[1:-1])
    indicator_probs = _estimate_indicator_probabilities(
        texts, sample.labels, len(network.embeddings)
    )
    network.embeddings[1:, 0] = _EVIDENCE_SCALE * indicator_probs[1:]

    n_steps = max(
        settings.min_steps, settings.epochs * len(texts) // settings.batch_size
    )
    moments = [np.zeros((2, *weights.shape)) for weights in network.dense_weights]
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(texts), size=settings.batch_size)
        batch = [
            _apply_word_dropout(texts[i], settings.word_dropout, rng)
            for i in batch_indices
        ]
        dense_grads, indices, embedding_grads = network.gradients(
            batch, sample.labels[batch_indices]
        )
        decay = 1 - (step - 1) / n_steps
        for weights, gradient, (mean, mean_square) in zip(
            network.dense_weights, dense_grads, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            direction = (
                mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8)
            )
            weights -= settings.learning_rate * decay * direction
        np.subtract.at(
            network.embeddings,
            indices,
            settings.embedding_rate * decay * embedding_grads,
        )
        network.embeddings[0] = 0
    return network


def _apply_word_dropout(
    text: np.ndarray, rate: float, rng: np.random.Generator
) -> np.ndarray:
    return text[(rng.random(len(text)) >= rate) | (text[:, 0] == 0)]


def _estimate_indicator_probabilities(
    texts: Sequence[np.ndarray], labels: np.ndarray, n_embeddings: int
) -> np.ndarray:
    """Estimate the probability that each embedding row is a label 1 indicator, not a neutral word.

    A neutral word occurs in label 1 texts in proportion to their share of all words, while an
    indicator occurs almost only there. The prior is low, so rare words remain uncertain.
    """
    counts = np.zeros((2, n_embeddings))
    for text, label in zip(texts, labels):
        counts[label, text.ravel()] += 1
    base_rates = counts.sum(axis=1) / counts.sum()
    noise_rate = _MARKER_STRAYS * base_rates[0]
    return sigmoid(
        np.log([noise_rate, 1 - noise_rate] / base_rates) @ counts
        + np.log(_MARKER_ODDS)
    )
