"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, max pooling.

Each word is a row of hashes, such as its own and that of its stem. Its vector concatenates their embeddings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillsight.llm.adam import Adam
from tillsight.llm.arrays import counts_to_offsets, concat_ranges

BLOCK_WORDS = 1 << 13
BATCH_TEXTS = 32
LEARNING_RATE, EMBEDDING_RATE = 0.01, 0.05
# Words in fewer training texts keep the zero vector, since the model could only overfit to them.
MIN_DOC_FREQUENCY = 3
# About one word in a hundred thousand reaches this log-likelihood ratio by chance.
LIKELIHOOD_RATIO_THRESHOLD = 10


class Architecture(NamedTuple):
    """Hyperparameters that set the model's layer sizes."""

    hashes_per_word: int
    n_buckets: int = 1 << 22
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8


class TextCnn(NamedTuple):
    """A text CNN. Only the hash ``buckets`` seen in training have embeddings; row 0 is for the rest and for padding.

    ``filters`` is indexed by filter, hash in the window and dimension. A narrow filter is zero beyond its width.
    Output weights are non-negative, so benign text cannot outweigh a passage that activates a filter.
    """

    n_buckets: int
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score whole texts, given as word hashes, in blocks to bound memory use."""
        windows, offsets = self._windows(self._rows(hashes), offsets)
        pooled = np.zeros((len(self.filters), len(offsets) - 1), np.float32)
        for start in range(0, len(windows), BLOCK_WORDS):
            feature_maps = self._responses(windows[start : start + BLOCK_WORDS])
            text_start = np.searchsorted(offsets, start, "right") - 1
            text_stop = np.searchsorted(offsets, start + feature_maps.shape[1])
            block_max = np.maximum.reduceat(
                feature_maps,
                np.maximum(offsets[text_start:text_stop] - start, 0),
                axis=1,
            )
            pooled[:, text_start:text_stop] = np.maximum(
                pooled[:, text_start:text_stop], block_max
            )
        return self._output(pooled.T)[1]

    def gradients(
        self, token_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Compute mean log loss gradients for the dense layers and the embedding rows selected by max pooling."""
        windows, offsets = self._windows(token_ids, offsets)
        feature_maps = self._responses(windows)
        pooled_ids = windows[
            np.stack(
                [
                    start + feature_maps[:, start:end].argmax(1)
                    for start, end in pairwise(offsets)
                ]
            )
        ]
        inputs = self.embeddings[pooled_ids]
        features, probabilities = self._output(
            np.einsum("tfwd,fwd->tf", inputs, self.filters)
        )
        d_logits = (probabilities - labels) / len(labels)
        d_pooled = d_logits[:, None] * self.weights * (features > 0)
        dense_grads = [
            np.einsum("tf,tfwd->fwd", d_pooled, inputs),
            d_pooled.sum(0),
            d_logits @ features,
            d_logits.sum(),
        ]
        return dense_grads, pooled_ids, d_pooled[:, :, None, None] * self.filters

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        bucket_to_row = np.zeros(self.n_buckets, np.int32)
        bucket_to_row[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return bucket_to_row[hashes % self.n_buckets]

    def _windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text on both sides and return its windows. The first is all padding, so empty texts have windows."""
        hashes_per_word = token_ids.shape[1]
        counts = np.diff(offsets)
        width = self.filters.shape[1] // hashes_per_word
        offsets = counts_to_offsets(counts + width)
        padded = np.zeros((offsets[-1] + width, hashes_per_word), np.int32)
        padded[concat_ranges(offsets[:-1] + width, counts)] = token_ids
        return (
            sliding_window_view(padded.ravel(), width * hashes_per_word)[
                :-1:hashes_per_word
            ],
            offsets,
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(windows, 0).reshape(len(windows), -1)
        return self.filters.reshape(len(self.filters), -1) @ vectors.T

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0).astype(np.float64)
        return features, (1 + np.tanh((features @ self.weights + self.bias) / 2)) / 2

    @classmethod
    def train(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        config: Architecture,
        steps: int,
        seed: int,
    ) -> TextCnn:
        """Fit a model to texts given as word hashes. If either class is missing, it predicts the base rate."""
        rng = np.random.default_rng(seed)
        buckets, association_scores = _word_label_association(
            texts, labels, config.n_buckets
        )
        embeddings = np.zeros((len(buckets) + 1, config.dimensions), np.float32)
        embeddings[1:, 0] = association_scores
        filter_sizes = (
            np.repeat(config.widths, config.filters_per_width) * config.hashes_per_word
        )
        filter_mask = (np.arange(filter_sizes.max()) < filter_sizes[:, None])[..., None]
        filters = (
            rng.normal(
                0, 0.3, (len(filter_sizes), filter_sizes.max(), config.dimensions)
            ).astype(np.float32)
            * filter_mask
        )
        filters[..., 0] = np.abs(filters[..., 0])
        filter_biases = np.zeros(len(filters), np.float32)
        weights = np.full(len(filters), 0.1, np.float32)
        bias = np.array(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
        model = cls(
            config.n_buckets, buckets, embeddings, filters, filter_biases, weights, bias
        )
        if labels.sum() in (0, len(labels)):
            return model

        token_ids = model._rows(np.concatenate(texts))
        offsets = counts_to_offsets([len(text) for text in texts])
        optimiser = Adam([filters, filter_biases, weights, bias], LEARNING_RATE, steps)
        for batch in rng.integers(len(texts), size=(steps, BATCH_TEXTS)):
            counts = np.diff(offsets)[batch]
            batch_ids = token_ids[concat_ranges(offsets[batch], counts)]
            dense_grads, pooled_ids, sparse_grads = model.gradients(
                batch_ids, counts_to_offsets(counts), labels[batch]
            )
            optimiser.step([dense_grads[0] * filter_mask, *dense_grads[1:]])
            weights.clip(0, None, weights)
            np.subtract.at(
                embeddings,
                pooled_ids[pooled_ids > 0],
                EMBEDDING_RATE * sparse_grads[pooled_ids > 0],
            )
        return model


def _word_label_association(
    texts: Sequence[np.ndarray], labels: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return frequent buckets and their share of positive texts, shrunk unless significant (Dunning, 1993).

    Initialising one embedding dimension with this score lets max pooling find the predictive words among
    hundreds of others even when there are few labels.
    """
    doc_freq, positive_freq = np.zeros((2, n_buckets), np.int32)
    for text, label in zip(texts, labels):
        # Fancy-index assignment increments a bucket once, even if it occurs repeatedly in the text.
        doc_freq[text % n_buckets] += 1
        positive_freq[text % n_buckets] += int(label)
    buckets = np.flatnonzero(doc_freq >= MIN_DOC_FREQUENCY)
    doc_freq, positive_freq = doc_freq[buckets], positive_freq[buckets]
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (doc_freq * prior))
        for count, prior in (
            (positive_freq, base_rate),
            (doc_freq - positive_freq, 1 - base_rate),
        )
    )
    significance = (positive_freq > doc_freq * base_rate) * (
        log_likelihood_ratio / LIKELIHOOD_RATIO_THRESHOLD
    ) ** 4
    return buckets, positive_freq / doc_freq * significance / (1 + significance)
