"""A small convolutional text classifier in NumPy (Kim, 2014), using hashed word embeddings.

A word's embedding is the sum of three rows of one embedding table. Two are indexed by hashes of the word, so a single
collision makes two words similar rather than identical. The third is indexed by its prefix, which inflected forms
share. The model applies convolutions of several widths, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from packhouse.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_text_slices,
)
from packhouse.llm.words import between, find_spans, hash_spans

NUM_EMBEDDINGS = 1 << 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6

_STEM_BYTES = 4
_WORDS_PER_BATCH = 1 << 15
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

# Narrow filters are padded to the maximum width; this mask keeps the padding weights at zero.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)

# Number of standard errors subtracted from a word's log odds ratio.
_CONFIDENCE_Z_SCORE = 2.4

_BATCH_SIZE = 32
_MIN_TRAINING_STEPS = 600
_DENSE_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.02


def get_embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return three embedding indices per word, and the text offsets. Each text is right-padded with index 0."""
    data, offsets = from_binary(pc.utf8_lower(texts))
    words = find_spans(
        between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80), offsets
    )
    word_hashes = hash_spans(data, words.starts, words.lengths)
    stem_hashes = hash_spans(data, words.starts, np.minimum(words.lengths, _STEM_BYTES))
    hashes = np.column_stack(
        [word_hashes, word_hashes >> 20, stem_hashes >> 40]
    ).astype(np.uint32)

    word_counts = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(word_counts + _MAX_KERNEL_WIDTH)
    indices = np.zeros((padded_offsets[-1], 3), np.int32)
    indices[concat_ranges(padded_offsets[:-1], word_counts)] = np.maximum(
        hashes % NUM_EMBEDDINGS, 1
    )
    return indices, padded_offsets


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)


def _find_predictive_keys(
    get_keys: Callable[[int], np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys found in multiple positive examples, each with a lower confidence bound on its log odds ratio."""
    positive_keys = [
        np.unique(get_keys(text_index)) for text_index in np.flatnonzero(labels)
    ]
    keys, pos_counts = np.unique(
        np.concatenate([[0, 0], *positive_keys]), return_counts=True
    )
    keys = keys[pos_counts > 1]
    pos_counts = pos_counts[pos_counts > 1] + 0.5
    neg_counts = np.full(len(keys), 0.5)
    for text_keys in map(get_keys, np.flatnonzero(labels == 0)):
        indices = np.searchsorted(keys, text_keys, "right") - 1
        neg_counts[indices[keys[indices] == text_keys]] += 1
    prior = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    return keys, np.log(
        pos_counts / neg_counts
    ) - prior - _CONFIDENCE_Z_SCORE * np.sqrt(1 / pos_counts + 1 / neg_counts)


def _compute_embedding_log_odds(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return each embedding row's highest log odds bound among the words and stems hashed to it, floored at 0."""
    words, word_scores = _find_predictive_keys(
        lambda i: texts[i][:, :2] @ np.array([NUM_EMBEDDINGS, 1]), labels
    )
    stems, stem_scores = _find_predictive_keys(
        lambda i: texts[i][:, 2].astype(np.int64), labels
    )
    log_odds = np.zeros(NUM_EMBEDDINGS)
    for indices, scores in zip(
        (*divmod(words, NUM_EMBEDDINGS), stems), (word_scores, word_scores, stem_scores)
    ):
        np.maximum.at(log_odds, indices, scores)
    return log_odds


@dataclass
class ConvNet:
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int = 3,
        seed: int = 0,
    ) -> ConvNet:
        """Train on texts encoded by ``get_embedding_indices`` and their 0/1 labels. With no data, all scores are low.

        Max pooling backpropagates to only one window per filter, so random embeddings would be slow to learn the few
        predictive words in a long text. One dimension is therefore initialized with each embedding row's log odds.
        """
        rng = np.random.default_rng(seed)
        embeddings = 0.01 * rng.standard_normal(
            (NUM_EMBEDDINGS, EMBEDDING_DIM), np.float32
        )
        embeddings[:, 0] = _compute_embedding_log_odds(texts, labels)
        embeddings[0] = 0
        filters = 0.1 * rng.standard_normal(_KERNEL_MASK.shape, np.float32)
        filters[:, ::EMBEDDING_DIM] = rng.uniform(
            0.1, 0.4, (len(filters), _MAX_KERNEL_WIDTH)
        )
        filter_bias = np.zeros(len(filters), np.float32)
        weights = np.full(len(filters), 0.2, np.float32)
        model = cls(
            embeddings,
            filters * _KERNEL_MASK,
            filter_bias,
            weights,
            np.full(1, -2, np.float32),
        )

        if len(texts):
            effective_epochs = max(
                epochs,
                -(
                    -_MIN_TRAINING_STEPS
                    * _BATCH_SIZE
                    // max(len(texts), 10 * _BATCH_SIZE)
                ),
            )
            order = np.concatenate(
                [rng.permutation(len(texts)) for _ in range(effective_epochs)]
            )
            squared_grad_sums = [np.full_like(param, 1e-3) for param in model._dense()]
            for start in range(0, len(order), _BATCH_SIZE):
                batch = order[start : start + _BATCH_SIZE]
                model._learn(
                    [texts[i] for i in batch], labels[batch], squared_grad_sums
                )
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncation. Nulls are treated as empty."""
        pooled = np.concatenate(
            [
                self._pooled(*get_embedding_indices(batch))
                for batch in iter_text_slices(texts)
            ]
        )
        return _sigmoid((pooled * self.weights).sum(axis=1) + self.bias)

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the mean log loss gradients as (dense gradients, embedding indices, embedding gradients)."""
        indices = np.concatenate(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        windows = self._windows(indices)
        feature_maps = self.filters @ windows.T
        max_positions = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_positions]
            + self.filter_bias,
            0,
        )

        logit_grads = (
            (_sigmoid(pooled @ self.weights + self.bias) - labels) / len(texts)
        ).astype(np.float32)
        conv_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", conv_grads, windows[max_positions]) * _KERNEL_MASK
        )
        embedding_grads = (conv_grads[:, :, None] * self.filters).reshape(
            -1, 1, EMBEDDING_DIM
        )
        word_positions = np.minimum(
            max_positions[:, :, None] + np.arange(_MAX_KERNEL_WIDTH),
            offsets[1:, None, None] - 1,
        )
        return (
            [
                filter_grads,
                conv_grads.sum(axis=0),
                logit_grads @ pooled,
                logit_grads.sum(),
            ],
            indices[word_positions.ravel()],
            embedding_grads,
        )

    def _learn(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        squared_grad_sums: list[np.ndarray],
    ) -> None:
        """Run one training step: AdaGrad on the dense parameters and sparse SGD on the embeddings."""
        dense_grads, indices, embedding_grads = self.gradients(texts, labels)
        for param, grad, squared_grad_sum in zip(
            self._dense(), dense_grads, squared_grad_sums
        ):
            squared_grad_sum += np.square(grad)
            param -= _DENSE_LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        np.subtract.at(self.table, indices, _EMBEDDING_LEARNING_RATE * embedding_grads)
        self.table[0] = 0

    def _pooled(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the max-pooled ReLU activation per text and filter. Very long texts are processed in chunks."""
        pooled = np.zeros((len(offsets) - 1, len(self.filters)), self.table.dtype)
        word_to_text = parent_indices(offsets)
        for start in range(0, len(indices), _WORDS_PER_BATCH):
            windows = self._windows(
                indices[start : start + _WORDS_PER_BATCH + _MAX_KERNEL_WIDTH]
            )[:_WORDS_PER_BATCH]
            text_starts = run_offsets(word_to_text[start : start + _WORDS_PER_BATCH])[
                :-1
            ]
            chunk_maxima = (
                np.maximum.reduceat(self.filters @ windows.T, text_starts, axis=1).T
                + self.filter_bias
            )
            text_indices = word_to_text[start + text_starts]
            pooled[text_indices] = np.maximum(pooled[text_indices], chunk_maxima)
        return pooled

    def _dense(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.weights, self.bias]

    def _windows(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated word embeddings of each sliding window. Windows that start in padding are zero."""
        embeddings = np.zeros(
            (len(indices) + _MAX_KERNEL_WIDTH - 1, EMBEDDING_DIM), self.table.dtype
        )
        for column in indices.T:
            embeddings[: len(indices)] += self.table.take(column, axis=0)
        windows = sliding_window_view(
            embeddings.ravel(), _MAX_KERNEL_WIDTH * EMBEDDING_DIM
        )[::EMBEDDING_DIM].copy()
        windows[indices[:, 0] == 0] = 0
        return windows
