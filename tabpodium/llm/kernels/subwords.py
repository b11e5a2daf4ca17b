"""A text classifier on averaged embeddings of hashed words and subwords (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabpodium.llm.kernels.hashing import GOLDEN_RATIO_64, assign_buckets, mix64
from tabpodium.llm.kernels.learning import log_softmax
from tabpodium.llm.kernels.ragged import (
    factorize_keys,
    even_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from tabpodium.llm.kernels.words import SPACE, Words

_GRAM_LENGTHS = (2, 3, 4)
_LEARNING_RATE = 0.5
_INITIAL_HISTORY = 1e-4
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Features:
    """Embedding row indices for a batch of texts.

    A word's vector is the mean of its own row and those of its character n-grams, computed with a
    space at either end. These are stored once per distinct word, in ``rows`` and ``row_offsets``.
    A text's vector is the mean of its word vectors, one row per bigram, and row 0 (end of text).
    A bigram is hashed by the difference of its word hashes, so all immediate repeats share a row.
    The weight of row 0 in the mean gives the model a signal for text length.
    """

    rows: np.ndarray
    row_offsets: np.ndarray
    words: np.ndarray
    pair_rows: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> Features:
        """Extract features from texts and hash them into rows 1 to ``num_buckets``."""
        words = Words.of(texts)
        hashes = words.hashes()
        next_hashes = np.roll(hashes, -1)
        next_hashes[words.offsets[1:][words.counts > 0] - 1] = 0
        unique_indices, word_ids = factorize_keys(hashes)
        code_points, lengths = _padded_code_points(words, unique_indices)
        remaining = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
        columns = [np.repeat(hashes[unique_indices], lengths)]
        ngram_hashes = code_points
        masks = [remaining == 1]
        for length in range(2, max(_GRAM_LENGTHS) + 1):
            ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + np.roll(
                code_points, 1 - length
            )
            if length in _GRAM_LENGTHS:
                columns.append(mix64(ngram_hashes))
                masks.append(remaining >= length)
        rows = 1 + assign_buckets(
            np.column_stack(columns)[np.column_stack(masks)], num_buckets
        )
        counts = 1 + sum(
            np.maximum(lengths - length + 1, 0) for length in _GRAM_LENGTHS
        )
        pair_rows = 1 + assign_buckets(mix64(next_hashes - hashes), num_buckets)
        return cls(rows, lengths_to_offsets(counts), word_ids, pair_rows, words.offsets)

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Mean-pool ``values``, which holds one scalar per embedding row, for each text."""
        per_word = run_sums(values[self.rows], self.row_offsets) / np.diff(
            self.row_offsets
        )
        totals = run_sums(
            per_word[self.words] + values[self.pair_rows], self.word_offsets
        )
        return (totals + values[0]) / (2 * np.diff(self.word_offsets) + 1)

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct embedding rows of one text and their weights in its mean."""
        span = slice(*self.word_offsets[text_index : text_index + 2])
        starts = self.row_offsets[self.words[span]]
        text_rows = np.append(0, self.pair_rows[span])
        sizes = self.row_offsets[self.words[span] + 1] - starts
        all_rows = np.append(text_rows, self.rows[concat_ranges(starts, sizes)])
        rows, inverse = np.unique(all_rows, return_inverse=True)
        weights = np.bincount(
            inverse, np.append(np.ones(len(text_rows)), np.repeat(1 / sizes, sizes))
        )
        return rows.astype(np.int32), (weights / weights.sum()).astype(np.float32)


def _padded_code_points(
    words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad the selected words with a space on each side and return their code points and lengths."""
    sizes = words.ends[indices] - words.starts[indices] + 2
    data = words.data[concat_ranges(words.starts[indices] - 1, sizes)]
    offsets = lengths_to_offsets(sizes)
    data[offsets[:-1]] = data[offsets[1:] - 1] = SPACE
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    continuations = np.bincount(
        lengths_to_run_ids(sizes)[data >> 6 == 0b10], minlength=len(sizes)
    )
    return code_points.astype(np.uint64), sizes - continuations


class SubwordNetwork:
    """Classifier that computes ``softmax(mean(embeddings[features]) @ output + bias)``."""

    def __init__(
        self, classes: int, num_buckets: int, embedding_dim: int, seed: int
    ) -> None:
        self.buckets = num_buckets
        self.random = np.random.default_rng(seed)
        self.embeddings = np.zeros((num_buckets + 1, embedding_dim), np.float32)
        self.output = self.random.normal(0, 1, (embedding_dim, classes)).astype(
            np.float32
        )
        self.bias = np.zeros(classes, np.float32)

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> None:
        """Train with SGD on one text per step, rounding ``steps`` to whole epochs.

        Feature weights in the mean span orders of magnitude, so each embedding row scales its
        updates by its accumulated squared gradients (AdaGrad).
        """
        bags = []
        for batch in _batch_slices(texts):
            features = Features.of(texts[batch], self.buckets)
            bags += map(features.bag, range(batch.stop - batch.start))
        accumulator = np.full(len(self.embeddings), _INITIAL_HISTORY, np.float32)
        epochs = max(round(steps / max(len(bags), 1)), 1)
        order = [
            index for _ in range(epochs) for index in self.random.permutation(len(bags))
        ]
        for step, index in enumerate(order):
            (rows, weights), lr = bags[index], _LEARNING_RATE * (1 - step / len(order))
            vectors = self.embeddings.take(rows, axis=0)
            mean = weights @ vectors
            grad_logits = np.exp(log_softmax(mean @ self.output + self.bias))
            grad_logits[labels[index]] -= 1
            grad_mean = self.output @ grad_logits
            accumulator[rows] = sum_sq = accumulator[rows] + weights**2 * np.mean(
                grad_mean**2
            )
            self.embeddings[rows] = vectors - np.outer(
                lr * weights / np.sqrt(sum_sq), grad_mean
            )
            self.output -= lr * np.outer(mean, grad_logits)
            self.bias -= lr * grad_logits

    def folded(self) -> FoldedNetwork:
        """Return an equivalent model with the output layer multiplied into the embeddings."""
        return FoldedNetwork(self.output.T @ self.embeddings.T, self.bias)


@dataclass(frozen=True)
class FoldedNetwork:
    """Inference-only model that stores each embedding row's contribution to each class logit."""

    row_logits: np.ndarray
    bias: np.ndarray

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return the class probabilities of each text, without truncating it."""
        logits = np.zeros((len(texts), len(self.bias)))
        for batch in _batch_slices(texts):
            features = Features.of(texts[batch], self.row_logits.shape[1] - 1)
            logits[batch] = np.column_stack(
                [features.averages(row) for row in self.row_logits]
            )
        return np.exp(log_softmax(logits + self.bias))


def _batch_slices(texts: pa.Array) -> list[slice]:
    return list(even_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH))
