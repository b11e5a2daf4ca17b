"""A byte-level CNN classifier: embedding, convolution, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tabpodium.llm.kernels.learning import Adam, log_softmax
from tabpodium.llm.kernels.ragged import (
    flat_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tabpodium.llm.kernels.words import SPACE

_EMBEDDING_SIZE = 8
_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


class ByteNetwork:
    """Classifies windows of ``window`` bytes using ``num_filters`` filters per width in ``widths``.

    All filters are stored as columns of one matrix, with the narrower ones zero-padded, so a
    batch of windows is convolved in a single matrix multiplication.
    """

    def __init__(
        self,
        classes: int,
        widths: Sequence[int],
        num_filters: int,
        window: int,
        seed: int,
    ) -> None:
        if window < 2 * max(widths):
            raise ValueError(
                "a window must be at least twice as long as the widest filter"
            )
        self.window = window
        self.reach = max(widths)
        self.random = np.random.default_rng(seed)
        taps = np.arange(self.reach).repeat(_EMBEDDING_SIZE)
        self.used_taps = taps[:, None] < np.repeat(widths, num_filters)
        num_features = self.used_taps.shape[1]
        self.embedding = self._noise((256, _EMBEDDING_SIZE), 0.5)
        self.filters = self._noise(self.used_taps.shape, 0.2) * self.used_taps
        self.filter_bias = np.zeros(num_features, np.float32)
        self.output = self._noise((num_features, classes), 0.05)
        self.output_bias = np.zeros(classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> None:
        """Train on random windows of the texts, using class-balanced sampling.

        Half of the windows are truncated so that the network also learns to classify short texts.
        """
        data, offsets = self._padded(texts)
        by_class = np.argsort(labels, kind="stable")
        class_sizes = np.bincount(labels)
        optimiser = Adam(self.weights)
        class_starts = lengths_to_offsets(class_sizes)
        for step in range(steps):
            targets = self.random.integers(len(class_sizes), size=_WINDOWS_PER_BATCH)
            text_idx = by_class[
                class_starts[targets] + self.random.integers(class_sizes[targets])
            ]
            lengths = self.random.integers(
                self.reach, 2 * self.window, _WINDOWS_PER_BATCH
            )
            lengths = np.minimum(
                np.minimum(lengths, self.window),
                offsets[text_idx + 1] - offsets[text_idx],
            )
            starts = self.random.integers(
                offsets[text_idx], offsets[text_idx + 1] - lengths + 1
            )
            gradients = self.gradients(self._windows(data, starts, lengths), targets)
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities as a length-weighted geometric mean over windows.

        Adjacent windows overlap just enough for every filter to be applied at every position.
        """
        data, offsets = self._padded(texts)
        stride = self.window - self.reach + 1
        window_counts = -(-np.diff(offsets) // stride)
        text_idx = lengths_to_run_ids(window_counts)
        starts = offsets[text_idx] + stride * concat_ranges(0, window_counts)
        lengths = np.minimum(offsets[text_idx + 1] - starts, self.window)
        log_prob_sums = np.zeros((len(texts), len(self.output_bias)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            log_probs = self.log_probabilities(
                self._windows(data, starts[batch], lengths[batch])
            )
            np.add.at(log_prob_sums, text_idx[batch], log_probs * lengths[batch, None])
        total_lengths = np.maximum(np.bincount(text_idx, lengths, len(texts)), 1)
        return np.exp(log_softmax(log_prob_sums / total_lengths[:, None]))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class log-probabilities for each byte window."""
        pooled = self._convolve(self._patches(windows)).max(axis=0)
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return log_softmax(hidden @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of the ``weights``."""
        rows = np.arange(len(windows))
        patches = self._patches(windows)
        feature_maps = self._convolve(patches)
        max_idx = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = np.exp(log_softmax(hidden @ self.output + self.output_bias))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = np.einsum(
            "wft,wf->tf", patches[max_idx, rows[:, None]], grad_pooled
        )
        patch_bytes = windows[
            rows[:, None, None], max_idx[:, :, None] + np.arange(self.reach)
        ].ravel()
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return [
            np.column_stack(
                [np.bincount(patch_bytes, column, 256) for column in grad_patches.T]
            ),
            grad_filters * self.used_taps,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _noise(self, shape: tuple[int, ...], scale: float) -> np.ndarray:
        return self.random.normal(0, scale, shape).astype(np.float32)

    def _padded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(texts)
        return np.pad(data, (0, self.window)), offsets

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        windows = sliding_window_view(data, self.window)[starts]
        windows[np.arange(self.window) >= lengths[:, None]] = SPACE
        return windows

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches sized for the widest filter, indexed by (position, window)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return feature_maps.reshape(*patches.shape[:2], -1)
