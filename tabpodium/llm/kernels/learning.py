"""Log-softmax and optimizer utilities for the two text classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the natural log of the class probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for (param, first_moment, second_moment), gradient in zip(
            self.state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
