"""Train many logistic regressions jointly, sharing each pass over one cached copy of the data.

As in MLlib, each is fitted and regularised on standardised features and initialised from the class
priors. With the hinge loss they are support vector machines, which are initialised to zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabpodium.models.base import Folds, Params
from tabpodium.models.blocks import (
    input_blocks,
    register_pickle_by_value,
    iter_slices,
    softmax_loss_and_gradient,
    summed,
)
from tabpodium.models.descent import MAX_WEIGHTS, LossAndGradient, minimise_jointly

DEFAULTS = {"maxIter": 100, "regParam": 0.0}


class _Regression(NamedTuple):
    without: int | None
    target: int | None
    penalty: float


def is_supported(folds: Folds, grid: Sequence[Params]) -> bool:
    """Return whether the grid sets only ``maxIter`` and ``regParam`` and fits in ``MAX_WEIGHTS``."""
    reg_params = {params.get("regParam") for params in grid}
    num_weights = (
        len(reg_params) * (len(folds.sizes) + 1) * folds.classes * (folds.width + 1)
    )
    return num_weights <= MAX_WEIGHTS and all(
        params.keys() <= DEFAULTS.keys() for params in grid
    )


def fit_regressions(
    folds: Folds,
    grid: Sequence[Params],
    left_out: Sequence[int | None],
    targets: Sequence[int] | None,
    hinge: bool = False,
) -> list[list[np.ndarray]]:
    """Fit a weight matrix for each held-out fold and grid point.

    Each matrix row holds the coefficients and the intercept of one score. Each of the ``targets``
    is fitted one-vs-rest; without them the fit is multinomial.
    """
    grid, fit_targets = [DEFAULTS | dict(params) for params in grid], targets or [None]
    max_iters: dict[_Regression, int] = {}
    for params in sorted(grid, key=lambda params: params["maxIter"]):
        for held_out in left_out:
            fits = (
                _Regression(held_out, target, params["regParam"])
                for target in fit_targets
            )
            max_iters |= dict.fromkeys(fits, params["maxIter"])
    with input_blocks(folds) as blocks:
        paths = _fit_weight_paths(blocks, folds, max_iters, hinge)

    def get_weights(held_out: int | None, params: Params) -> np.ndarray:
        target_paths = (
            paths[held_out, target, params["regParam"]] for target in fit_targets
        )
        return np.vstack([path[: params["maxIter"] + 1][-1] for path in target_paths])

    return [[get_weights(held_out, params) for params in grid] for held_out in left_out]


def _fit_weight_paths(
    blocks: RDD, folds: Folds, max_iters: dict[_Regression, int], hinge: bool
) -> dict[_Regression, list]:
    """Return each regression's weights at every iteration, on the original feature scale."""
    fits = list(max_iters)
    shape = (-1, folds.width + 1)
    compute_block_moments = partial(
        _compute_moments, folds.classes, {fit.without for fit in fits}
    )
    moments = blocks.map(compute_block_moments).treeReduce(_merge_moments)
    scalings = {
        held_out: _compute_scaling(*stats) for held_out, stats in moments.items()
    }
    intercepts = [
        (
            np.zeros(1)
            if hinge
            else _initial_intercepts(moments[fit.without][0], fit.target)
        )
        for fit in fits
    ]

    def unscale_weights(fit: _Regression, point: np.ndarray) -> np.ndarray:
        (means, factors), point = scalings[fit.without], point.reshape(shape)
        weights = point[:, :-1] * factors
        return np.column_stack([weights, point[:, -1] - weights @ means])

    def compute_objective(
        fit: _Regression, point: np.ndarray, sums: np.ndarray
    ) -> LossAndGradient:
        (means, factors), sums = scalings[fit.without], sums / folds.training_size(
            fit.without
        )
        weights = point.reshape(shape)[:, :-1]
        gradient = sums[1:].reshape(shape)
        gradient[:, :-1] = (
            gradient[:, :-1] - gradient[:, -1:] * means
        ) * factors + fit.penalty * weights
        return sums[0] + fit.penalty / 2 * (weights**2).sum(), gradient.ravel()

    def evaluate_objectives(
        fit_indices: list[int], points: np.ndarray
    ) -> list[LossAndGradient]:
        active_fits = [fits[fit_idx] for fit_idx in fit_indices]
        weights = np.array(list(map(unscale_weights, active_fits, points)))
        left_out, targets, _ = zip(*active_fits)
        sums = summed(
            blocks, partial(_sum_loss_and_gradient, left_out, targets, weights, hinge)
        )
        return list(map(compute_objective, active_fits, points, sums))

    initial_points = [
        np.pad(intercept[:, None], [(0, 0), (folds.width, 0)]).ravel()
        for intercept in intercepts
    ]
    max_steps = [
        max_iters[fit] if np.isfinite(intercept).all() else 0
        for fit, intercept in zip(fits, intercepts)
    ]
    paths = minimise_jointly(
        initial_points, max_steps, evaluate_objectives, smooth=not hinge
    )
    return {
        fit: [unscale_weights(fit, point) for point in path]
        for fit, path in zip(fits, paths)
    }


def _initial_intercepts(counts: np.ndarray, target: int | None) -> np.ndarray:
    """Return the class priors as log odds. They are infinite, and final, if the label is constant."""
    if target is not None:
        with np.errstate(divide="ignore"):
            return np.log([counts[target] / (counts.sum() - counts[target])])
    if np.count_nonzero(counts) == 1:
        return np.where(counts > 0, np.inf, 0.0)
    return np.log1p(counts) - np.log1p(counts).mean()


def _compute_scaling(counts: np.ndarray, means: np.ndarray, m2: np.ndarray) -> tuple:
    """Return the means and scale factors for standardisation. Constant features get factor 0."""
    stddevs = np.sqrt(m2 / max(counts.sum() - 1, 1))
    return means, np.divide(1, stddevs, out=np.zeros_like(means), where=stddevs > 0)


def _compute_moments(
    classes: int, left_out: set[int | None], block: tuple
) -> dict[int | None, tuple]:
    """Compute a block's class counts, means and sums of squared deviations (M2).

    The result is keyed by held-out fold, with an entry for each training set containing the block.
    """
    fold, labels, columns = block
    # Shift by the first row so that a constant feature has exactly zero variance.
    means = columns[:, 0] + (columns - columns[:, :1]).mean(axis=1)
    moments = (
        np.bincount(labels, minlength=classes),
        means,
        ((columns.T - means) ** 2).sum(axis=0),
    )
    return dict.fromkeys(left_out - {fold}, moments)


def _merge_moments(first: dict, second: dict) -> dict:
    merged = first | second
    for key in first.keys() & second.keys():
        (counts, means, m2), (other_counts, other_means, other_m2) = (
            first[key],
            second[key],
        )
        delta = other_means - means
        other_fraction = other_counts.sum() / (counts + other_counts).sum()
        m2 = m2 + other_m2 + delta**2 * counts.sum() * other_fraction
        merged[key] = counts + other_counts, means + delta * other_fraction, m2
    return merged


def _sum_loss_and_gradient(
    left_out: Sequence[int | None],
    targets: Sequence[int | None],
    weights: np.ndarray,
    hinge: bool,
    block: tuple,
) -> np.ndarray:
    """Return one row per regression: the loss followed by the gradient, summed over a block."""
    fold, all_labels, columns = block
    sums = np.zeros((len(weights), 1 + weights[0].size))
    fit_indices = [
        fit_idx for fit_idx, held_out in enumerate(left_out) if held_out != fold
    ]
    if not fit_indices:
        return sums
    stacked_weights = weights[fit_indices].reshape(-1, len(columns) + 1)
    fit_targets = np.array(targets)[fit_indices, None]
    for labels, inputs in iter_slices(all_labels, columns, 2 * len(stacked_weights)):
        scores = stacked_weights @ inputs
        if targets[0] is None:
            losses, score_gradients = softmax_loss_and_gradient(
                scores.reshape(len(fit_indices), -1, len(labels)), labels
            )
        elif hinge:
            signs = 2.0 * (labels == fit_targets) - 1
            hinge_losses = np.maximum(1 - signs * scores, 0)
            losses = hinge_losses.sum(axis=1)
            score_gradients = -signs * (hinge_losses > 0)
        else:
            binary_labels = (labels == fit_targets).astype(float)
            softplus = np.maximum(scores, 0) + np.log1p(np.exp(-np.abs(scores)))
            losses = (softplus - binary_labels * scores).sum(axis=1)
            score_gradients = np.exp(scores - softplus) - binary_labels
        sums[fit_indices, 0] += losses
        sums[fit_indices, 1:] += (
            score_gradients.reshape(scores.shape) @ inputs.T
        ).reshape(len(fit_indices), -1)
    return sums


register_pickle_by_value(__name__)
