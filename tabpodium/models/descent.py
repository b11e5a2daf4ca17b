"""Batched loss minimisation, where all fits share one pass over the data per evaluation.

The steps match MLlib's L-BFGS, so an iteration limit means the same in both. Each optimiser is a
generator that yields the next point to evaluate and receives its loss and gradient.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np

# Maximum number of weights, across all fits in a pass, that a task receives and returns gradients for.
MAX_WEIGHTS = 100_000

# The tolerance is relative because the initial loss is already tiny for a rare class.
TOLERANCE = 1e-6
GRADIENT_TOLERANCE = 1e-8
STEP_HISTORY_SIZE = 10
LOSS_HISTORY_SIZE = 20
MAX_LINE_SEARCH_TRIALS = 20
MIN_STEP_SIZE = 1e-10
# Strong Wolfe condition constants: sufficient decrease (c1) and curvature (c2).
DECREASE, CURVATURE = 1e-4, 0.9

LossAndGradient = tuple[float, np.ndarray]
# Yields trial points and returns (update, new loss, new gradient), or None on failure.
Step = Generator[
    np.ndarray, LossAndGradient, tuple[np.ndarray, float, np.ndarray] | None
]


class _Trial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise_jointly(
    initial_points: Sequence[np.ndarray],
    max_iters: Sequence[int],
    evaluate: Callable[[list[int], np.ndarray], Sequence[LossAndGradient]],
    smooth: bool = True,
) -> list[list[np.ndarray]]:
    """Return each fit's initial point and iterates, up to convergence or its iteration limit.

    ``evaluate`` receives the indices of the active fits and one point for each. If the loss is
    not ``smooth``, OWL-QN steps are used, as in MLlib's LinearSVC.
    """
    paths = [[point] for point in initial_points]
    step_fn = _lbfgs_step if smooth else _owlqn_step
    optimisers = [
        _run_descent(path, max_iter, step_fn)
        for path, max_iter in zip(paths, max_iters, strict=True)
    ]
    pending = {
        fit: next(optimiser)
        for fit, optimiser in enumerate(optimisers)
        if max_iters[fit]
    }
    while pending:
        active_fits = list(pending)
        results = zip(
            active_fits,
            evaluate(active_fits, np.array(list(pending.values()))),
            strict=True,
        )
        pending = {fit: optimisers[fit].send(result) for fit, result in results}
        pending = {fit: point for fit, point in pending.items() if point is not None}
    return paths


def _run_descent(
    path: list[np.ndarray], max_iter: int, step_fn: Callable[..., Step]
) -> Generator[np.ndarray | None, LossAndGradient, None]:
    """Minimise one loss, appending each iterate to ``path``. Yield None when finished."""
    loss, gradient = yield path[0]
    step_history = deque(maxlen=STEP_HISTORY_SIZE)
    loss_history = deque([np.inf], LOSS_HISTORY_SIZE)
    min_improvement = TOLERANCE * loss
    while len(path) <= max_iter and max(loss_history) - loss > min_improvement:
        if np.linalg.norm(gradient) <= max(TOLERANCE * loss, GRADIENT_TOLERANCE):
            break
        direction = _lbfgs_direction(gradient, step_history)
        result = yield from step_fn(
            path[-1], direction, loss, gradient, is_first=len(path) == 1
        )
        if result:
            update, loss, new_gradient = result
            step_history.append((update, new_gradient - gradient))
            path.append(path[-1] + update)
            gradient = new_gradient
            loss_history.append(loss)
        elif step_history:
            step_history.clear()
        else:
            break
    yield None


def _lbfgs_direction(
    gradient: np.ndarray, step_history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(step_history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if step_history:
        step, grad_delta = step_history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in step_history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _lbfgs_step(
    point: np.ndarray,
    direction: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    is_first: bool,
) -> Step:
    step_size = 1 / np.linalg.norm(direction) if is_first else 1.0
    initial = _Trial(0.0, loss, gradient @ direction, gradient)
    accepted = yield from _line_search(point, direction, initial, step_size)
    return accepted and (accepted.length * direction, accepted.loss, accepted.gradient)


def _owlqn_step(
    point: np.ndarray,
    direction: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    is_first: bool,
) -> Step:
    """Take an OWL-QN step, where each weight moves only against its gradient and cannot cross zero.

    Falls back to the last trial if none satisfies the Wolfe conditions.
    """
    if not np.isfinite(direction).all():
        return None
    direction = np.where(direction * gradient < 0, direction, 0)
    orthant = np.sign(np.where(point != 0, point, -gradient))
    slope = gradient @ direction
    step_size, shrink_factor = (
        (0.5 / np.linalg.norm(gradient), 0.1) if is_first else (1.0, 0.5)
    )
    step_size *= shrink_factor
    for _ in range(MAX_LINE_SEARCH_TRIALS - 1):
        update = np.where(
            np.sign(point + step_size * direction) == orthant,
            step_size * direction,
            -point,
        )
        new_loss, new_gradient = yield point + update
        if (
            new_loss > loss + DECREASE * step_size * slope
            or new_gradient @ direction > -CURVATURE * slope
        ):
            step_size *= shrink_factor
        elif new_gradient @ direction < CURVATURE * slope:
            step_size *= 2.1
        else:
            break
        if not MIN_STEP_SIZE <= step_size <= 1 / MIN_STEP_SIZE:
            return None
    return update, new_loss, new_gradient


def _line_search(
    point: np.ndarray, direction: np.ndarray, initial: _Trial, step_size: float
) -> Generator[np.ndarray, LossAndGradient, _Trial | None]:
    """Run a strong Wolfe line search: bracket an acceptable step size, then narrow the interval."""
    best, bound = initial, None
    for _ in range(MAX_LINE_SEARCH_TRIALS):
        loss, gradient = yield point + step_size * direction
        trial = _Trial(step_size, loss, gradient @ direction, gradient)
        if not np.isfinite(loss):
            step_size /= 2
            continue
        if (
            loss > initial.loss + DECREASE * step_size * initial.slope
            or loss >= best.loss
        ):
            bound = trial
        elif abs(trial.slope) <= CURVATURE * abs(initial.slope):
            return trial
        else:
            if trial.slope * (bound.length - best.length if bound else 1) >= 0:
                bound = best
            best = trial
        step_size = _interpolate_cubic(best, bound) if bound else 1.5 * step_size
    return None


def _interpolate_cubic(*endpoints: _Trial) -> float:
    """Return the minimiser of the cubic through two trials, clipped away from both endpoints."""
    low, high = sorted(endpoints, key=lambda trial: trial.length)
    span = high.length - low.length
    with np.errstate(all="ignore"):
        d1 = low.slope + high.slope - 3 * (high.loss - low.loss) / span
        d2 = np.sqrt(d1**2 - low.slope * high.slope)
        fraction = (high.slope + d2 - d1) / (high.slope - low.slope + 2 * d2)
    return high.length - span * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
