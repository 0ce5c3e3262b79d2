"""L-BFGS optimizer for objectives where each evaluation runs a Spark job.

Follows Nocedal and Wright, using the same constants as Spark ML's solver so that both take the same steps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 10
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _CURVATURE = 1e-4, 0.9
_MIN_STEP_SIZE = 1e-10
_MIN_GRADIENT_NORM = 1e-8


class _LineSearchPoint(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, weights: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Minimize ``objective`` for up to ``max_iterations`` steps and return the final weights.

    Stops early when the gradient norm or the recent improvement, relative to the loss, is within ``tolerance``.
    """
    loss, gradient = objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], _LOSS_HISTORY_SIZE)
    iteration = 0
    has_failed = False
    min_improvement = tolerance * abs(loss)
    while iteration < max_iterations and max(losses) - loss > min_improvement:
        if np.linalg.norm(gradient) <= max(tolerance * abs(loss), _MIN_GRADIENT_NORM):
            break
        direction = _lbfgs_direction(gradient, history)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        result = _line_search(
            objective,
            weights,
            direction,
            start,
            1.0 if iteration else 1 / np.linalg.norm(direction),
        )
        if result is None or result.length * np.linalg.norm(gradient) < _MIN_STEP_SIZE:
            if has_failed:
                break
            # The curvature estimate may be inaccurate, so reset the history and retry once with steepest descent.
            history.clear()
            has_failed = True
            continue
        new_weights = weights + result.length * direction
        history.appendleft((new_weights - weights, result.gradient - gradient))
        weights = new_weights
        loss = result.loss
        gradient = result.gradient
        losses.append(loss)
        iteration, has_failed = iteration + 1, False
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over (step, gradient delta) pairs, ordered newest first."""
    direction, alphas = -gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[0]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in reversed(history):
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_size: float,
) -> _LineSearchPoint | None:
    """Return a step along ``direction`` that satisfies the strong Wolfe conditions, or None if the search fails."""

    def evaluate(step_size: float) -> _LineSearchPoint:
        loss, gradient = objective(weights + step_size * direction)
        return _LineSearchPoint(step_size, loss, gradient @ direction, gradient)

    def has_sufficient_decrease(trial: _LineSearchPoint) -> bool:
        return trial.loss <= start.loss + _DECREASE * trial.length * start.slope

    def satisfies_curvature(trial: _LineSearchPoint) -> bool:
        return abs(trial.slope) <= _CURVATURE * abs(start.slope)

    def zoom(low: _LineSearchPoint, high: _LineSearchPoint) -> _LineSearchPoint | None:
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            trial = evaluate(
                _cubic_minimum(*sorted((low, high), key=lambda point: point.length))
            )
            if not has_sufficient_decrease(trial) or trial.loss >= low.loss:
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                low, high = trial, (
                    low if trial.slope * (high.length - low.length) >= 0 else high
                )
        return None

    if not start.slope < 0:
        return None
    previous = start
    for attempt in range(_MAX_LINE_SEARCH_STEPS):
        trial = evaluate(step_size)
        if not np.isfinite(trial.loss):
            step_size /= 2
        elif not has_sufficient_decrease(trial) or (
            attempt and trial.loss >= previous.loss
        ):
            return zoom(previous, trial)
        elif satisfies_curvature(trial):
            return trial
        elif trial.slope >= 0:
            return zoom(trial, previous)
        else:
            previous, step_size = trial, 1.5 * step_size
    return None


def _cubic_minimum(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic interpolant, clipped to at least 10% of the interval from either endpoint."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    minimizer = right.length - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(minimizer, left.length + 0.1 * width, left.length + 0.9 * width)
