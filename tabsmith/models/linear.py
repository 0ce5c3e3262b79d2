"""Linear models fitted from moments, so a single scan supports every penalty and fold."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tabsmith.stats.moments import Moments, merged


@dataclass(frozen=True)
class FoldMetrics:
    """Validation metrics for one fold. The metrics are None if there are no other folds to train on."""

    rows: int
    r2: float | None = None
    rmse: float | None = None


def fit_ridge_weights(
    seen: Moments, penalty: float, num_outputs: int = 1
) -> np.ndarray:
    """Fit a ridge regression of the last ``num_outputs`` columns on the others (squared error + L2 ``penalty``).

    Both terms are sums, not means. Returns one row per output: the weights followed by the intercept.
    """
    num_features = len(seen.mean) - num_outputs
    # Eigendecomposition keeps the solution stable for large-magnitude, nearly collinear features.
    eigenvalues, eigenvectors = np.linalg.eigh(
        seen.scatter[:num_features, :num_features]
    )
    projected = eigenvectors.T @ seen.scatter[:num_features, num_features:]
    weights = eigenvectors @ (
        projected / (np.maximum(eigenvalues, 0.0) + penalty)[:, None]
    )
    return np.column_stack(
        [weights.T, seen.mean[num_features:] - seen.mean[:num_features] @ weights]
    )


def evaluate_linear_fit(seen: Moments, weights: np.ndarray) -> FoldMetrics:
    """Compute a linear model's R2 and RMSE from moments whose last column is the target."""
    residual_coefs = np.append(weights[:-1], -1.0)
    bias = residual_coefs @ seen.mean + weights[-1]
    squared_error = max(
        float(residual_coefs @ seen.scatter @ residual_coefs + seen.count * bias**2),
        0.0,
    )
    total_sum_squares = float(seen.scatter[-1, -1])
    return FoldMetrics(
        seen.count,
        1 - squared_error / total_sum_squares if total_sum_squares else None,
        math.sqrt(squared_error / seen.count),
    )


def cross_validate_ridge(
    folds: Mapping[int, Moments], penalty: float
) -> dict[int, FoldMetrics]:
    """Evaluate each fold with a ridge model fitted on the remaining folds."""
    metrics = {}
    for fold, validation_moments in folds.items():
        train_moments = merged(folds, without=fold)
        if train_moments:
            metrics[fold] = evaluate_linear_fit(
                validation_moments, fit_ridge_weights(train_moments, penalty)[0]
            )
        else:
            metrics[fold] = FoldMetrics(validation_moments.count)
    return metrics


def lasso_weights(seen: Moments, iterations: int = 200) -> np.ndarray:
    """Fit one output like :func:`fit_ridge_weights`, but with a noise-scaled L1 penalty that zeroes weak features."""
    num_features = len(seen.mean) - 1
    gram = seen.scatter[:num_features, :num_features]
    xty = seen.scatter[:num_features, num_features]
    initial_weights = fit_ridge_weights(seen, 1.0)[0]
    noise_std = evaluate_linear_fit(seen, initial_weights).rmse * math.sqrt(
        seen.count / max(seen.count - num_features, 1)
    )
    penalty = noise_std * np.sqrt(np.diag(gram))
    step_size = 1 / (np.linalg.eigvalsh(gram).max(initial=0.0) + 1.0)
    weights = initial_weights[:-1]
    for _ in range(iterations):
        updated = weights + step_size * (xty - gram @ weights)
        weights, prev_weights = (
            np.sign(updated) * np.maximum(np.abs(updated) - step_size * penalty, 0.0),
            weights,
        )
        if np.abs(weights - prev_weights).sum() <= 1e-4 * np.abs(weights).sum():
            break
    return np.append(
        weights, seen.mean[num_features] - seen.mean[:num_features] @ weights
    )[None]
