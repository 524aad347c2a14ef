"""Shared utilities for small models: bounded sampling, L-BFGS and probability calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def lot(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, independent of partitioning."""
    # Pre-filter so that the many partitions of a large table do not each send ``limit`` rows.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(lot(key) < fraction).orderBy(lot(key)).limit(limit)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= tolerance * max(abs(value), 1):
            break
        new_value, new_gradient = objective(params + step)
        while new_value > value + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            new_value, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt scaling).

    Targets are smoothed away from 0 and 1 so the coefficients stay finite for separable classes.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        return (np.logaddexp(0, logits) - targets * logits).sum(), (
            sigmoid(logits) - targets
        ) @ features

    slope, intercept = minimize(log_loss, np.array([1.0, 0.0]))
    return slope, intercept


def fit_isotonic(
    scores: np.ndarray, positive_counts: np.ndarray, row_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the positive rate on ``scores``, which must be ascending.

    Uses the pool adjacent violators algorithm. Each pool yields one point, at its mean score.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * row_counts, positive_counts, row_counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_counts, row_counts = np.transpose(pools)
    return score_sums / row_counts, positive_counts / row_counts


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
