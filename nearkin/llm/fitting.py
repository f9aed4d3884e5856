"""Fit small models on the driver using bounded samples of labelled rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows, selected and ordered by hash so that reruns fit the same model."""
    return df.distinct().orderBy(xxhash64(*df.columns)).limit(max_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth convex ``objective`` that returns its loss and gradient, using L-BFGS initialised at zero."""
    params = np.zeros(size)
    loss, grad = objective(params)
    history = deque(maxlen=8)
    for _ in range(steps):
        direction = _descent_direction(grad, history)
        for n_backtracks in range(40):
            step = direction / 2**n_backtracks
            new_loss, new_grad = objective(params + step)
            if new_loss <= loss + 1e-4 * grad @ step:
                break
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        grad = new_grad
        if improvement <= tolerance * max(abs(loss), 1.0):
            break
    return params


def _descent_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction from recent steps and gradient changes using the L-BFGS two-loop recursion."""
    if not history:
        return -grad / max(np.linalg.norm(grad), 1.0)
    direction, alphas = -grad, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def fit_logistic(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    n_features: int,
    penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and bias, applying an L2 ``penalty`` to both.

    ``entries`` is a sparse matrix in COO format (rows, features, values). ``sample_weights`` is each row's frequency.
    """
    rows, features, values = entries

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, params[features] * values, len(labels)) + params[-1]
        errors = sample_weights * (sigmoid(logits) - labels)
        grad = np.append(
            np.bincount(features, errors[rows] * values, n_features), errors.sum()
        )
        loss = np.sum(sample_weights * (np.logaddexp(0.0, logits) - labels * logits))
        return loss + penalty / 2 * params @ params, grad + penalty * params

    params = minimize(objective, n_features + 1)
    return params[:-1], float(params[-1])
