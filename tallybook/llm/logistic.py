"""Logistic regression with soft labels, fitted on a bounded sample of sparse feature vectors."""

from collections import deque
from collections.abc import Callable

import numpy as np

L2_PENALTY = 1e-5
MAX_ITERATIONS, TOLERANCE, MEMORY = 60, 1e-5, 8


def logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_weights(
    rows: np.ndarray,
    slots: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_slots: int,
    offset: float,
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised cross-entropy loss.

    Features are in sparse COO format: row ``rows[i]`` has ``values[i]`` at feature index ``slots[i]``.
    """
    n_rows = max(len(labels), 1)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = offset + np.bincount(rows, weights[slots] * values, len(labels))
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum() / n_rows
        gradient = (
            np.bincount(slots, (sigmoid(log_odds) - labels)[rows] * values, n_slots)
            / n_rows
        )
        return (
            loss + L2_PENALTY * (weights @ weights) / 2,
            gradient + L2_PENALTY * weights,
        )

    return _minimise(loss_and_gradient, np.zeros(n_slots))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    history = deque(maxlen=MEMORY)
    loss, gradient = objective(point)
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(gradient) < TOLERANCE:
            break
        step, alphas = -gradient, []
        for point_delta, grad_delta in reversed(history):
            alphas.append((point_delta @ step) / (point_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            point_delta, grad_delta = history[-1]
            step *= (point_delta @ grad_delta) / (grad_delta @ grad_delta)
        for point_delta, grad_delta in history:
            step += (
                alphas.pop() - (grad_delta @ step) / (point_delta @ grad_delta)
            ) * point_delta
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point
