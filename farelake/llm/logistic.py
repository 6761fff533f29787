"""Numerical routines for logistic models: an L-BFGS solver and Platt scaling."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

LBFGS_HISTORY_SIZE = 6
MAX_STEPS = 100
SUFFICIENT_DECREASE = 1e-4
# Strength of the L2 regularization towards the identity calibration. It matters for small samples
# and keeps the slope finite when the scores separate the classes perfectly.
CALIBRATION_PRIOR = 0.5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def log_loss(log_odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - targets * log_odds


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Use L-BFGS to minimize a strictly convex objective that returns its value and gradient."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while -(gradient @ step) > tolerance * max(loss, 1.0):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ result) / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - (gradient_delta @ result) / (step @ gradient_delta)
        ) * step
    return result


@dataclass(frozen=True)
class Calibration:
    """An affine mapping from raw model scores to log-odds, fitted on held-out data."""

    slope: float = 1.0
    intercept: float = 0.0

    def log_odds[Scores: (np.ndarray, Column)](self, scores: Scores) -> Scores:
        return scores * self.slope + self.intercept


def fit_calibration(
    scores: np.ndarray, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> Calibration:
    """Fit Platt scaling from the positive and negative counts for each score.

    Returns the identity calibration if either class is missing.
    """
    if not (positive_counts.any() and negative_counts.any()):
        return Calibration()
    counts = positive_counts + negative_counts
    targets = positive_counts / counts
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    identity_params = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ params
        delta = params - identity_params
        loss = (
            counts @ log_loss(log_odds, targets)
            + CALIBRATION_PRIOR * (delta @ delta) / 2
        )
        return (
            loss,
            design_matrix.T @ (counts * (sigmoid(log_odds) - targets))
            + CALIBRATION_PRIOR * delta,
        )

    return Calibration(*minimize(objective, identity_params, tolerance=1e-10).tolist())
