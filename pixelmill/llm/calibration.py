"""Platt scaling to convert raw scores into calibrated probabilities (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-3
_NEWTON_STEPS = 100


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration model over one or more features."""

    slopes: tuple[float, ...]
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        return _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)


def fit_calibration(
    features: np.ndarray, labels: np.ndarray, fallback: Calibration
) -> Calibration:
    """Fit a logistic model to features and binary labels, or return the fallback if either class is missing.

    Label smoothing prevents the fit from becoming a step function on perfectly separable data.
    """
    labels = np.asarray(labels, dtype=bool)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not n_positive or not n_negative:
        return fallback
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.asarray(features, dtype=float).reshape(len(labels), -1)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-9)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[:-1] / scale
    return Calibration(tuple(slopes.tolist()), float(weights[-1] - slopes @ mean))
