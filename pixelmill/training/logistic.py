"""L2-regularised softmax regression on standardised features, fitted with L-BFGS over cached samples.

Spark ML's estimator caches every standardised value as a double, which costs eight bytes of executor heap per pixel.
This implementation uses the same initialisation and optimisation steps, but folds standardisation into the weights,
so each gradient evaluation is a single pass over the compact, unscaled samples.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions.arrays import one_hot
from pixelmill.training.network import softmax_regression
from pixelmill.training.passes import cached_passes
from pixelmill.training.samples import pack_samples

_REMEMBERED_STEPS = 10
_TRIALS = 20
_TOLERANCE = 1e-6

# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _CURVATURE = 1e-4, 0.9

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchTrial(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def fit_regression(
    train_df: DataFrame,
    num_classes: int,
    mean: np.ndarray,
    std: np.ndarray,
    max_iter: int,
    reg_param: float,
) -> np.ndarray:
    """Fit weights to predict ``label`` from standardised ``features``: one row per feature, unregularised bias last."""
    network = replace(softmax_regression(len(mean), num_classes), divisor=1)
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)[:, None]
    initial = np.zeros((len(mean) + 1, num_classes))
    counts = dict(train_df.groupBy("label").count().collect())
    initial[-1] = np.log1p([counts.get(label, 0) for label in range(num_classes)])
    initial[-1] -= initial[-1].mean()
    encoded_df = train_df.withColumns(
        {
            "label_encoded": one_hot(F.col("label"), num_classes),
            "held_out": F.lit(False),
        }
    )

    with cached_passes(pack_samples(encoded_df, network), network) as passes:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            unscaled_weights = weights[:-1] * scale
            folded_network = network.with_weights(
                np.append(unscaled_weights, weights[-1] - mean @ unscaled_weights)
            )
            metrics, gradient = passes.run(
                folded_network, with_gradient=True, floor=np.finfo(float).tiny
            )
            gradient = gradient.reshape(weights.shape)
            gradient[:-1] = (
                gradient[:-1] - np.outer(mean, gradient[-1])
            ) * scale + reg_param * weights[:-1]
            return (
                metrics.loss + reg_param / 2 * np.square(weights[:-1]).sum(),
                gradient,
            )

        return _minimise_lbfgs(objective, initial, max_iter)


def _minimise_lbfgs(
    objective: Objective, point: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise the objective with L-BFGS (Nocedal and Wright, 2006, algorithm 7.5)."""
    (value, gradient), history = objective(point), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(_TOLERANCE * abs(value), 1e-8):
            break
        direction = _descent_direction(gradient, history)
        trial = _wolfe_line_search(
            objective,
            point,
            direction,
            _LineSearchTrial(0, value, np.vdot(gradient, direction), gradient),
        )
        if trial is None:
            break
        history.append((trial.step * direction, trial.gradient - gradient))
        point = point + trial.step * direction
        value = trial.value
        gradient = trial.gradient
    return point


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over past (point delta, gradient delta) pairs."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for point_delta, grad_delta in reversed(history):
        alphas.append(
            np.vdot(point_delta, direction) / np.vdot(point_delta, grad_delta)
        )
        direction -= alphas[-1] * grad_delta
    point_delta, grad_delta = history[-1]
    direction *= np.vdot(point_delta, grad_delta) / np.vdot(grad_delta, grad_delta)
    for point_delta, grad_delta in history:
        direction += (
            alphas.pop()
            - np.vdot(grad_delta, direction) / np.vdot(point_delta, grad_delta)
        ) * point_delta
    return direction


def _wolfe_line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    origin: _LineSearchTrial,
) -> _LineSearchTrial | None:
    """Find a step that satisfies the strong Wolfe conditions, or return None after ``_TRIALS`` attempts."""
    best, bound, step = origin, None, 1.0
    for _ in range(_TRIALS):
        value, gradient = objective(point + step * direction)
        trial = _LineSearchTrial(step, value, np.vdot(gradient, direction), gradient)
        if (
            value > origin.value + _DECREASE * step * origin.slope
            or value >= best.value
        ):
            bound = trial
        elif abs(trial.slope) <= _CURVATURE * abs(origin.slope):
            return trial
        else:
            overshot = trial.slope * (bound.step - best.step if bound else 1) >= 0
            best, bound = trial, best if overshot else bound
        step = (
            _interpolate_cubic_step(*sorted((best, bound), key=lambda end: end.step))
            if bound
            else 1.5 * step
        )
    return None


def _interpolate_cubic_step(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic interpolating two trials, clipped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(0, d1**2 - left.slope * right.slope))
    return right.step - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )
