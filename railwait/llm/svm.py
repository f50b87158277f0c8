"""A linear support vector machine for sparse examples, with Platt probability calibration."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_TOLERANCE = 0.05
_MAX_EPOCHS = 200
_PRIOR_SLOPE_AND_INTERCEPT = np.array([2.0, 0.0])
_CALIBRATION_STEPS = 1000


class Example(NamedTuple):
    """A sparse example: distinct ``features``, their ``values`` and a ``sign`` label of 1 or -1."""

    features: np.ndarray
    values: np.ndarray
    sign: int

    def margin(self, weights: np.ndarray, bias: float) -> float:
        return float(weights.take(self.features) @ self.values) + bias


def fit_linear_svm(
    examples: Sequence[Example], num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared norm plus ``cost`` times the hinge loss.

    Uses dual coordinate descent with shrinking (Hsieh et al., 2008): each step solves exactly for
    one example's multiplier. Examples stuck at a bound are removed from the active set until the
    others converge, and are then rechecked.
    """
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    multipliers = [0.0] * len(examples)
    curvatures = [float(example.values @ example.values) + 1 for example in examples]
    rng = np.random.default_rng(0)
    active = all_indices = range(len(examples))
    for _ in range(_MAX_EPOCHS):
        updated, max_gradient = [], 0.0
        for index in rng.permutation(active).tolist():
            example, old = examples[index], multipliers[index]
            gradient = example.sign * example.margin(weights, bias) - 1
            new = min(cost, max(0.0, old - gradient / curvatures[index]))
            if new != old:
                step = (new - old) * example.sign
                weights[example.features] += step * example.values
                bias, multipliers[index] = bias + step, new
                max_gradient = max(max_gradient, abs(gradient))
                updated.append(index)
        if max_gradient < _TOLERANCE and active is all_indices:
            break
        active = all_indices if max_gradient < _TOLERANCE else updated
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. A weak prior defines them for any sample size."""
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian of the loss so that no step overshoots.
    inverse_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = _PRIOR_SLOPE_AND_INTERCEPT.copy()
    for _ in range(_CALIBRATION_STEPS):
        errors = sigmoid(design @ params) - targets
        params -= inverse_hessian @ (
            design.T @ errors + params - _PRIOR_SLOPE_AND_INTERCEPT
        )
    return float(params[0]), float(params[1])
