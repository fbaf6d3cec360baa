"""Sparse logistic regression, fitted on a bounded sample within a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 100
_TOLERANCE = 1e-3


class SparseFeature(NamedTuple):
    """The distinct row indices where a feature occurs, and the corresponding values."""

    rows: np.ndarray
    values: np.ndarray


def fit_logistic(
    features: Sequence[SparseFeature], labels: np.ndarray, penalty: float
) -> tuple[float, list[float]]:
    """Return the intercept and weights fitted by coordinate descent (Friedman, Hastie and Tibshirani, JSS 2010).

    Both classes must be present. The elastic-net penalty applies to standardized weights, and leaves the weights
    of uninformative features at exactly 0.
    """
    n_samples = len(labels)
    features = [SparseFeature(np.arange(n_samples), np.ones(n_samples)), *features]
    scales = [
        0.0,
        *[math.sqrt(values @ values / n_samples) for _, values in features[1:]],
    ]
    weights = [
        math.log(labels.sum() / (n_samples - labels.sum())),
        *[0.0] * (len(features) - 1),
    ]
    margins = np.full(n_samples, weights[0])
    for _ in range(_MAX_SWEEPS):
        max_change = 0.0
        for i, ((rows, values), scale) in enumerate(zip(features, scales, strict=True)):
            probabilities = (1 + np.tanh(margins[rows] / 2)) / 2
            gradient = (
                values @ (probabilities - labels[rows]) / n_samples
                + penalty * scale**2 * weights[i]
            )
            hessian = (
                values**2 @ (probabilities * (1 - probabilities)) / n_samples
                + penalty * scale**2
            )
            newton_weight = weights[i] - gradient / hessian
            target_weight = math.copysign(
                max(abs(newton_weight) - penalty * scale / hessian, 0.0), newton_weight
            )
            # Clip the step: the quadratic approximation only holds for margin changes of up to about 1.
            max_step = math.sqrt(len(values) / (values @ values))
            step = float(np.clip(target_weight - weights[i], -max_step, max_step))
            weights[i] += step
            margins[rows] += step * values
            max_change = max(max_change, abs(step) / max_step)
        if max_change < _TOLERANCE:
            break
    return weights[0], weights[1:]
