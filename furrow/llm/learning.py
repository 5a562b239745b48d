"""Lightweight models used by the classifiers, each trained on a bounded sample."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_SPLIT = sys.float_info.max


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l1: float = 0.0, l2: float = 0.1
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus L1 and L2 penalties.

    Uses coordinate descent on successive quadratic approximations (Friedman, Hastie and Tibshirani
    2010). Platt's target smoothing keeps the coefficients finite if the classes are separable or
    one is missing.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    intercept = 0.0
    weights = np.zeros(features.shape[1])
    margins = np.zeros(len(labels))
    for _ in range(100 if len(labels) else 0):
        probs = sigmoid(margins)
        curvature = (
            np.maximum(probs * (1 - probs), 0.25 * np.abs(targets - probs)) + 1e-9
        )
        feature_means = curvature @ features / curvature.sum()
        centred = features - feature_means
        hessian = (centred.T * curvature) @ centred
        step = _penalised_step(hessian, centred.T @ (targets - probs), weights, l1, l2)
        intercept_step = (
            targets - probs
        ).sum() / curvature.sum() - feature_means @ step
        intercept = intercept + intercept_step
        weights = weights + step
        margin_delta = features @ step + intercept_step
        margins += margin_delta
        if np.abs(margin_delta).max() < 1e-3:
            break
    return float(intercept), weights


def _penalised_step(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1: float,
    l2: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(50):
        previous_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > l1)):
            rho = neg_gradient[j] + hessian[j, j] * weights[j]
            new_weight = np.copysign(max(abs(rho) - l1, 0), rho) / (hessian[j, j] + l2)
            neg_gradient -= hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max(initial=0) < 1e-5:
            break
    return weights - initial_weights


class Tree(NamedTuple):
    """A full binary decision tree stored as arrays.

    Node n branches to 2n + 2 if its feature exceeds the threshold ``cuts[n]``, otherwise to 2n + 1.
    """

    features: list[int]
    cuts: list[float]
    leaves: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        features = np.array(self.features)
        thresholds = np.array(self.cuts)
        nodes = np.zeros(len(rows), int)
        for _ in range(len(thresholds).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])
            )
        return np.array(self.leaves)[nodes - len(thresholds)]


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    rate: float,
    feature_share: float,
) -> list[Tree]:
    """Fit gradient-boosted trees with log loss and deterministic per-tree feature subsampling."""
    rng = np.random.default_rng(0)
    n_features = rows.shape[1]
    order = np.argsort(rows, axis=0, kind="stable").T
    trees, margins = [], np.zeros(len(rows))
    for _ in range(count):
        columns = np.sort(
            rng.permutation(n_features)[: max(1, round(feature_share * n_features))]
        )
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes, features, thresholds = np.zeros(len(rows), int), [], []
        for node in range(2**depth - 1):
            in_node = nodes == node
            sorted_indices = order[columns][in_node[order[columns]]].reshape(
                len(columns), -1
            )
            values = rows[sorted_indices, columns[:, None]]
            column, threshold = _find_best_split(
                values, residuals[sorted_indices], hessians[sorted_indices]
            )
            features.append(int(columns[column]))
            thresholds.append(threshold)
            nodes[in_node] = 2 * node + 1 + (rows[in_node, columns[column]] > threshold)
        nodes -= len(thresholds)
        residual_sums, hessian_sums = (
            np.bincount(nodes, stat, 2**depth) for stat in (residuals, hessians)
        )
        leaves = rate * residual_sums / (hessian_sums + 1)
        margins += leaves[nodes]
        trees.append(Tree(features, thresholds, leaves.tolist()))
    return trees


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, float]:
    """Return the feature index and midpoint threshold with the highest gain.

    Inputs must be sorted by value within each feature.
    """
    residual_sums = residuals.cumsum(axis=1)
    hessian_sums = hessians.cumsum(axis=1)
    left = residual_sums**2 / (hessian_sums + 1)
    right = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + 1
    )
    gains = (left + right - left[:, -1:])[:, :-1] * (values[:, 1:] > values[:, :-1])
    if gains.max(initial=0) <= 1e-9:
        return 0, NO_SPLIT
    column, split_index = np.unravel_index(gains.argmax(), gains.shape)
    return int(column), float(values[column, split_index : split_index + 2].mean())


class Calibration(NamedTuple):
    """Platt scaling from margins to probabilities, with a decision threshold for each kind."""

    intercept: float
    slope: float
    thresholds: dict[str, float]

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.slope * margins)


def calibrate(
    margins: np.ndarray,
    labels: np.ndarray,
    kinds: np.ndarray,
    all_kinds: Sequence[str],
    recall: float,
) -> Calibration:
    """Fit Platt scaling and decision thresholds on held-out examples.

    Each kind's threshold is 0.5, lowered as needed to reach the target ``recall`` for that kind.
    """
    if not 0 < recall <= 1:
        raise ValueError("The recall must lie in (0, 1].")
    intercept, (slope,) = fit_logistic(margins[:, None], labels)
    calibration = Calibration(intercept, float(slope), {})
    for kind in all_kinds:
        positive_probs = np.sort(
            calibration.probabilities(margins[(kinds == kind) & (labels == 1)])
        )
        max_false_negatives = int((1 - recall) * len(positive_probs))
        calibration.thresholds[kind] = float(
            np.min(positive_probs[max_false_negatives:] - 1e-6, initial=0.5)
        )
    return calibration


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Mark every fourth example of each class for calibration, leaving the rest for training."""
    if min(labels.sum(), len(labels) - labels.sum()) < 4:
        raise ValueError(
            "The findings must yield at least four candidates of each label."
        )
    return np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % 4 == 0
