"""Tests for the defining properties of logistic regression, boosted trees and calibration."""

import numpy as np
import pytest

from furrow.llm.learning import fit_boosted_trees, calibrate, fit_logistic, sigmoid


@pytest.fixture
def draws():
    return np.random.default_rng(4)


def test_lasso_selects_informative_features_and_meets_optimality_conditions(draws):
    features = draws.normal(size=(4000, 12))
    labels = (
        draws.random(4000) < sigmoid(0.5 + features[:, 0] - 2 * features[:, 1])
    ).astype(int)
    intercept, weights = fit_logistic(features, labels, l1=80, l2=0)
    gradient = features.T @ (labels - sigmoid(intercept + features @ weights))
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([80, -80], abs=1.5)
        and np.abs(gradient[2:]).max() < 80
    )


def test_boosted_trees_learn_feature_interaction(draws):
    rows = draws.random((3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    trees = fit_boosted_trees(
        rows[:2000], labels[:2000], count=20, depth=3, rate=0.4, feature_share=1
    )
    assert (
        np.mean((sum(tree.predict(rows[2000:]) for tree in trees) > 0) == labels[2000:])
        > 0.99
    )


def test_calibration_recovers_log_odds_and_meets_target_recall_per_kind(draws):
    margins = draws.normal(0, 6, 20_000)
    kinds = draws.choice(["a", "b"], 20_000)
    labels = (draws.random(20_000) < sigmoid(margins / 2 - 1)).astype(int)
    calibration = calibrate(margins, labels, kinds, ["a", "b", "unseen"], recall=0.95)
    assert (calibration.intercept, calibration.slope) == pytest.approx(
        (-1, 0.5), abs=0.05
    )
    assert calibration.thresholds["unseen"] == 0.5
    for kind in "ab":
        positive_probs = calibration.probabilities(
            margins[(kinds == kind) & (labels == 1)]
        )
        assert 0.95 <= np.mean(positive_probs >= calibration.thresholds[kind]) < 0.951
