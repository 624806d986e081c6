"""Tests for gradient boosting and hyperparameter grids that run without Spark."""

from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tickerloom.models.boosting import (
    BinnedFeatures,
    Sample,
    TreeParams,
    boost,
    boost_jointly,
    draw_samples,
)
from tickerloom.models.grid import (
    DEFAULT_GRID,
    PARAMETER_TYPES,
    WIDE_GRID,
    parameter_grid,
)
from tickerloom.models.settings import ForecastSettings
from tickerloom.operators.folds import WalkForward


def fit_and_predict(features, labels, params, max_bins=None, seed=0):
    """Return the fitted trees and final predictions; ``features`` may end with unlabelled rows."""
    binned = BinnedFeatures(features[: len(labels)].T, max_bins)
    samples = draw_samples(binned, params, np.random.default_rng(seed))
    steps = list(boost(samples, labels, features.T, params))
    return [tree for tree, _ in steps], steps[-1][1]


def make_noisy_step_data(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 4))
    return features, (features[:, 2] > 0.3) + rng.normal(0, 0.05, n_rows)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    n_rows=st.integers(1, 40),
    params=st.builds(
        TreeParams,
        n_estimators=st.just(6),
        max_depth=st.integers(1, 3),
        learning_rate=st.sampled_from([0.1, 0.7]),
        min_child_weight=st.sampled_from([0, 1, 4]),
        gamma=st.sampled_from([1e-6, 0.5]),
        reg_alpha=st.sampled_from([0, 0.3]),
    ),
)
def test_boosting_matches_brute_force(seed, n_rows, params):
    rng = np.random.default_rng(seed)
    low_cardinality = rng.integers(0, 4, n_rows + 10).astype(float)
    nearly_constant = 1 + rng.normal(0, 1e-12, len(low_cardinality))
    features = np.column_stack(
        [
            nearly_constant,
            low_cardinality,
            low_cardinality,
            rng.normal(size=len(low_cardinality)),
        ]
    )
    labels = rng.normal(size=n_rows)
    expected_trees = brute_force.fit_boosted_trees(features[:n_rows], labels, params)
    _, predictions = fit_and_predict(features, labels, params)
    assert (
        np.abs(
            predictions - brute_force.predict(labels.mean(), expected_trees, features)
        ).max()
        < 1e-9
    )


@pytest.mark.parametrize("max_bins", [None, 32])
def test_subsampled_stumps_recover_step_function_on_held_out_rows(max_bins):
    features, labels = make_noisy_step_data(900)
    trees, predictions = fit_and_predict(
        features, labels[:600], TreeParams(subsample=0.5), max_bins
    )
    assert trees[0][0].feature == 2
    assert np.abs(predictions - labels)[600:].mean() < 0.08


def test_smaller_ensemble_is_prefix_of_larger_ensemble():
    features, labels = make_noisy_step_data(100)
    params = TreeParams(n_estimators=20, subsample=0.5, colsample_bytree=0.5)
    trees, _ = fit_and_predict(features, labels, params)
    assert (
        fit_and_predict(features, labels, replace(params, n_estimators=5))[0]
        == trees[:5]
    )
    assert fit_and_predict(features, labels, params, seed=1)[0] != trees
    assert {tree[0].feature for tree in trees[:8]} > {2}


def test_handles_subsampling_that_drops_the_only_row():
    _, predictions = fit_and_predict(
        np.ones((1, 2)), np.array([0.4]), TreeParams(subsample=0.5)
    )
    assert predictions == pytest.approx([0.4])


def test_default_grid_is_ordered_by_gamma_then_n_estimators():
    expected = [(0, 25), (0, 50), (0, 100), (5, 25), (5, 50), (5, 100)]
    assert [(params.gamma, params.n_estimators) for params in DEFAULT_GRID] == expected


def test_wide_grid_has_balanced_pairwise_coverage():
    for first, second in combinations(PARAMETER_TYPES, 2):
        pair_counts = Counter(
            (getattr(params, first), getattr(params, second)) for params in WIDE_GRID
        )
        assert len(pair_counts) == (6 if first == "n_estimators" else 4)
        assert len(set(pair_counts.values())) == 1


@pytest.mark.parametrize(
    "kind, options",
    [
        (ForecastSettings, {"window": 1}),
        (ForecastSettings, {"label_kind": "mean"}),
        (ForecastSettings, {"volume_direction": "sideways"}),
        (ForecastSettings, {"grid": ()}),
        (WalkForward, {"max_folds": 1}),
        (TreeParams, {"subsample": 0}),
        (TreeParams, {"gamma": -1}),
    ],
)
def test_rejects_invalid_options(kind, options):
    with pytest.raises(ValueError):
        kind(**options)


def test_joint_boosting_reuses_sums_and_matches_independent_fits(monkeypatch):
    features, labels = make_noisy_step_data(400)
    grid = parameter_grid(
        n_estimators=[4, 30],
        max_depth=[1, 2],
        gamma=[0, 5],
        reg_alpha=[0, 10],
        subsample=[0.5],
    )
    sums_calls, original_sums = [], Sample.sums
    monkeypatch.setattr(
        Sample, "sums", lambda *args: sums_calls.append(1) or original_sums(*args)
    )
    independent_trees = [
        fit_and_predict(features, labels, params)[0] for params in grid
    ]
    n_independent_calls = len(sums_calls)

    samples = draw_samples(
        BinnedFeatures(features.T, None), grid[0], np.random.default_rng(0)
    )
    steps_by_model = zip(*boost_jointly(samples, labels, features.T, grid))
    assert [
        [step[0] for step in model_steps if step] for model_steps in steps_by_model
    ] == independent_trees
    assert len(sums_calls) - n_independent_calls < n_independent_calls * 2 / 3
