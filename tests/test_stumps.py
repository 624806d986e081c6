"""Tests that the fast path for decision stumps builds the same trees with less work."""

import numpy as np
import pyarrow as pa
import pytest

from tickerloom.models import boosting
from tickerloom.models.grid import DEFAULT_GRID, parameter_grid
from tickerloom.models.tasks import TaskSettings, SeriesData


@pytest.mark.parametrize("n_rows", [1, 7, 400])
@pytest.mark.parametrize("max_bins", [None, 16])
@pytest.mark.parametrize(
    "subsample, min_child_weight", [(0.5, 1), (1, 0), (0.8, 3), (1, 120)]
)
def test_stumps_are_fitted_without_tree_search(
    monkeypatch, n_rows, max_bins, subsample, min_child_weight
):
    rng = np.random.default_rng(n_rows)
    continuous = rng.normal(size=n_rows + 20)
    discrete = rng.integers(0, 4, n_rows + 20)
    features = np.array([np.ones_like(continuous), discrete, discrete, continuous])
    labels = ((continuous > 0.3) + discrete / 3 + rng.normal(0, 0.1, len(continuous)))[
        :n_rows
    ]
    binned = boosting.BinnedFeatures(features[:, :n_rows], max_bins)
    param_grid = parameter_grid(
        n_estimators=[0, 4, 30],
        learning_rate=[0.1, 0.7],
        gamma=[0, 0.5, 5],
        subsample=[subsample],
        min_child_weight=[min_child_weight],
    )

    def to_lists(rounds):
        return [
            [step and (step[0], step[1].tolist()) for step in steps] for steps in rounds
        ]

    samples = boosting.draw_samples(binned, param_grid[0], np.random.default_rng(0))
    expected = to_lists(boosting.boost_jointly(samples, labels, features, param_grid))
    monkeypatch.delattr(boosting, "Search")
    rounds = boosting.boost_fits(
        binned, np.random.default_rng(0), labels, features, param_grid
    )
    assert to_lists(rounds) == expected


def test_default_forecast_is_tuned_and_refitted_without_tree_search(monkeypatch):
    signal = np.arange(302) % 2
    folds = [-1] * 100 + [0] * 100 + [1] * 100 + [None] * 2
    table = pa.table(
        {"ticker": ["A"] * 302, "date": range(302), "x": signal * 1.0, "fold": folds}
    )
    monkeypatch.delattr(boosting, "Search")
    forecast = SeriesData(
        table, TaskSettings(["x"], "x", DEFAULT_GRID, 0, 256, 0, None)
    ).forecast()
    assert forecast["candidate_id"] == [2, 2]
    assert forecast["prediction"] == pytest.approx([0, 1], abs=1e-3)


@pytest.mark.parametrize(
    "n_rows, rounds", [(255, 130), (256, 130), (30_000, 20), (70_000, 20)]
)
@pytest.mark.parametrize("subsample", [0.5, 1])
def test_batched_sample_counts_produce_identical_stumps(
    monkeypatch, n_rows, rounds, subsample
):
    rng = np.random.default_rng(n_rows)
    bincount_calls = []
    original_bincount = np.bincount
    continuous = rng.normal(size=n_rows)
    rare_flag = rng.random(n_rows) < 0.02
    features = np.array([np.arange(n_rows), rare_flag, continuous])
    labels = np.sin(continuous) + 3 * rare_flag
    binned = boosting.BinnedFeatures(features, 256)
    param_grid = parameter_grid(
        n_estimators=[rounds], gamma=[0, 5, 500], subsample=[subsample]
    )
    samples = boosting.draw_samples(binned, param_grid[0], np.random.default_rng(0))
    expected = sum(boosting.boost_jointly(samples, labels, features, param_grid), [])

    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: bincount_calls.append(1) or original_bincount(*args),
    )
    steps = sum(
        boosting.boost_fits(
            binned, np.random.default_rng(0), labels, features, param_grid
        ),
        [],
    )
    assert [tree for tree, _ in steps] == [tree for tree, _ in expected]
    assert np.array_equal(
        [predictions for _, predictions in steps],
        [predictions for _, predictions in expected],
    )
    assert len(bincount_calls) == 1
