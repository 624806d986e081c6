"""Per-series training tasks. Each task returns its results as a dict of columns."""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.models.boosting import BinnedFeatures, Node, TreeParams, boost_fits

Columns = dict[str, Sequence]


class TaskSettings(NamedTuple):
    """The subset of the forecast settings that a task needs."""

    features: Sequence[str]
    target: str
    grid: Sequence[TreeParams]
    gap: int
    max_bins: int | None
    seed: int
    estimator: Callable[..., Any] | None


class SeriesData:
    """One series sorted by date: training rows (non-null ``fold``), then any rows to score."""

    def __init__(self, rows: pa.Table, settings: TaskSettings):
        self.rows = rows.sort_by("date")
        self.recipe = settings
        self.features = np.array(
            [self.rows[name].to_numpy() for name in settings.features], float
        )
        folds = self.rows["fold"].drop_null().to_numpy()
        self.labels = self.rows[settings.target].to_numpy()[: len(folds)]
        offsets = np.searchsorted(folds, np.arange(folds.max(initial=-1) + 2)).tolist()
        self.validation = [slice(*bounds) for bounds in zip(offsets, offsets[1:])]

    def fold_scores(self, scale_per_fold: bool = False) -> Columns:
        """Return the MAE of each candidate on each fold, along with the mean-label baseline MAE."""
        scores = defaultdict(list)
        n_candidates = len(self.recipe.grid)
        for fold, val_slice in enumerate(self.validation):
            y_true = self.labels[val_slice]
            n_fit = val_slice.start - self.recipe.gap
            scores["fold"] += [fold] * n_candidates
            scores["candidate_id"] += range(n_candidates)
            scores["n_fit"] += [n_fit] * n_candidates
            scores["valid_start"] += [
                self.rows["date"][val_slice.start].as_py()
            ] * n_candidates
            scores["mae"] += list(
                np.abs(self._validate(fold, scale_per_fold) - y_true).mean(axis=1)
            )
            scores["baseline_mae"] += [
                np.abs(self.labels[:n_fit].mean() - y_true).mean()
            ] * n_candidates
        return scores

    def out_of_fold(self) -> Columns:
        """Return the validation rows with the best candidate's out-of-fold predictions."""
        best_id, mae, predictions = self._tune()
        return self._predicted(self.validation[0].start, predictions, best_id, mae)

    def forecast(self) -> Columns:
        """Refit the best candidate and predict the rows to score; nulls if there are no folds."""
        if not self.validation:
            return self._predicted(0, [None] * len(self.rows), None, None)
        (best_id, mae, _), n_fit = self._tune(), len(self.labels)
        if self.recipe.estimator:
            predictions = self._estimate(
                self.recipe.grid[best_id], self.labels, slice(n_fit, None)
            )
        else:
            predictions = np.full(len(self.rows) - n_fit, self.labels.mean())
            for _, staged_predictions in self._refit(best_id):
                predictions = staged_predictions[n_fit:]
        return self._predicted(n_fit, predictions, best_id, mae)

    def tuned_model(self) -> Columns:
        """Return the best candidate's model, refitted on all training rows."""
        best_id, mae, _ = self._tune()
        return self.models([best_id]) | {"mae": [mae]}

    def models(self, candidate_ids: Sequence[int] | None = None) -> Columns:
        """Fit the given candidates (by default, the whole grid) on all training rows."""
        candidate_ids = candidate_ids or range(len(self.recipe.grid))
        trees, train_rmse = zip(*map(self._fit, candidate_ids))
        return {
            "candidate_id": candidate_ids,
            "depth": [
                self.recipe.grid[candidate_id].max_depth
                for candidate_id in candidate_ids
            ],
            "base": [self.labels.mean()] * len(trees),
            "trees": trees,
            "train_rmse": train_rmse,
        }

    def _validate(self, fold: int, scale: bool = False) -> np.ndarray:
        """Return every candidate's predictions for a fold's validation rows.

        Candidates that differ only in their number of trees are stages of one fit, and fits with
        the same sampling parameters are boosted in lockstep on the same samples.
        """
        val_slice = self.validation[fold]
        grid = self.recipe.grid
        labels = self.labels[: val_slice.start - self.recipe.gap]
        lo, span = (labels.min(), np.ptp(labels) or 1.0) if scale else (0.0, 1.0)
        target = (labels - lo) / span
        features = self.features[:, : val_slice.stop]
        if self.recipe.estimator:
            return lo + span * np.array(
                [self._estimate(params, target, val_slice) for params in grid]
            )

        binned = BinnedFeatures(features[:, : len(labels)], self.recipe.max_bins)
        predictions = np.full(
            (len(grid), val_slice.stop - val_slice.start), labels.mean()
        )
        for fits in _plan_shared_fits(grid):
            rng = self._random(fold + 1)
            rounds = boost_fits(
                binned, rng, target, features, [fit.params for fit in fits]
            )
            for n_trees, steps in enumerate(rounds, start=1):
                for fit, step in zip(fits, steps):
                    for candidate_id in fit.stages.get(n_trees, ()):
                        predictions[candidate_id] = lo + span * step[1][val_slice]
        return predictions

    def _tune(self) -> tuple[int, float, np.ndarray]:
        """Return the ID, mean MAE and predictions of the best candidate (the first, if tied)."""
        predictions = [self._validate(fold) for fold in range(len(self.validation))]
        errors = [
            y_pred - self.labels[val_slice]
            for y_pred, val_slice in zip(predictions, self.validation)
        ]
        maes = np.abs(errors).mean(axis=2).mean(axis=0)
        best_id = int(maes.argmin())
        return (
            best_id,
            maes[best_id],
            np.concatenate([y_pred[best_id] for y_pred in predictions]),
        )

    def _refit(self, candidate_id: int) -> Iterator[tuple[list[Node], np.ndarray]]:
        """Fit on all training rows, yielding each tree with the staged predictions for all rows."""
        params = self.recipe.grid[candidate_id]
        labels = self.labels
        binned = BinnedFeatures(self.features[:, : len(labels)], self.recipe.max_bins)
        rounds = boost_fits(binned, self._random(0), labels, self.features, [params])
        return (step for (step,) in rounds)

    def _fit(self, candidate_id: int) -> tuple[list[list[Node]], list[float]]:
        """Fit a candidate and return its trees and the training RMSE after each tree."""
        trees, rmse, labels = [], [], self.labels
        for tree, predictions in self._refit(candidate_id):
            trees.append(tree)
            rmse.append(
                (np.square(labels - predictions[: len(labels)]).sum() / len(labels))
                ** 0.5
            )
        return trees, rmse

    def _estimate(
        self, params: TreeParams, labels: np.ndarray, score_slice: slice
    ) -> np.ndarray:
        """Fit the custom estimator on the first ``len(labels)`` rows; predict ``score_slice``."""
        model = self.recipe.estimator(**asdict(params))
        model.fit(self.features[:, : len(labels)].T, labels)
        return np.asarray(model.predict(self.features[:, score_slice].T), float)

    def _predicted(
        self,
        start: int,
        predictions: Sequence,
        candidate_id: int | None,
        mae: float | None,
    ) -> Columns:
        rows = self.rows.slice(start, len(predictions))
        return dict(zip(rows.column_names, rows.columns)) | {
            "candidate_id": [candidate_id] * len(rows),
            "mae": [mae] * len(rows),
            "prediction": predictions,
        }

    def _random(self, stream: int) -> np.random.Generator:
        ticker_hash = zlib.crc32(self.rows["ticker"][0].as_py().encode())
        return np.random.default_rng([self.recipe.seed, ticker_hash, stream])


class _Fit(NamedTuple):
    """A shared boosting run. ``stages`` maps each tree count to the candidates that stop there."""

    params: TreeParams
    stages: dict[int, list[int]]


def _plan_shared_fits(grid: Sequence[TreeParams]) -> Iterator[list[_Fit]]:
    """Yield the minimal set of fits that covers the grid, grouped by sampling parameters."""
    groups = defaultdict(lambda: defaultdict(dict))
    for candidate_id, params in enumerate(grid):
        stages = groups[params.sampling][replace(params, n_estimators=0)]
        stages.setdefault(params.n_estimators, []).append(candidate_id)
    for group in groups.values():
        yield [
            _Fit(replace(p, n_estimators=max(stages)), stages)
            for p, stages in group.items()
        ]
