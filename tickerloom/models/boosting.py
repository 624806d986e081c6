"""Squared-error gradient tree boosting on one ticker's rows, run inside a training task.

Gains and leaf values follow Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System"
(KDD 2016), section 2, with an L2 penalty of 1 and without halving the gain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

# Feature values within this tolerance are never split apart, and gains within it are tied.
TIE_TOLERANCE = 1e-9
# A value goes to the left child if it is below the threshold by more than this margin.
LEFT_MARGIN = 1e-10
# Stump samples are drawn in batches of this many rounds and counted in blocks of rows.
_ROUNDS_PER_DRAW = 128
_BLOCK_SIZE = 64


@dataclass(frozen=True)
class TreeParams:
    """The eight hyperparameters of a boosted model."""

    n_estimators: int = 100
    max_depth: int = 1
    learning_rate: float = 0.1
    min_child_weight: int = 1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    gamma: float = 0.0
    reg_alpha: float = 0.0

    def __post_init__(self) -> None:
        if (
            min(self.n_estimators, self.min_child_weight, self.gamma, self.reg_alpha)
            < 0
        ):
            raise ValueError(f"counts and penalties must not be negative: {self}")
        rates = (self.learning_rate, self.subsample, self.colsample_bytree)
        if self.max_depth < 1 or not all(0 < rate <= 1 for rate in rates):
            raise ValueError(
                f"need a depth of 1 or more, and rates above 0 and up to 1: {self}"
            )

    @property
    def sampling(self) -> tuple[float, float, int]:
        """The parameters that must match for models to share training samples."""
        return self.subsample, self.colsample_bytree, self.min_child_weight

    def shrunk(self, total):
        """Apply L1 soft thresholding to a residual sum."""
        penalty = float(self.reg_alpha)
        if not penalty:
            return total
        if isinstance(total, float):
            return total - min(max(total, -penalty), penalty)
        return total - total.clip(-penalty, penalty)

    def score(self, total, count):
        """Score a leaf from its residual sum and row count. Also accepts Spark columns."""
        return self.shrunk(total) ** 2 / (count + 1.0)

    def leaf_value(self, total, count):
        """Return a leaf's contribution to predictions, given its residual sum and row count."""
        return self.learning_rate * self.shrunk(total) / (count + 1.0)


class Node(NamedTuple):
    """A leaf with a ``value``, or a split whose children are at ``left`` and ``left + 1``."""

    value: float | None = None
    feature: int | None = None
    threshold: float | None = None
    gain: float | None = None
    left: int | None = None


class BinnedFeatures:
    """Candidate split thresholds for the training rows, and the bin index of each value.

    ``features`` has one row per feature. Thresholds are midpoints between adjacent values;
    ``max_bins`` limits them to those needed for that many equal-frequency bins.
    """

    def __init__(self, features: np.ndarray, max_bins: int | None):
        self.thresholds = [
            self._thresholds(np.sort(values), max_bins) for values in features
        ]
        self.width = max(map(len, self.thresholds)) + 1
        self.bins = np.column_stack(
            [
                np.searchsorted(cuts - LEFT_MARGIN, values, side="right")
                for cuts, values in zip(self.thresholds, features)
            ]
        )

    def slots(self, features: Sequence[int]) -> np.ndarray:
        """Return flat bin indices for ``features``, so one ``bincount`` builds all histograms."""
        return self.bins.take(features, axis=1) + np.arange(len(features)) * self.width

    @staticmethod
    def _thresholds(sorted_values: np.ndarray, max_bins: int | None) -> np.ndarray:
        gaps = np.flatnonzero(np.diff(sorted_values) > TIE_TOLERANCE)
        if max_bins and len(gaps) >= max_bins:
            nearest = np.searchsorted(
                gaps, np.arange(1, max_bins) * len(sorted_values) // max_bins - 1
            )
            gaps = gaps[np.bincount(np.minimum(nearest, len(gaps) - 1)).nonzero()]
        return (sorted_values[gaps] + sorted_values[gaps + 1]) / 2


class Split(NamedTuple):
    """A split after bin ``cut``, with the values its two children would have as leaves."""

    feature: int
    cut: int
    gain: float
    values: tuple[float, float]


class SplitFinder:
    """Scores every threshold, given cumulative row counts per feature and bin."""

    def __init__(self, n_left: np.ndarray, min_child_weight: int):
        self.n_left, self.n_rows = n_left, n_left.item(-1)
        self._fewest = max(min_child_weight, 1)
        self._weights = None

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return left and right score weights: 1 / (n + 1) for n rows, or 0 for invalid splits."""
        if self._weights is None:
            left = self.n_left + 1.0
            right = (self.n_rows + 2.0) - left
            is_valid = (np.minimum(left, right) > self._fewest).astype(float)
            self._weights = np.divide(is_valid, left, left), np.divide(
                is_valid, right, right
            )
        return self._weights

    def best(self, left: np.ndarray, params: TreeParams) -> Split | None:
        """Return the best split for the cumulative residual sums, if its gain exceeds ``gamma``.

        Ties are broken by lowest feature index, then lowest threshold.
        """
        if self.n_rows < 2 * self._fewest:
            return None
        total = left.item(0, -1)
        parent_score = params.score(total, self.n_rows)
        if params.reg_alpha or self._fewest > 1:
            # Upper bound on a child's score: the largest absolute sum with the minimum row count.
            lo = left.item(left.argmin())
            hi = left.item(left.argmax())
            max_abs_sum = max(hi, -lo, hi - total, total - lo)
            if (
                2 * (1 + TIE_TOLERANCE) * params.score(max_abs_sum, self._fewest)
                - parent_score
                <= params.gamma
            ):
                return None
        left_weight, right_weight = self.weights()
        scores = np.square(params.shrunk(left))
        right = params.shrunk(total - left)
        scores *= left_weight
        right *= right
        right *= right_weight
        scores += right
        best_score = scores.item(scores.argmax())
        gain = best_score - parent_score
        if not gain > params.gamma:
            return None
        best_idx = int(
            (
                scores >= best_score - TIE_TOLERANCE
                if best_score > TIE_TOLERANCE
                else left_weight > 0
            ).argmax()
        )
        left_sum = left.item(best_idx)
        n_left = self.n_left.item(best_idx)
        child_stats = (left_sum, n_left), (total - left_sum, self.n_rows - n_left)
        leaf_values = params.leaf_value(*child_stats[0]), params.leaf_value(
            *child_stats[1]
        )
        return Split(*divmod(best_idx, left.shape[1]), gain, leaf_values)


class Sample:
    """The rows and features used to train a tree or one of its nodes.

    A split's ``feature`` is an index into ``features``. Only the smaller child's histogram is
    built directly; its sibling's is derived from the parent's by histogram subtraction.
    """

    def __init__(
        self,
        binned: BinnedFeatures,
        features: Sequence[int],
        min_child_weight: int,
        slots: np.ndarray,
        rows: np.ndarray,
        n_left: np.ndarray | None = None,
    ):
        self.binned = binned
        self.features = features
        self.rows = rows
        self._inherited = binned, features, min_child_weight, slots
        self._slots = slots.take(rows, axis=0)
        self._sides = {}
        self.finder = SplitFinder(
            self._running() if n_left is None else n_left, min_child_weight
        )

    def sums(self, residuals: np.ndarray) -> np.ndarray:
        """Return the cumulative sum of ``residuals`` over the bins of each feature."""
        return self._running(residuals.take(self.rows).repeat(len(self.features)))

    def sides(
        self, split: Split, residuals: np.ndarray, sums: np.ndarray
    ) -> list[tuple[Sample, np.ndarray]]:
        """Return the left and right children, each with its portion of this node's ``sums``."""
        split_key = split.feature, split.cut
        if split_key not in self._sides:
            left = (
                self._slots[:, split.feature]
                <= split.feature * self.binned.width + split.cut
            )
            direction = (
                1 if 2 * self.finder.n_left.item(split_key) <= len(self.rows) else -1
            )
            small_rows, large_rows = (
                self.rows.compress(left),
                self.rows.compress(~left),
            )[::direction]
            small_child = Sample(*self._inherited, small_rows)
            large_child = Sample(
                *self._inherited,
                large_rows,
                self.finder.n_left - small_child.finder.n_left,
            )
            self._sides[split_key] = small_child, large_child, direction
        small_child, large_child, direction = self._sides[split_key]
        small_sums = small_child.sums(residuals)
        return [(small_child, small_sums), (large_child, sums - small_sums)][
            ::direction
        ]

    def forget_sides(self) -> None:
        """Clear the child samples cached for reuse by other trees with the same split."""
        self._sides.clear()

    def _running(self, weights: np.ndarray | None = None) -> np.ndarray:
        shape = len(self.features), self.binned.width
        histogram = np.bincount(
            self._slots.ravel(), weights, shape[0] * shape[1]
        ).reshape(shape)
        return np.add.accumulate(histogram, 1)


def draw_samples(
    binned: BinnedFeatures, params: TreeParams, rng: np.random.Generator
) -> Iterator[Sample]:
    """Yield one sample per tree indefinitely. Only the parameters in ``params.sampling`` apply."""
    (n_rows, n_features), sample = binned.bins.shape, None
    n_sampled_features = max(1, int(params.colsample_bytree * n_features))

    @cache
    def get_feature_slots(feature_ids: frozenset[int]) -> tuple[list[int], np.ndarray]:
        features = [i for i in sorted(feature_ids) if len(binned.thresholds[i])] or [
            min(feature_ids)
        ]
        return features, binned.slots(features)

    feature_ids = frozenset(range(n_features))
    while True:
        if sample is None or params.subsample < 1 or n_sampled_features < n_features:
            rows = (rng.random(n_rows, np.float32) < params.subsample).nonzero()[0]
            if n_sampled_features < n_features:
                feature_ids = frozenset(
                    rng.permutation(n_features)[:n_sampled_features].tolist()
                )
            features, slots = get_feature_slots(feature_ids)
            sample = Sample(binned, features, params.min_child_weight, slots, rows)
        else:
            sample.forget_sides()
        yield sample


class Search:
    """A node's best ``split`` for the given residuals, with lazily evaluated child searches."""

    def __init__(
        self,
        sample: Sample,
        sums: np.ndarray,
        residuals: np.ndarray,
        params: TreeParams,
    ):
        self.sample = sample
        self.total = float(sums.item(0, -1))
        self.split = sample.finder.best(sums, params)
        self._given = (sums, residuals, params)
        self._children = None

    def children(self) -> list[Search]:
        if self._children is None:
            sums, residuals, params = self._given
            children = self.sample.sides(self.split, residuals, sums)
            self._children = [Search(*child, residuals, params) for child in children]
        return self._children


def grow_tree(root: Search, params: TreeParams) -> list[Node]:
    """Grow a tree breadth-first from a search whose ``gamma`` is at most ``params.gamma``."""
    tree, queue = [], [(root, None, 0)]
    for search, value, depth in queue:
        split = search.split if search else None
        if split is None or split.gain <= params.gamma:
            if depth == 0:
                value = params.leaf_value(root.total, len(root.sample.rows))
            tree.append(Node(value))
            continue
        feature = root.sample.features[split.feature]
        threshold = root.sample.binned.thresholds[feature].item(split.cut)
        tree.append(Node(None, feature, threshold, split.gain, len(queue)))
        children = search.children() if depth + 1 < params.max_depth else (None, None)
        queue += [
            (child, value, depth + 1) for child, value in zip(children, split.values)
        ]
    return tree


def predict_tree(
    tree: list[Node], features: np.ndarray, node_idx: int = 0
) -> np.ndarray | float:
    """Return the leaf value for each example (column) in ``features``."""
    node = tree[node_idx]
    if node.feature is None:
        return node.value
    return np.where(
        features[node.feature] < node.threshold - LEFT_MARGIN,
        predict_tree(tree, features, node.left),
        predict_tree(tree, features, node.left + 1),
    )


def boost(
    samples: Iterable[Sample],
    labels: np.ndarray,
    features: np.ndarray,
    params: TreeParams,
) -> Iterator[tuple[list[Node], np.ndarray]]:
    """Yield each new tree and the cumulative predictions, starting from the mean label.

    ``features`` starts with the labelled training examples. The rest are used only for prediction.
    """
    return (step for (step,) in boost_jointly(samples, labels, features, [params]))


def boost_jointly(
    samples: Iterable[Sample],
    labels: np.ndarray,
    features: np.ndarray,
    param_sets: Sequence[TreeParams],
) -> Iterator[list[tuple[list[Node], np.ndarray] | None]]:
    """Yield each round's :func:`boost` step for all ``param_sets``; ``None`` for finished models.

    Models with the same learning rate and L1 penalty share split searches until their trees differ.
    """
    models_by_key = defaultdict(list)
    for i, params in sorted(enumerate(param_sets), key=lambda item: item[1].gamma):
        if params.n_estimators:
            models_by_key[params.learning_rate, params.reg_alpha].append(i)
    base_preds = np.full(features.shape[1], labels.mean())
    groups = [(base_preds, model_ids) for model_ids in models_by_key.values()]
    n_rounds = max(params.n_estimators for params in param_sets)
    for n_trees, sample in enumerate(islice(samples, n_rounds), start=1):
        steps, next_groups = [None] * len(param_sets), []
        for prev_preds, model_ids in groups:
            residuals = labels - prev_preds[: len(labels)]
            root = Search(
                sample, sample.sums(residuals), residuals, param_sets[model_ids[0]]
            )
            models_by_tree = {}
            for i in model_ids:
                tree = grow_tree(root, param_sets[i])
                models_by_tree.setdefault(tuple(tree), (tree, []))[1].append(i)
            for tree, matching_ids in models_by_tree.values():
                preds = prev_preds + predict_tree(tree, features)
                for i in matching_ids:
                    steps[i] = tree, preds
                if active_ids := [
                    i for i in matching_ids if param_sets[i].n_estimators > n_trees
                ]:
                    next_groups.append((preds, active_ids))
        groups = next_groups
        yield steps


def boost_fits(
    binned: BinnedFeatures,
    rng: np.random.Generator,
    labels: np.ndarray,
    features: np.ndarray,
    param_sets: Sequence[TreeParams],
) -> Iterator[list[tuple[list[Node], np.ndarray] | None]]:
    """Run :func:`boost_jointly` on fresh samples. All ``param_sets`` must share ``sampling``."""
    if all(
        (params.max_depth, params.colsample_bytree, params.reg_alpha) == (1, 1, 0)
        for params in param_sets
    ):
        return _boost_stumps(binned, rng, labels, features, param_sets)
    return boost_jointly(
        draw_samples(binned, param_sets[0], rng), labels, features, param_sets
    )


def _boost_stumps(
    binned: BinnedFeatures,
    rng: np.random.Generator,
    labels: np.ndarray,
    features: np.ndarray,
    param_sets: Sequence[TreeParams],
) -> Iterator[list[tuple[list[Node], np.ndarray] | None]]:
    """Boost stumps without the overhead of deeper trees; bit-identical to :func:`boost_jointly`.

    Pairs of models are packed into the real and imaginary parts of one array, so a single pass
    over the rows sums the residuals of both. Padding bins are not scored.
    """
    feature_ids = [i for i, cuts in enumerate(binned.thresholds) if len(cuts)] or [0]
    slots = binned.slots(feature_ids)
    n_rows = len(labels)
    min_child_rows = max(param_sets[0].min_child_weight, 1)
    n_cuts = [[len(binned.thresholds[i])] for i in feature_ids]
    valid_slots = np.flatnonzero(np.arange(binned.width) <= n_cuts)
    reciprocals = 1 / np.arange(1.0, n_rows + 2)
    reciprocals[:min_child_rows] = 0
    sums = np.empty((len(feature_ids), binned.width), complex)
    flat_sums = sums.ravel()
    float_sums = sums.ravel().view(float)
    float_offsets = 2 * valid_slots
    child_scores, weights = np.empty((2, 2, len(valid_slots)))
    (scores, right), (left_weight, right_weight) = child_scores, weights

    def fit_stump(
        component: int, params: TreeParams, n_left: np.ndarray, n_sampled: int
    ) -> list[Node]:
        total = float_sums.item(2 * binned.width - 2 + component)
        np.subtract(
            total,
            float_sums[component:].take(float_offsets, None, scores, "clip"),
            right,
        )
        np.multiply(np.square(child_scores, child_scores), weights, child_scores)
        best_idx = int(np.add(scores, right, scores).argmax())
        best_score = scores.item(best_idx)
        gain = best_score - params.score(total, n_sampled)
        if not gain > params.gamma:
            return [Node(params.leaf_value(total, n_sampled))]
        best_idx = int(
            (
                scores[: best_idx + 1] >= best_score - TIE_TOLERANCE
                if best_score > TIE_TOLERANCE
                else left_weight > 0
            ).argmax()
        )
        column, cut = divmod(valid_slots.item(best_idx), binned.width)
        feature = feature_ids[column]
        left_sum = float_sums.item(float_offsets.item(best_idx) + component)
        return [
            Node(None, feature, binned.thresholds[feature].item(cut), gain, 1),
            Node(params.leaf_value(left_sum, n_left.item(best_idx))),
            Node(
                params.leaf_value(total - left_sum, n_sampled - n_left.item(best_idx))
            ),
        ]

    targets = labels.astype(float).repeat(2).view(complex)
    base_preds = np.full(2 * features.shape[1], labels.mean(), float).view(complex)
    preds_by_pair = dict.fromkeys(range(0, len(param_sets), 2), base_preds)
    n_rounds = max(params.n_estimators for params in param_sets)
    samples = _draw_samples_with_counts(
        slots, valid_slots, binned.width, param_sets[0].subsample, n_rounds, rng
    )
    for n_trees, (rows, n_left) in enumerate(samples):
        sampled_slots = slots.take(rows, axis=0).ravel()
        weight_by_count = reciprocals[: len(rows) + 1].copy()
        weight_by_count[-min_child_rows:] = 0
        weight_by_count.take(n_left, None, left_weight, "clip")
        weight_by_count[::-1].take(n_left, None, right_weight, "clip")
        steps = [None] * len(param_sets)
        for pair_start, prev_preds in preds_by_pair.items():
            active = [
                i
                for i, params in enumerate(param_sets[pair_start:][:2])
                if params.n_estimators > n_trees
            ]
            if not active:
                continue
            float_sums.fill(0)
            np.add.at(
                flat_sums,
                sampled_slots,
                (targets - prev_preds[:n_rows]).take(rows).repeat(len(feature_ids)),
            )
            np.add.accumulate(sums, 1, None, sums)
            trees = {
                i: fit_stump(i, param_sets[pair_start + i], n_left, len(rows))
                for i in active
            }
            last_leaves = complex(
                trees[active[0]][-1].value, trees[active[-1]][-1].value
            )
            preds_by_pair[pair_start] = preds = prev_preds + last_leaves
            for i, tree in trees.items():
                prev_model_preds, model_preds = (
                    (prev_preds.imag, preds.imag)
                    if i
                    else (prev_preds.real, preds.real)
                )
                if len(tree) > 1:
                    goes_left = (
                        features[tree[0].feature] < tree[0].threshold - LEFT_MARGIN
                    )
                    np.add(
                        prev_model_preds, tree[1].value, model_preds, where=goes_left
                    )
                steps[pair_start + i] = tree, model_preds
        yield steps


def _draw_samples_with_counts(
    slots: np.ndarray,
    valid_slots: np.ndarray,
    width: int,
    subsample: float,
    n_rounds: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each round's sampled rows and their per-feature cumulative counts at ``valid_slots``.

    Rows are sorted by slot (feature, then bin) and counted for many rounds at once with a blocked
    prefix sum: first within blocks small enough for counts to fit in a byte, then across blocks.
    """
    flat_slots = slots.ravel()
    count_dtype = np.min_scalar_type(len(slots))
    sorted_rows = np.zeros((len(flat_slots) // _BLOCK_SIZE + 1, _BLOCK_SIZE), np.intp)
    sort_order = flat_slots.astype(np.min_scalar_type(valid_slots[-1])).argsort(
        kind="stable"
    )
    sorted_rows.ravel()[1 : len(flat_slots) + 1] = sort_order // slots.shape[1]
    block_idx, offset = np.divmod(
        np.bincount(flat_slots, None, valid_slots[-1] + 1).cumsum()[valid_slots],
        _BLOCK_SIZE,
    )
    for batch_start in range(0, n_rounds, _ROUNDS_PER_DRAW):
        shape = min(_ROUNDS_PER_DRAW, n_rounds - batch_start), len(slots)
        sample_masks = rng.random(shape, np.float32) < subsample
        block_counts = (
            np.ascontiguousarray(sample_masks.T)
            .view(np.uint8)
            .take(sorted_rows.T, axis=0)
        )
        block_counts[0, 0] = 0
        for previous, current in pairwise(block_counts):
            current += previous
        # These sums may overflow, but subtracting the preceding features' counts cancels that out.
        counts = (
            np.add.accumulate(block_counts[-1], 0, count_dtype) - block_counts[-1]
        ).take(block_idx, axis=0)
        counts += block_counts[offset, block_idx]
        counts -= np.outer(
            (valid_slots // width).astype(count_dtype),
            counts[valid_slots.searchsorted(width) - 1],
        )
        for mask, n_left in zip(sample_masks, np.ascontiguousarray(counts.T)):
            yield mask.nonzero()[0], n_left.astype(np.intp)
