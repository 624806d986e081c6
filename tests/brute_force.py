"""Brute-force reference for gradient boosting: evaluates every threshold on every row."""

import numpy as np


def shrunk(residual_sum, params):
    return np.sign(residual_sum) * np.maximum(
        np.abs(residual_sum) - params.reg_alpha, 0
    )


def find_best_split(rows, residuals, thresholds, params):
    """Return the feature and threshold with the largest gain above gamma, or ``None``."""
    total, count, candidates = residuals.sum(), len(residuals), []
    for feature, splits in enumerate(thresholds):
        left_mask = splits[:, None] - rows[:, feature] > 1e-10
        left_sums = left_mask @ residuals
        left_counts = left_mask.sum(axis=1)
        gains = (
            shrunk(left_sums, params) ** 2 / (left_counts + 1)
            + shrunk(total - left_sums, params) ** 2 / (count - left_counts + 1)
            - shrunk(total, params) ** 2 / (count + 1)
        )
        valid = np.minimum(left_counts, count - left_counts) >= max(
            params.min_child_weight, 1
        )
        candidates += [
            (feature, split, gain) for split, gain in zip(splits[valid], gains[valid])
        ]
    best_gain = max((gain for _, _, gain in candidates), default=-np.inf)
    return (
        min(c[:2] for c in candidates if c[2] >= best_gain - 1e-9)
        if best_gain > params.gamma
        else None
    )


def fit_tree(rows, residuals, thresholds, params, depth):
    """Fit a tree and return a leaf value or a (feature, threshold, left, right) tuple."""
    split = find_best_split(rows, residuals, thresholds, params) if depth else None
    if split is None:
        return params.learning_rate * shrunk(residuals.sum(), params) / (len(rows) + 1)
    left_mask = split[1] - rows[:, split[0]] > 1e-10
    subtrees = (
        fit_tree(rows[m], residuals[m], thresholds, params, depth - 1)
        for m in (left_mask, ~left_mask)
    )
    return (*split, *subtrees)


def predict_tree(tree, row):
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if threshold - row[feature] > 1e-10 else right
    return tree


def predict(base_score, trees, rows):
    return np.array(
        [base_score + sum(predict_tree(tree, row) for tree in trees) for row in rows]
    )


def get_candidate_thresholds(rows):
    unique_values = [np.unique(values) for values in rows.T]
    return [
        ((values[1:] + values[:-1]) / 2)[np.diff(values) > 1e-9]
        for values in unique_values
    ]


def fit_boosted_trees(rows, labels, params):
    """Fit gradient-boosted trees without subsampling."""
    thresholds = get_candidate_thresholds(rows)
    residuals = labels - labels.mean()
    trees = []
    for _ in range(params.n_estimators):
        trees.append(fit_tree(rows, residuals, thresholds, params, params.max_depth))
        residuals = residuals - predict(0, trees[-1:], rows)
    return trees
