"""An interpretable, rule-based text quality classifier.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Shallow trees are
boosted on text statistics, the path to each node becomes a conjunctive rule, and a lasso logistic
regression weights the rules and drops most of them. The remaining rules are compiled into a
single Spark expression.
"""

from collections.abc import Iterator
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from tickerloom.llm.arrays import to_struct_array
from tickerloom.llm.frames import (
    CHUNK_BYTES,
    ColumnArrays,
    rebatch,
    repartition_if_small,
    sanitise_text,
    with_computed_columns,
)
from tickerloom.llm.samples import SampleLimits, draw_labelled_sample, sigmoid
from tickerloom.llm.text_statistics import STATISTICS, text_statistics
from tickerloom.models.boosting import (
    BinnedFeatures,
    Node,
    TreeParams,
    boost,
    draw_samples,
)

DEFAULT_TREE_PARAMS = TreeParams(
    n_estimators=60,
    max_depth=3,
    min_child_weight=2,
    subsample=0.6,
    colsample_bytree=0.5,
)
L1_PENALTY = 0.0005

_MAX_BINS = 256
_LASSO_STEPS = 600


class Condition(NamedTuple):
    """The predicate ``statistic < threshold`` if ``below``, else ``statistic >= threshold``."""

    statistic: str
    below: bool
    threshold: float

    def holds(self, statistics: dict[str, np.ndarray] | Column) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value < self.threshold if self.below else value >= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'<' if self.below else '>='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A model of the log odds of good quality: ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a Spark expression over a statistics struct."""
        terms = [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    bounds: SampleLimits = SampleLimits(),
    trees: TreeParams = DEFAULT_TREE_PARAMS,
    penalty: float = L1_PENALTY,
) -> RuleEnsemble:
    """Fit a rule ensemble on texts labelled 0 or 1 in ``column``, sampled up to ``bounds``.

    A higher ``penalty`` selects fewer rules. If either class is missing, the model has no rules and
    always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = draw_labelled_sample(docs, labels, column, bounds)
    if len(set(sample.labels)) < 2:
        return RuleEnsemble(float(np.log(sample.prior / (1 - sample.prior))), {})
    batches = rebatch([pa.record_batch({"text": sample.texts})], "text", CHUNK_BYTES)
    batches = [text_statistics(batch["text"]) for batch in batches]
    statistics = {
        name: np.concatenate([batch[name] for batch in batches]) for name in STATISTICS
    }
    rules = _generate_candidate_rules(statistics, sample.labels.astype(float), trees)
    design = np.array([_evaluate_rule(rule, statistics) for rule in rules], np.float32)
    # Reweight the classes, since the sample's class balance may differ from the corpus's.
    class_weights = np.array([1 - sample.prior, sample.prior]) / np.bincount(
        sample.labels
    )
    design = design.reshape(len(rules), len(sample.labels))
    intercept, weights = _fit_logistic_lasso(
        design, sample.labels, class_weights[sample.labels], penalty
    )
    rule_weights = {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
    return RuleEnsemble(intercept, rule_weights)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``statistics`` for the full ``text`` and ``score``, the probability of good quality.

    Null text is treated as empty, with all statistics 0. A value equal to a threshold counts as
    above it. Returns one row per input row, including duplicates, so empty input gives empty
    output. Other columns are preserved, nulls included, unless an added column has the same name.
    """
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    with_stats = with_computed_columns(
        repartition_if_small(docs),
        _compute_statistics,
        f"statistics struct<{fields}>",
        sanitise_text(),
    )
    return with_stats.withColumn("score", model.probability(col("statistics")))


def _compute_statistics(column: pa.Array) -> ColumnArrays:
    return {"statistics": to_struct_array(**text_statistics(column))}


def _evaluate_rule(
    rule: Rule, statistics: dict[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    while len(terms) > 1:
        terms = [
            reduce(add, terms[start : start + 2]) for start in range(0, len(terms), 2)
        ]
    return terms[0]


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray], labels: np.ndarray, trees: TreeParams
) -> list[Rule]:
    """Extract rules from boosted trees, keeping the shortest per distinct split of the sample."""
    features = np.stack([statistics[name] for name in STATISTICS])
    samples = draw_samples(
        BinnedFeatures(features, _MAX_BINS), trees, np.random.default_rng(0)
    )
    paths = [
        path
        for tree, _ in boost(samples, labels, features, trees)
        for path in _iter_tree_paths(tree)
    ]
    rules_by_split = {}
    for rule in sorted(paths, key=len):
        matches = _evaluate_rule(rule, statistics)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return list(rules_by_split.values())


def _iter_tree_paths(
    tree: list[Node], node_index: int = 0, path: Rule = ()
) -> Iterator[Rule]:
    node = tree[node_index]
    if node.feature is None:
        return
    for child, below in ((node.left, True), (node.left + 1, False)):
        condition = Condition(STATISTICS[node.feature], below, float(node.threshold))
        # A later condition on the same statistic in the same direction implies the earlier one.
        child_path = (
            *(earlier for earlier in path if earlier[:2] != condition[:2]),
            condition,
        )
        yield child_path
        yield from _iter_tree_paths(tree, child, child_path)


def _fit_logistic_lasso(
    design: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-penalised logistic regression by accelerated proximal gradient descent (FISTA).

    ``design`` has one row per rule and is centred to decouple the intercept from the weights.
    """
    sample_weights = sample_weights.astype(np.float32)
    labels = labels.astype(np.float32)
    means = design @ sample_weights
    centred = np.vstack([np.ones_like(sample_weights), design - means[:, None]])
    step_size = 4 / float(
        np.linalg.eigvalsh((centred * sample_weights) @ centred.T)[-1]
    )
    shrinkage = np.r_[0, np.full(len(design), step_size * penalty)].astype(np.float32)
    weights = lookahead = np.zeros(len(centred), np.float32)
    for iteration in range(_LASSO_STEPS):
        updated = lookahead - step_size * (
            centred @ (sample_weights * (sigmoid(lookahead @ centred) - labels))
        )
        previous = weights
        weights = updated - np.clip(updated, -shrinkage, shrinkage)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return float(weights[0] - weights[1:] @ means), weights[1:]
