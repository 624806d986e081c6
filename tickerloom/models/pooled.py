"""A single boosted model across all tickers, fitted from aggregated statistics.

An ensemble of stumps contributes one value per feature and bin. Under squared error, the residual
sum of any bin can therefore be derived from the per-bin label sums and the bin co-occurrence
counts. Spark aggregates these once. Their size depends only on the number of bins, and boosting on
them gives the same trees as boosting on the rows, without rescanning the data for each tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expm1,
    floor,
    from_json,
    greatest,
    isnotnull,
    lead,
    lit,
    log,
    log1p,
    max_by,
    posexplode,
    rint,
    signum,
    sqrt,
    when,
)

from tickerloom.functions.columns import count_where
from tickerloom.functions.dates import date_literal
from tickerloom.models.boosting import SplitFinder, TreeParams
from tickerloom.operators.features import FEATURES
from tickerloom.operators.series import date_window, series_keys, cumulative_window
from tickerloom.operators.skew import running_sum, with_running
from tickerloom.scratch import materialize

POOLED_PARAMS = TreeParams(n_estimators=200, min_child_weight=250)
BINS = 256
# Log-scale ranges are about 0.1% of their values' magnitude wide, with a minimum width near zero.
_RANGES_PER_E_FOLD = 1024
_RANGE_SCALE = 1e4

# Ascending cut points per feature. Each is the inclusive lower bound of a bin.
Cuts = Mapping[str, Sequence[float]]


def compute_exact_cuts(examples: DataFrame, features: Sequence[str], bins: int) -> Cuts:
    """Compute exact quantiles that split each feature into at most ``bins`` equal-frequency bins.

    Unlike approximate quantiles, these do not depend on row order, so fits are reproducible.
    Values are first counted in narrow ranges; only ranges containing a cut point are then sorted.
    """
    columns = array(*(col(name).cast("double") + 0.0 for name in features))
    value = col("value")
    n_rows = max(examples.count(), 1)
    range_id = signum(value) * rint(
        log(F.abs(value) * _RANGE_SCALE + 1) * _RANGES_PER_E_FOLD
    )
    values = examples.select(posexplode(columns).alias("feature", "value"))
    values = values.withColumn("range", range_id)
    keys = ["feature", "range"]

    def bin_index(n_before: Column) -> Column:
        return floor(n_before * bins / n_rows)

    range_stats = values.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.min(value).alias("value"),
        F.max(value).alias("last"),
    )
    # The number of ranges is bounded by the span of a double, not by the number of examples.
    range_window = cumulative_window(Window.partitionBy("feature").orderBy("range"))
    before, count = col("before"), col("count")
    ranges = materialize(
        range_stats.withColumn("before", F.sum(count).over(range_window) - count),
        "ranges",
    )
    cut_ranges = ranges.where(
        (value < col("last")) & (bin_index(before) < bin_index(before + count - 1))
    )
    candidates = values.join(broadcast(cut_ranges.select(*keys, before)), keys)
    counts = materialize(candidates.groupBy("feature", before, value).count(), "values")
    ranked = with_running(
        counts, ["feature", "before"], ["value"], running_sum("through", count)
    )
    binned = ranges.select("feature", bin_index(before).alias("share"), value).union(
        ranked.select("feature", bin_index(before + col("through") - count), value)
    )
    bin_starts = (
        binned.where("share > 0")
        .groupBy("feature", "share")
        .agg(F.min(value))
        .collect()
    )
    return {
        name: sorted(
            value for feature, _, value in bin_starts if feature == feature_idx
        )
        for feature_idx, name in enumerate(features)
    }


def with_bins(rows: DataFrame, cuts: Cuts) -> DataFrame:
    """Add ``bins``, an array with the bin index of each feature in ``cuts``."""
    bin_cols = {name: f"_bin_{name}" for name in cuts if cuts[name]}
    if bin_cols:
        rows = Bucketizer(
            splitsArray=[[-np.inf, *cuts[name], np.inf] for name in bin_cols],
            inputCols=list(bin_cols),
            outputCols=list(bin_cols.values()),
        ).transform(rows)
    bins = (col(bin_cols[name]).cast("int") if cuts[name] else lit(0) for name in cuts)
    return rows.withColumn("bins", array(*bins)).drop(*bin_cols.values())


def transform_label(best_return: Column) -> Column:
    """Transform a best-return label to the scale used for training.

    Best returns are non-negative and long-tailed. The square root of the log return is roughly
    symmetric, so its mean maps back to near the median, which minimises absolute error.
    """
    return sqrt(log1p(best_return))


@dataclass(frozen=True)
class PooledModel:
    """An additive model: a base score plus the summed stump contributions per feature and bin."""

    base: float
    cuts: Cuts
    contributions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        params: TreeParams = POOLED_PARAMS,
        features: Sequence[str] = FEATURES,
        bins: int = BINS,
    ) -> PooledModel | None:
        """Fit boosted stumps to the best-return ``label``, or return ``None`` without examples."""
        if (params.max_depth, params.subsample, params.colsample_bytree) != (1, 1, 1):
            raise ValueError("the pooled model boosts stumps on all rows and features")
        cuts = compute_exact_cuts(examples, features, bins)
        cooccurrence, label_sums = _bin_statistics(
            with_bins(examples, cuts), len(features), bins
        )
        counts = cooccurrence.diagonal().reshape(-1, bins)
        if not counts.any():
            return None
        base = label_sums[0].sum() / counts[0].sum()
        contributions = np.zeros(counts.shape)
        finder = SplitFinder(counts.cumsum(axis=1), params.min_child_weight)
        for _ in range(params.n_estimators):
            residuals = (
                label_sums
                - base * counts
                - (cooccurrence @ contributions.ravel()).reshape(-1, bins)
            )
            split = finder.best(residuals.cumsum(axis=1), params)
            if split is None:
                break
            contributions[split.feature] += np.where(
                np.arange(bins) <= split.cut, *split.values
            )
        return cls(float(base), cuts, contributions)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, the predicted best return for each feature row."""
        raw_score = lit(self.base)
        for feature_idx, values in enumerate(self.contributions):
            lookup = from_json(lit(json.dumps(values.tolist())), "array<double>")
            raw_score = raw_score + lookup[col("bins")[feature_idx]]
        prediction = expm1(F.pow(greatest(raw_score, lit(0.0)), 2))
        return (
            with_bins(rows, self.cuts).withColumn("prediction", prediction).drop("bins")
        )


def _bin_statistics(
    binned: DataFrame, n_features: int, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin co-occurrence matrix and the per-bin label sums."""
    total_bins = n_features * bins
    pairs = list(combinations_with_replacement(range(n_features), 2))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(pairs), bins * bins), np.int64)
        sums = np.zeros((n_features, bins), np.int64)
        for batch in batches:
            *feature_bins, target = (
                column.to_numpy().astype(np.int64) for column in batch.columns
            )
            for feature_sums, bin_indices in zip(sums, feature_bins):
                np.add.at(feature_sums, bin_indices, target)
            for pair_counts, (i, j) in zip(counts, pairs):
                np.add.at(pair_counts, feature_bins[i] * bins + feature_bins[j], 1)
        for pair_counts, (i, j) in zip(counts, pairs):
            nonzero_idx = pair_counts.nonzero()[0]
            bin_i, bin_j = np.divmod(nonzero_idx, bins)
            cells = (i * bins + bin_i) * total_bins + j * bins + bin_j
            columns = [cells, pair_counts[nonzero_idx], sums[i, bin_i] * (i == j)]
            yield pa.record_batch(columns, ["cell", "count", "target"])

    # Use fixed-point labels: integer sums are order-independent, which keeps the fit reproducible.
    scale_factor = 1e5
    target = rint(transform_label(col("label")) * scale_factor).try_cast("bigint")
    # The result has at most one row per pair of bins, regardless of the number of examples.
    totals = (
        binned.select(
            *(col("bins")[i] for i in range(n_features)), target.alias("target")
        )
        .where(isnotnull("target"))
        .mapInArrow(aggregate_partition, "cell bigint, count bigint, target bigint")
        .groupBy("cell")
        .agg(F.sum("count"), F.sum("target"))
    )
    cell, count, target_sum = (column.to_numpy() for column in totals.toArrow().columns)
    row_idx, col_idx = np.divmod(cell, total_bins)
    cooccurrence = np.zeros((total_bins, total_bins))
    label_sums = np.zeros(total_bins)
    cooccurrence[row_idx, col_idx] = cooccurrence[col_idx, row_idx] = count
    label_sums[row_idx[row_idx == col_idx]] = (
        target_sum[row_idx == col_idx] / scale_factor
    )
    return cooccurrence, label_sums.reshape(-1, bins)


def evaluate_pooled(
    labelled: DataFrame,
    fit_before: str,
    holdout_from: str,
    features: Sequence[str] = FEATURES,
    bins: int = BINS,
) -> DataFrame:
    """Fit on the earlier examples, then return each series' holdout errors and latest prediction.

    ``baseline_mae`` is the error of always predicting the mean training label.
    """
    required_cols = dict.fromkeys(
        [*series_keys(labelled), "date", "adj_close", "label", *features]
    )
    is_last = lead("date").over(date_window(labelled)).isNull()
    labelled = materialize(
        labelled.select(*required_cols, is_last.alias("is_last")), "examples"
    )
    day, label = col("date"), col("label")
    is_example = (col("adj_close") > 0) & label.isNotNull()
    train_rows = labelled.where(is_example & (day < date_literal(fit_before)))
    is_holdout = is_example & (day >= date_literal(holdout_from))

    model = PooledModel.fit(train_rows, POOLED_PARAMS, features, bins)
    scoring_rows = labelled.where(is_holdout | col("is_last"))
    null_predictions = scoring_rows.withColumn("prediction", lit(None).cast("double"))
    scored = model.predict(scoring_rows) if model else null_predictions
    scored = scored.withColumn("mean_label", train_rows.agg(avg(label)).scalar())
    return scored.groupBy(*series_keys(labelled)).agg(
        count_where(is_holdout).alias("n_holdout"),
        avg(when(is_holdout, F.abs(label - col("prediction")))).alias("holdout_mae"),
        avg(when(is_holdout, F.abs(label - col("mean_label")))).alias("baseline_mae"),
        max_by("prediction", day).alias("predict_pct"),
    )
