"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    least,
    lit,
    try_element_at,
)

from tickerloom.llm.convolution import NetworkSettings, TextNetwork, train_network
from tickerloom.llm.frames import (
    ColumnArrays,
    repartition_if_small,
    sanitise_text,
    with_computed_columns,
)
from tickerloom.llm.samples import SampleLimits, draw_labelled_sample

DEFAULT_THRESHOLD = 0.5
# Minimum number of texts per class required to calibrate a language's threshold.
MIN_EXAMPLES = 10

_SCORE_BINS = 200


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    bounds: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> TextNetwork:
    """Train the network on texts labelled 0 or 1 in ``column``, sampled within ``bounds``.

    If either class is missing, the model predicts the smoothed positive rate for every text,
    which is 0.5 when there are no labels.
    """
    return train_network(draw_labelled_sample(docs, labels, column, bounds), settings)


def score_toxicity(docs: DataFrame, model: TextNetwork) -> DataFrame:
    """Add ``score``, the toxicity probability computed from the full ``text`` and no other column.

    Null and empty texts score the same as a text that activates no filters. Returns one row per
    input row, including duplicates, so empty input gives empty output. Other columns pass through,
    including nulls; an existing ``score`` is replaced.
    """

    def score_batch(column: pa.Array) -> ColumnArrays:
        return {"score": model.probabilities(column)}

    return with_computed_columns(
        repartition_if_small(docs), score_batch, "score double", sanitise_text()
    )


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    language_col: str = "lang",
) -> dict[str, float]:
    """Return the ``score`` threshold that maximises F1 for each language with enough labels.

    Uses a score histogram over all labelled rows. Ties go to the threshold closest to the
    default.
    """
    distinct_labels = labels.select(
        "doc_id", col(column).cast("int").alias("label")
    ).distinct()
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1))
    binned_df = scored_df.select("doc_id", col(language_col).cast("string"), score_bin)
    binned_df = binned_df.toDF("doc_id", "lang", "step")
    labelled_df = binned_df.dropna().join(
        distinct_labels.where(col("label").isin(0, 1)), "doc_id"
    )
    histograms = {}
    for lang, label, bin_idx, count in (
        labelled_df.groupBy("lang", "label", "step").count().collect()
    ):
        histograms.setdefault(lang, np.zeros((2, _SCORE_BINS)))[label, bin_idx] = count
    return {
        lang: _best_threshold(histogram)
        for lang, histogram in histograms.items()
        if histogram.sum(axis=1).min() >= MIN_EXAMPLES
    }


def flag_toxic(
    scored_df: DataFrame, thresholds: dict[str, float], language_col: str = "lang"
) -> DataFrame:
    """Add ``threshold`` and ``flagged``, which is true when ``score`` is at or above the threshold.

    Languages that are null or missing from ``thresholds`` use the default threshold.
    """
    threshold_map = create_map(
        *(lit(item) for pair in sorted(thresholds.items()) for item in pair)
    )
    lang_threshold = try_element_at(
        threshold_map.cast("map<string, double>"), col(language_col).cast("string")
    )
    threshold = coalesce(lang_threshold, lit(DEFAULT_THRESHOLD))
    return scored_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _best_threshold(histogram: np.ndarray) -> float:
    false_positives, true_positives = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
    f1 = 2 * true_positives / (true_positives + false_positives + true_positives[0])
    best_thresholds = np.flatnonzero(f1 == f1.max()) / _SCORE_BINS
    return float(best_thresholds[np.abs(best_thresholds - DEFAULT_THRESHOLD).argmin()])
