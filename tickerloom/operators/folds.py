"""Assign expanding walk-forward folds and check which series have enough training data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from tickerloom.operators.features import has_all_features
from tickerloom.operators.series import series_keys

MIN_FOLDS = 2


@dataclass(frozen=True)
class WalkForward:
    """Configuration for walk-forward cross-validation.

    The last training rows of a series form up to ``max_folds`` validation ranges of ``size`` rows.
    Each fold is fitted on all rows before its validation range, excluding the last ``gap`` rows.
    """

    size: int = 750
    max_folds: int = 3
    gap: int = 0

    def __post_init__(self) -> None:
        if self.size < 1 or self.max_folds < MIN_FOLDS or self.gap < 0:
            raise ValueError(
                f"need size >= 1, max_folds >= {MIN_FOLDS} and gap >= 0: {self}"
            )


def with_folds(df: DataFrame, n_train: Column, folds: WalkForward) -> DataFrame:
    """Assign each series' ``n_train`` training rows to folds by ``position``.

    Adds ``n_train``, ``n_folds`` and ``has_folds``, which is true if there are enough folds and
    the first has at least one row to fit on. For training rows of those series, ``fold`` is the
    index of the validation fold, or -1 for rows before the first validation range.
    """
    n_folds = least(floor(n_train / folds.size), lit(folds.max_folds))
    n_initial = n_train - n_folds * folds.size
    position = col("position")
    has_folds = (n_folds >= MIN_FOLDS) & (n_initial > folds.gap)
    fold = when(position < n_initial, -1).otherwise(
        floor((position - n_initial) / folds.size)
    )
    return df.withColumns(
        {
            "n_train": n_train,
            "n_folds": n_folds.cast("int"),
            "has_folds": has_folds,
            "fold": when(has_folds, fold).cast("int"),
        }
    )


def training_status() -> Column:
    """Return ``ok`` for a trainable series, or the reason it cannot be trained."""
    return (
        when(~has_all_features(), "no_data")
        .when(col("lo") == col("hi"), "constant_label")
        .when(col("has_folds"), "ok")
        .otherwise("too_short")
    )


def filter_training_rows(examples: DataFrame) -> DataFrame:
    """Keep the training rows of series that have folds."""
    return examples.where(isnotnull("fold"))


def is_fit_row(fold: Column, folds: WalkForward) -> Column:
    """Return whether a training row is used to fit ``fold``."""
    validation_start = col("n_train") - (col("n_folds") - fold) * folds.size
    return col("position") < validation_start - folds.gap


def explode_folds(examples: DataFrame, folds: WalkForward) -> DataFrame:
    """Emit each training row once per ``fold`` that fits (``fits``) or validates on it."""
    validation_fold = col("own_fold")
    fold = col("fold")
    candidate_folds = sequence(greatest(validation_fold, lit(0)), col("n_folds") - 1)
    return (
        filter_training_rows(examples)
        .withColumnRenamed("fold", "own_fold")
        .withColumn("fold", explode(candidate_folds))
        .withColumn("fits", is_fit_row(fold, folds))
        .where(col("fits") | (validation_fold == fold))
    )


def compute_fold_ranges(examples: DataFrame, folds: WalkForward) -> DataFrame:
    """Return the fit and validation date ranges for each series and fold."""
    fit_date = when(col("fits"), col("date"))
    validation_date = when(~col("fits"), col("date"))
    return (
        explode_folds(examples, folds)
        .groupBy(*series_keys(examples), "fold")
        .agg(
            count(fit_date).alias("n_fit"),
            F.min(fit_date).alias("fit_start"),
            F.max(fit_date).alias("fit_end"),
            F.min(validation_date).alias("valid_start"),
            F.max(validation_date).alias("valid_end"),
        )
    )
