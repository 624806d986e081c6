"""Reports that profile the training examples before model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from tickerloom.functions.numbers import TOLERANCE
from tickerloom.operators.features import FEATURES, feature_name, unpivot_features
from tickerloom.operators.folds import filter_training_rows
from tickerloom.operators.sketches import estimate_quantiles


def summarise_readiness(examples: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each listed ticker's row and fold counts, and whether it can be forecast."""
    counts = examples.groupBy("ticker", "n_train", "n_folds", "status").agg(
        count("*").alias("n_features")
    )
    defaults = {"n_features": 0, "n_train": 0, "n_folds": 0, "status": "no_data"}
    tickers = universe.select("ticker").dropna().distinct()
    readiness = tickers.join(counts, "ticker", "left").fillna(defaults)
    return readiness.select("ticker", *defaults)


def screen_features(examples: DataFrame) -> DataFrame:
    """Compute each feature's mean, standard deviation and label correlation per trainable ticker."""
    has_variance = F.max("value") - F.min("value") > TOLERANCE
    stddev = stddev_pop("value")
    pearson = try_divide(covar_pop("value", "label"), stddev * stddev_pop("label"))
    # Clamp to [-1, 1], since rounding error can push a perfect correlation out of range.
    correlation = pearson / greatest(F.abs(pearson), lit(1.0))
    return (
        unpivot_features(filter_training_rows(examples), "ticker", "label")
        .groupBy("ticker", "feature_no")
        .agg(
            feature_name(col("feature_no")).alias("feature"),
            count("*").alias("n_rows"),
            avg("value").alias("mean_value"),
            stddev.alias("std_value"),
            when(has_variance, correlation).alias("correlation"),
        )
        .drop("feature_no")
    )


def estimate_cut_points(features: DataFrame, bins: int) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each feature across all tickers."""
    estimates = estimate_quantiles(
        features, [], FEATURES, [cut / bins for cut in range(1, bins)]
    )
    return (
        estimates.select(
            "n_rows", posexplode(array(*FEATURES)).alias("feature_no", "cuts")
        )
        .select("*", posexplode("cuts").alias("at", "cut_value"))
        .select(
            feature_name(col("feature_no")).alias("feature"),
            (col("at") + 1).alias("cut_no"),
            "n_rows",
            "cut_value",
        )
    )
