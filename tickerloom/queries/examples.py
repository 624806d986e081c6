"""Queries for the features, labels and folds used in model training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickerloom.market import MarketData
from tickerloom.models.settings import DEFAULT_SETTINGS
from tickerloom.models.training import build_examples
from tickerloom.operators import features
from tickerloom.operators.adjust import DEFAULT_WINDOW
from tickerloom.operators.folds import compute_fold_ranges
from tickerloom.reports import returns, training_data


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's eight features for every ticker and panel date."""
    return features.build_feature_matrix(
        MarketData.from_folder(spark, data_dir).panel(), DEFAULT_WINDOW
    )


def trailing_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features with a trailing volume ratio to avoid leaking future volume."""
    panel = MarketData.from_folder(spark, data_dir).panel()
    return features.build_feature_matrix(panel, DEFAULT_WINDOW, "trailing")


def _build_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    panel = MarketData.from_folder(spark, data_dir).panel()
    examples = build_examples(panel, replace(DEFAULT_SETTINGS, label_kind=kind))
    return examples.select("ticker", "date", "label", "lo", "hi", "scaled", "role")


def max_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature row's role and maximum return within 250 rows, scaled per ticker."""
    return _build_labels(spark, data_dir, "max")


def point_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature row's role and return exactly 250 rows ahead, scaled per ticker."""
    return _build_labels(spark, data_dir, "point")


def horizon_label_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise max and point forward returns by horizon to help choose the forecast window."""
    panel = MarketData.from_folder(spark, data_dir).panel()
    return returns.summarise_returns_by_horizon(panel, horizons=(20, 60, 125, 250, 500))


def ticker_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticker can be forecast, with the reason if it cannot."""
    market = MarketData.from_folder(spark, data_dir)
    examples = build_examples(market.panel(), DEFAULT_SETTINGS)
    return training_data.summarise_readiness(examples, market.universe)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fit and validation date ranges of each ticker's expanding folds."""
    examples = build_examples(
        MarketData.from_folder(spark, data_dir).panel(), DEFAULT_SETTINGS
    )
    return compute_fold_ranges(examples, DEFAULT_SETTINGS.folds)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and label correlation per trainable ticker."""
    examples = build_examples(
        MarketData.from_folder(spark, data_dir).panel(), DEFAULT_SETTINGS
    )
    return training_data.screen_features(examples)


def feature_cut_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 256 equal-frequency bins per feature, as split candidates."""
    return training_data.estimate_cut_points(feature_matrix(spark, data_dir), bins=256)
