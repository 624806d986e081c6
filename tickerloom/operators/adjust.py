"""Dividend adjustment and the realised forward maximum."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, product, when

from tickerloom.operators.series import (
    partition_by_series,
    series_keys,
    cumulative_window,
    with_rolling_maxima,
)

# The forecast horizon in rows: about one year of trading days.
DEFAULT_WINDOW = 250


def dividend_ratio(close: Column, dividends: Column) -> Column:
    """Return ``(close - dividends) / close``, or 1 if there is no dividend or no positive close.

    A dividend at or above the close gives a zero or negative ratio, which is not clamped.
    """
    return coalesce(when(close > 0, (close - dividends) / close), lit(1.0))


def dividend_factor(
    close: Column, dividends: Column, desc_window: WindowSpec
) -> Column:
    """Return the cumulative product of the dividend ratios of this row and all later rows.

    Accumulating in descending date order takes a single pass, whereas an unbounded-following
    frame would take one pass per row.
    """
    return product(dividend_ratio(close, dividends)).over(
        cumulative_window(desc_window)
    )


def bars_desc_window(adjusted: DataFrame) -> WindowSpec:
    """Return a window partitioned by series and ``has_bar``, ordered by descending date."""
    return Window.partitionBy(*series_keys(adjusted), "has_bar").orderBy(desc("date"))


def adjust_prices(daily_rows: DataFrame) -> DataFrame:
    """Add ``has_bar``, ``factor`` and ``adj_close`` to the output of ``feeds.join_days``.

    A dividend on a day without a bar has no effect. Splits are never applied, because the feed's
    prices are already split-adjusted. The result is partitioned by series.
    """
    factor = dividend_factor(
        col("close"), col("dividends"), bars_desc_window(daily_rows)
    )
    return (
        partition_by_series(daily_rows.withColumn("has_bar", isnotnull("bar_id")))
        .withColumn("factor", factor)
        .withColumn("adj_close", col("close") * col("factor"))
    )


def with_realised_peak(adjusted: DataFrame, window: int) -> DataFrame:
    """Add ``real``: the highest adjusted close among this bar and the next ``window - 1``.

    It is null unless all of these bars have an adjusted close. Days without a bar are skipped.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    window_spec = bars_desc_window(adjusted)
    return with_rolling_maxima(
        adjusted, col("adj_close"), {"real": window}, window_spec, step=-1
    )
