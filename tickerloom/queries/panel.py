"""Queries for the shared calendar, the forward-filled panel and joins to other data sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.market import MarketData
from tickerloom.operators import periodic
from tickerloom.operators.adjust import DEFAULT_WINDOW
from tickerloom.operators.feeds import TICKER_DAY, deduplicate_volatilities
from tickerloom.operators.universe import filter_listed
from tickerloom.plans import panel
from tickerloom.reports import panel_quality
from tickerloom.schemas import ACTION_FIELDS
from tickerloom.scratch import new_scratch_folder
from tickerloom.sources import wide_files
from tickerloom.sources.inputs import read_table


def panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tickers' adjusted prices and actions, calendar-aligned and forward-filled."""
    return panel.run_panel(
        MarketData.from_folder(spark, data_dir), new_scratch_folder(spark, "panel")
    )


def panel_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each dataset's panel as a wide CSV and return the lines read back from the files."""
    output_dir = new_scratch_folder(spark, "wide")
    panel.run_wide_panels(MarketData.from_folder(spark, data_dir), output_dir)
    return wide_files.read_wide_lines(spark, output_dir)


def panel_wide_reimport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each dataset's wide CSV back into the long-format panel used as forecast input."""
    output_dir = new_scratch_folder(spark, "wide")
    panel.run_wide_panels(MarketData.from_folder(spark, data_dir), output_dir)
    return wide_files.read_wide_panels(spark, output_dir)


def panel_add_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a stored stocks-only panel to all listings and return the added rows."""
    market = MarketData.from_folder(spark, data_dir)
    table = panel.panel_table(spark, new_scratch_folder(spark, "table"))
    table.replace(market.listing(market.universe.where(col("type") == "stock")).panel())
    return panel.add_listings(market, table)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared calendar with spreadsheet serial dates, period keys and daily coverage."""
    return panel_quality.describe_calendar(MarketData.from_folder(spark, data_dir))


def last_close_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest adjusted close and its staleness as of the forecast date."""
    return panel_quality.compute_price_staleness(
        MarketData.from_folder(spark, data_dir)
    )


def panel_fill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forward-filled runs (holidays, halts, delistings) and count the dividends they repeat."""
    return panel_quality.find_fill_runs(MarketData.from_folder(spark, data_dir))


def calendar_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the calendar-aligned peak used in training falls below the realised peak."""
    return panel_quality.compute_peak_gaps(
        MarketData.from_folder(spark, data_dir), DEFAULT_WINDOW
    )


def _join_periodic_series(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    market = MarketData.from_folder(spark, data_dir)
    observations = periodic.get_observations(
        read_table(spark, data_dir, "ticker_series"), period
    )
    listed = filter_listed(observations, market.universe, may_be_hot=True)
    return periodic.join_by_interval(
        market.bars().select(*TICKER_DAY, "close"), listed, period
    )


def weekly_series_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's weekly value to its trading days in the following week."""
    return _join_periodic_series(spark, data_dir, "week")


def monthly_series_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's monthly value to its trading days in the following month."""
    return _join_periodic_series(spark, data_dir, "month")


def quarterly_series_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's quarterly value to its trading days in the following quarter."""
    return _join_periodic_series(spark, data_dir, "quarter")


def market_series_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the market-wide values for the previous week, month and quarter."""
    closes = MarketData.from_folder(spark, data_dir).bars().select(*TICKER_DAY, "close")
    return periodic.attach_market_values(
        closes, read_table(spark, data_dir, "market_series")
    )


def option_vols_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join option volatilities to prices and actions, keeping all dates from every source."""
    market = MarketData.from_folder(spark, data_dir)
    volatilities = deduplicate_volatilities(read_table(spark, data_dir, "option_vols"))
    history = market.history().select(
        *TICKER_DAY, *ACTION_FIELDS, "close", "adj_close", "volume"
    )
    return periodic.join_by_interval(
        history, filter_listed(volatilities, market.universe)
    )


def mixed_frequency_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's periodic values to the daily panel, lagged one period and forward-filled."""
    prices = (
        MarketData.from_folder(spark, data_dir).panel().select(*TICKER_DAY, "adj_close")
    )
    return periodic.attach_ticker_values(
        prices, read_table(spark, data_dir, "ticker_series")
    )
