"""Queries that build and report on the long-format, dividend-adjusted price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickerloom import schemas
from tickerloom.market import MarketData
from tickerloom.operators.adjust import adjust_prices
from tickerloom.plans import history
from tickerloom.queries import EARLIER_RUN
from tickerloom.reports import returns
from tickerloom.scratch import new_scratch_folder
from tickerloom.sources.warehouse import StoredTable


def adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closing price, adjusted for dividends paid on or after its date."""
    bars = adjust_prices(MarketData.from_folder(spark, data_dir).days()).where(
        "has_bar"
    )
    return bars.select("ticker", "date", "close", "dividends", "factor", "adj_close")


def history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the adjusted history as CSV, including the highest price over the next 250 bars."""
    market = MarketData.from_folder(spark, data_dir)
    return history.run_history(market, new_scratch_folder(spark, "history"))


def history_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a stale warehouse table from a new export and aggregate it by ticker."""
    market = MarketData.from_folder(spark, data_dir)
    export_dir = new_scratch_folder(spark, "history")
    table = StoredTable(spark, new_scratch_folder(spark, "table"), schemas.HISTORY)
    history.refresh_history_table(market.fetched_before(EARLIER_RUN), export_dir, table)
    history.refresh_history_table(market, export_dir, table)
    return (
        table.read()
        .groupBy("ticker")
        .agg(
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("adj_close").alias("n_adj_close"),
            count("real").alias("n_real"),
            F.sum("adj_close").alias("sum_adj_close"),
            F.sum("real").alias("sum_real"),
            F.max("volume").alias("max_volume"),
        )
    )


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer downloads into a stored history and report how each row changed."""
    market = MarketData.from_folder(spark, data_dir)
    table = history.maintained_history(spark, new_scratch_folder(spark, "table"))
    history.merge_history(market.fetched_before(EARLIER_RUN), table, "earlier")
    history.merge_history(market.fetched_since(EARLIER_RUN), table, "newer")
    return history.history_with_changes(table, "newer")


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise restatements from newer downloads that an append-only load would miss."""
    return returns.summarise_restatements(
        MarketData.from_folder(spark, data_dir), EARLIER_RUN
    )


def upside_over_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's realised upside with the benchmark's on matching dates, by year."""
    return returns.compare_upside_to_benchmark(MarketData.from_folder(spark, data_dir))


def upside_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of realised upside to help identify outlier forecasts."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    return returns.estimate_upside_quantiles(
        MarketData.from_folder(spark, data_dir).history(), quantiles
    )
