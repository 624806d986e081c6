"""Store the aligned, filled panel for forecasting, export it in wide format, or add listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom import schemas
from tickerloom.market import MarketData
from tickerloom.operators.calendar import (
    build_calendar,
    extend_panel,
    is_valid_calendar_date,
)
from tickerloom.operators.feeds import TICKER_DAY
from tickerloom.scratch import materialize, scratch_scope
from tickerloom.sources.exports import export_parquet
from tickerloom.sources.inputs import read_panel
from tickerloom.sources.warehouse import StoredTable
from tickerloom.sources.wide_files import export_wide_panels


def run_panel(market: MarketData, output: str) -> DataFrame:
    """Overwrite ``output`` with the market's panel as Parquet, and return the stored panel."""
    panel = market.panel()
    export_parquet(panel, output)
    return read_panel(panel.sparkSession, output)


def run_wide_panels(market: MarketData, output: str) -> None:
    """Overwrite ``output`` with one wide CSV per dataset, each aligned to its own calendar."""
    with scratch_scope(market.universe.sparkSession):
        export_wide_panels(market.dataset_panels(), output)


def panel_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the panel table at ``path``, for use with :func:`add_listings`."""
    return StoredTable(spark, path, schemas.PANEL, key=TICKER_DAY)


def add_listings(market: MarketData, table: StoredTable) -> DataFrame:
    """Merge the market's new tickers into a stored panel and return the inserted rows.

    Their ``reason`` is ``new_ticker``, or ``new_date`` when an existing ticker is extended to a
    date that only the new tickers have. Existing tickers are not recomputed from the feeds; their
    new rows are forward-filled from the previous row.
    """
    existing_df = table.read()
    tickers = market.universe.select("ticker").distinct()
    missing_tickers = tickers.join(
        existing_df.select("ticker").distinct(), "ticker", "left_anti"
    )
    new_market = market.listing(materialize(missing_tickers, "newcomers"))

    existing_dates = existing_df.select("date", lit(True).alias("known"))
    new_dates = new_market.dates().where(is_valid_calendar_date(col("date")))
    all_dates = existing_dates.union(new_dates.select("date", lit(False)))
    dates = materialize(
        all_dates.groupBy("date").agg(F.max("known").alias("known")), "dates"
    )

    new_panel = new_market.panel(calendar=build_calendar(dates))
    filled_df = extend_panel(existing_df, dates).withColumn("reason", lit("new_date"))
    inserts_df = materialize(
        new_panel.withColumn("reason", lit("new_ticker")).unionByName(filled_df),
        "added",
    )
    table.merge(inserts_df)
    return inserts_df
