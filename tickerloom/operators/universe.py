"""Select listings from the universe and join forecast results back to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct

from tickerloom import schemas
from tickerloom.operators.series import calendar_keys, series_keys
from tickerloom.operators.skew import is_broadcastable, join_skewed

BENCHMARK = "SPY"
ALL_TYPES = "all"
# Sentinel for the MAE and predicted return of a listing without a forecast.
NO_FORECAST = -1.0


def filter_listed(
    df: DataFrame, universe: DataFrame, may_be_hot: bool = False
) -> DataFrame:
    """Keep rows with an exact ticker match in ``universe``. Duplicate listings have no effect.

    Set ``may_be_hot`` if a ticker can have any number of rows rather than one per day.
    """
    tickers = universe.select("ticker")
    if is_broadcastable(tickers):
        return df.join(tickers, "ticker", "left_semi")
    if may_be_hot:
        return join_skewed(df, tickers.distinct(), ["ticker"]).select(*df.columns)
    return df.join(tickers.distinct(), "ticker", "left_semi")


def select_series(
    universe: DataFrame, keys: list[str], ticker_type: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return the distinct ``keys`` of the benchmark and all listings of ``ticker_type``."""
    selected_df = universe.where(isnotnull("ticker"))
    if ticker_type != ALL_TYPES:
        selected_df = selected_df.where(
            (col("type") == ticker_type) | (col("ticker") == benchmark)
        )
    return selected_df.select(*keys).distinct()


def mark_selected(universe: DataFrame, selection: DataFrame) -> DataFrame:
    """Add a ``selected`` flag indicating whether each listing's series is in ``selection``."""
    flags = selection.withColumn("selected", lit(True))
    joined_df = join_skewed(
        _pack_listings(universe, selection.columns), flags, selection.columns, "left"
    )
    return joined_df.select("listing.*", isnotnull("selected").alias("selected"))


def _pack_listings(universe: DataFrame, keys: list[str]) -> DataFrame:
    """Select ``keys`` and nest each row in a ``listing`` struct to avoid name conflicts in joins."""
    return universe.select(*keys, struct("*").alias("listing"))


def get_latest_closes(panel: DataFrame) -> DataFrame:
    """Return each series' latest ``date`` and the ``adj_close`` on that date."""
    return panel.groupBy(*series_keys(panel)).agg(
        F.max("date").alias("date"), max_by("adj_close", "date").alias("adj_close")
    )


def with_price_targets(universe: DataFrame, results: DataFrame) -> DataFrame:
    """Add or overwrite the forecast columns of every listing, preserving all other columns.

    ``results`` has one row per panel series, with the columns of :func:`get_latest_closes` plus
    ``status``, ``mae`` and ``predict_pct``, which are null when unavailable.
    """
    join_keys = series_keys(results)
    calendar_cols = calendar_keys(results)
    listings = universe.drop(*schemas.FORECAST_RESULTS.names)
    latest_dates = results.groupBy(*calendar_cols).agg(
        F.max("date").alias("predict_date")
    )

    joined_df = join_skewed(
        _pack_listings(listings, join_keys), results, join_keys, "left"
    )
    if calendar_cols:
        joined_df = join_skewed(joined_df, latest_dates, calendar_cols, "left")
    else:
        joined_df = joined_df.withColumn("predict_date", latest_dates.scalar())
    predict_pct = coalesce("predict_pct", lit(NO_FORECAST))
    return joined_df.select(
        "listing.*",
        coalesce("mae", lit(NO_FORECAST)).alias("mae"),
        (col("adj_close") * (1 + predict_pct)).alias("predict"),
        col("adj_close").alias("close_last"),
        "predict_date",
        predict_pct.alias("predict_pct"),
        coalesce("status", lit("no_data")).alias("status"),
    )
