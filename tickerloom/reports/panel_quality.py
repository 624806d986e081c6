"""Data quality reports on the effects of calendar alignment and forward filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    max_by,
    month,
    posexplode,
    quarter,
    sort_array,
    struct,
    weekofyear,
    when,
    year,
)

from tickerloom.functions.columns import count_where
from tickerloom.functions.dates import PERIODS, day_number, next_period_start
from tickerloom.functions.numbers import TOLERANCE
from tickerloom.market import MarketData
from tickerloom.operators.adjust import dividend_ratio
from tickerloom.operators.calendar import (
    align_to_calendar,
    build_calendar,
    is_valid_calendar_date,
)
from tickerloom.operators.feeds import TICKER_DAY
from tickerloom.operators.series import date_window, with_rolling_maxima
from tickerloom.scratch import materialize


def describe_calendar(market: MarketData) -> DataFrame:
    """Return each calendar date with its index, serial number, period keys and ticker counts."""
    day = col("date")
    coverage = (
        market.days()
        .where(is_valid_calendar_date(day))
        .groupBy(day)
        .agg(count("*").alias("n_tickers"), count("close").alias("n_priced"))
    )
    # The array has one element per date, so its size is bounded by the calendar length.
    sorted_days = coverage.agg(sort_array(collect_list(struct("*"))).alias("days"))
    indexed_days = sorted_days.select(posexplode("days")).select("pos", "col.*")
    return indexed_days.select(
        day,
        (col("pos") + 1).alias("day_index"),
        day_number(day).alias("date_num"),
        weekofyear(day).alias("iso_week"),
        month(day).alias("month_no"),
        quarter(day).alias("quarter_no"),
        year(day).alias("year_no"),
        *(next_period_start(day, period).alias(f"next_{period}") for period in PERIODS),
        "n_tickers",
        "n_priced",
    )


def compute_price_staleness(market: MarketData) -> DataFrame:
    """Return each listed ticker's latest adjusted close and its age in shared calendar rows.

    No later bar has a close, so only the same day's dividend adjusts that price. It can therefore
    be computed with an aggregation, without sorting the history.
    """
    close = col("close")
    calendar = build_calendar(materialize(market.dates(), "dates"))
    adj_close = close * dividend_ratio(close, col("dividends"))
    latest_closes = (
        market.days()
        .where(close.isNotNull() & is_valid_calendar_date(col("date")))
        .groupBy("ticker")
        .agg(max_by(adj_close, "date").alias("close_last"), F.max("date").alias("date"))
        .join(calendar, "date")
    )
    last_date = calendar.where(col("day_index") > 0).agg(F.max("date")).scalar()
    tickers = market.universe.select("ticker").dropna().distinct()
    return tickers.join(latest_closes, "ticker", "left").select(
        "ticker",
        "close_last",
        col("date").alias("priced_on"),
        last_date.alias("predict_date"),
        (col("last_index") - col("day_index")).cast("bigint").alias("stale_rows"),
    )


def find_fill_runs(market: MarketData) -> DataFrame:
    """Find the runs of consecutive forward-filled panel rows that follow a ticker's bars."""
    days = market.days().select(
        *TICKER_DAY,
        "dividends",
        col("dividends").alias("own_dividends"),
        when(isnotnull("bar_id"), col("date")).alias("last_bar"),
    )
    calendar = build_calendar(materialize(market.dates(), "dates"))
    panel = align_to_calendar(days, calendar, fill=["dividends", "last_bar"])
    is_repeated_dividend = (col("dividends") != 0) & isnull("own_dividends")
    runs = (
        panel.where(col("date") > col("last_bar"))
        .groupBy("ticker", "last_bar")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_rows"),
            count_where(is_repeated_dividend).alias("repeated_dividends"),
        )
    )
    is_open_ended = col("end_date") == calendar.agg(F.max("date")).scalar()
    return runs.select(
        "ticker",
        "start_date",
        "end_date",
        "n_rows",
        is_open_ended.alias("open_ended"),
        "repeated_dividends",
    )


def compute_peak_gaps(market: MarketData, window: int) -> DataFrame:
    """Compare each ticker's peak over ``window`` calendar rows with its peak over ``window`` bars."""
    history = market.history(window).select(*TICKER_DAY, "adj_close", "real")
    panel = align_to_calendar(history, market.calendar(), fill=["adj_close"])
    priced_rows = panel.where(isnotnull("adj_close"))
    peaks = with_rolling_maxima(
        priced_rows, col("adj_close"), {"peak": window}, date_window(panel)
    )
    gap = (col("real") - col("peak")) / col("real")
    return (
        peaks.where(col("real") > 0)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_compared"),
            count_where(gap > TOLERANCE).alias("n_different"),
            avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )
