"""Tests for price adjustment, rolling windows, calendars and period joins."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.building import (
    FeedBuilder,
    collect_columns_by_date,
    date_at_offset,
    make_df,
    collect_sorted_rows,
    make_series_df,
)
from tickerloom.operators.adjust import adjust_prices
from tickerloom.operators.periodic import join_by_interval
from tickerloom.operators.series import (
    date_window,
    forward_fill,
    with_rolling_maxima,
    with_rolling_sums,
)


@pytest.mark.parametrize(
    "close, dividends, factors",
    [
        ([100, 100, 50, 50, 60], [0, 2, 0, 5, 0], [0.882, 0.882, 0.9, 0.9, 1]),
        ([10, 0, None, 4, 8], [0, 1, 1, 6, None], [-0.5, -0.5, -0.5, -0.5, 1]),
        ([10, 5, 5], [0, 5, 0], [0, 0, 1]),
    ],
)
def test_dividends_adjust_same_day_and_earlier_prices(spark, close, dividends, factors):
    bars = make_series_df(spark, close=close, dividends=dividends).withColumn(
        "bar_id", lit(1)
    )
    assert collect_columns_by_date(adjust_prices(bars))["factor"] == pytest.approx(
        factors
    )


def test_days_without_bars_are_excluded_from_adjustment_and_rolling_max(spark):
    feeds = FeedBuilder()
    feeds.listing("A")
    for offset, close in [(0, 10.0), (2, 12.0), (3, 8.0), (4, 16.0), (5, None)]:
        feeds.bar("A", date_at_offset(offset), close)
    feeds.action("A", date_at_offset(1), dividends=5.0)
    history = collect_columns_by_date(feeds.market(spark).history(window=3))
    assert history["adj_close"] == [10, None, 12, 8, 16, None]
    assert history["real"] == [12, None, 16, None, None, None]


@pytest.mark.parametrize("step", [1, -1])
def test_rolling_windows_match_pandas(spark, step):
    values = pd.Series(np.random.default_rng(0).integers(-99, 99, 200), dtype=float)
    values[[3, 120]] = None
    sizes = [1, 2, 7, 8, 14, 49, 53]
    df = make_series_df(
        spark, x=[None if np.isnan(value) else value for value in values]
    )
    window, x = date_window(df), col("x")
    df = with_rolling_maxima(
        df, x, {f"max{size}": size for size in sizes}, window, step
    )
    df = with_rolling_sums(df, x, {f"sum{size}": size for size in sizes}, window, step)
    actual = collect_columns_by_date(df)
    for size in sizes:
        for agg_name in ("max", "sum"):
            expected = values[::-step].rolling(size).agg(agg_name).sort_index()
            assert actual[f"{agg_name}{size}"] == [
                None if np.isnan(x) else x for x in expected
            ]


def test_forward_fill_keeps_leading_nulls_and_is_idempotent(spark):
    filled_df = forward_fill(make_series_df(spark, x=[None, 2, None, 0, None]), ["x"])
    assert collect_columns_by_date(filled_df)["x"] == [None, 2, 2, 0, 0]
    assert collect_sorted_rows(forward_fill(filled_df, ["x"])) == collect_sorted_rows(
        filled_df
    )


def test_panel_forward_fills_only_selected_columns(spark):
    feeds = FeedBuilder()
    for ticker, offsets in [("A", [1]), ("B", [0, 2])]:
        feeds.listing(ticker)
        for offset in offsets:
            feeds.bar(ticker, date_at_offset(offset), 10.0 + offset)
    panel = feeds.market(spark).panel(fill=["close"])
    assert collect_sorted_rows(panel, "ticker", "date", "close", "volume") == [
        ("A", date_at_offset(0), None, None),
        ("A", date_at_offset(1), 11, 100),
        ("A", date_at_offset(2), 11, None),
        ("B", date_at_offset(0), 10, 100),
        ("B", date_at_offset(1), 10, None),
        ("B", date_at_offset(2), 12, 100),
    ]


@pytest.mark.parametrize("interval", ["date", "week", "month", "quarter"])
def test_joining_empty_source_adds_null_columns(spark, interval):
    empty_df = make_df(spark, "ticker string, date date, value double", [])
    joined_df = join_by_interval(make_series_df(spark, close=[1.0]), empty_df, interval)
    assert collect_sorted_rows(joined_df, "ticker", "date", "close", "value") == [
        ("A", date_at_offset(0), 1.0, None)
    ]


@pytest.mark.parametrize("per_ticker", [True, False])
def test_weekly_values_join_only_to_following_week(spark, per_ticker):
    daily_df = make_df(
        spark,
        "ticker string, date date",
        [("A", date_at_offset(n)) for n in (6, 7, 13, 14)],
    )
    weekly_df = make_df(
        spark,
        "date date, value int",
        [(date_at_offset(0), 1), (date_at_offset(6), 2), (date_at_offset(30), 3)],
    )
    if per_ticker:
        weekly_df = weekly_df.withColumn("ticker", lit("A"))
    next_week_rows = [
        (date_at_offset(offset), value) for offset in (7, 13) for value in (1, 2)
    ]
    expected = [(date_at_offset(6), None), *next_week_rows, (date_at_offset(14), None)]
    assert (
        collect_sorted_rows(
            join_by_interval(daily_df, weekly_df, "week", "left"), "date", "value"
        )
        == expected
    )
    assert collect_sorted_rows(
        join_by_interval(daily_df, weekly_df, "week"), "date", "value"
    ) == [(None, 3), *expected]


def test_unknown_intervals_and_colliding_columns_are_rejected(spark):
    daily_df = make_series_df(spark, close=[1.0])
    with pytest.raises(ValueError, match="period"):
        join_by_interval(daily_df, daily_df.drop("close"), "year")
    with pytest.raises(ValueError, match="close"):
        join_by_interval(daily_df, daily_df)
