"""Tests that the calendar parses each distinct date once rather than once per feed row."""

from tests.building import collect_sorted_rows, make_small_market, write_data_folder
from tickerloom.market import MarketData

# Synthetic timestamps covering very old, duplicate and unparseable dates.
EDGE_CASE_TIMESTAMPS = [
    "1979-12-31 00:00:00-05:00",
    "1980-01-01",
    "2031-05-06 00:00:00+09:00",
    "2031-05-06T23:00",
    "2031-05-0712",
    "2031-02-30 00:00:00",
    "2031-5-8 00:00:00",
    " 2031-05-09",
    "0000-01-01",
    "",
]


def test_dates_are_parsed_after_deduplication(spark, tmp_path):
    feeds = make_small_market()
    for timestamp in EDGE_CASE_TIMESTAMPS:
        feeds.bar("SPY", timestamp, 1.0)
    feeds.action("SPY", "1970-01-02 00:00:00-05:00", 0.5)
    feeds.bar("UNLISTED", "2032-01-01 00:00:00-05:00", 1.0)
    market = MarketData.from_folder(
        spark, write_data_folder(tmp_path, **feeds.tables())
    )

    plan = market.dates()._jdf.queryExecution().executedPlan().toString()
    post_shuffle_plan, pre_shuffle_plan = plan.split("Exchange hashpartitioning", 1)
    assert (
        "regexp_extract" in post_shuffle_plan
        and "regexp_extract" not in pre_shuffle_plan
    )
    assert collect_sorted_rows(market.dates()) == collect_sorted_rows(
        market.days().select("date").distinct()
    )
