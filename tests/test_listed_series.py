"""Tests that filtering to the listed tickers of a large universe avoids a sort-merge join."""

import re

from tests.building import collect_sorted_rows, make_small_market


def find_ticker_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        r"(\w+Join) \[ticker#\d+\], \[ticker#\d+\], Inner(, BuildRight)?", plan
    )


def test_listings_are_build_side_of_shuffled_hash_join(spark, large_spark):
    feeds = make_small_market()
    feeds.walk("UNLISTED", range(200), seed=5)
    panel = feeds.market(large_spark).panel()
    assert find_ticker_joins(panel) == [("ShuffledHashJoin", ", BuildRight")]
    assert collect_sorted_rows(panel) == collect_sorted_rows(
        feeds.market(spark).panel()
    )
