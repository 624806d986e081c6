"""Tests that per-task sorts and counts stay bounded as feeds grow. All data is synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from tests.building import (
    date_at_offset,
    collect_sorted_rows,
    make_small_market,
    write_data_folder,
)
from tickerloom.market import MarketData
from tickerloom.operators import feeds, skew
from tickerloom.queries.catalog import QUERIES

# Exceeds the shuffle partition count of every test session.
NUM_TASKS = 11


def patch_bytes_per_task(monkeypatch, source_df):
    monkeypatch.setattr(
        skew, "STORED_BYTES_PER_TASK", skew.estimated_bytes(source_df) // NUM_TASKS
    )


def get_shuffle_partition_counts(df, *keys):
    plan = df._jdf.queryExecution().executedPlan().toString()
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)
    ]


class PlanCaptured(Exception):
    """Raised to abort a query once it has built the step under test."""


@pytest.mark.parametrize(
    "name",
    [
        "horizon_label_sweep",
        "calendar_effect",
    ],
)
def test_feed_join_partition_count_scales_with_feed_size(
    any_spark, tmp_path, monkeypatch, name
):
    folder = write_data_folder(tmp_path, **make_small_market().tables())
    original_join_days = feeds.join_days
    patch_bytes_per_task(
        monkeypatch, MarketData.from_folder(any_spark, folder).feed_bars
    )

    def capture_join_plan(bars, actions):
        raise PlanCaptured(
            get_shuffle_partition_counts(
                original_join_days(bars, actions), "ticker", "date"
            )
        )

    monkeypatch.setattr(feeds, "join_days", capture_join_plan)
    with pytest.raises(PlanCaptured) as exc_info:
        QUERIES[name](any_spark, folder)
    assert exc_info.value.args == ([NUM_TASKS, NUM_TASKS],)


def test_day_with_many_versions_is_deduplicated_before_shuffle(
    any_spark, tmp_path, monkeypatch
):
    feed_builder = make_small_market()
    for version in range(500):
        feed_builder.bar("SPY", date_at_offset(1), float(version))
    feed_builder.bar("SPY", date_at_offset(2), 7.0)
    feed_builder.bar("SPY", "no day", 1.0)
    market = MarketData.from_folder(
        any_spark, write_data_folder(tmp_path, **feed_builder.tables())
    )
    expected = collect_sorted_rows(market.days())

    patch_bytes_per_task(monkeypatch, market.feed_bars)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(feeds, "_ROWS_PER_PROBE", 5)
    partitioned_df = feeds.partition_by_day(
        market.downloads(feeds.BARS), market.feed_bars, feeds.BARS
    )
    hot_key_df = partitioned_df.where(
        (col("ticker") == "SPY") & (col("date") == date_at_offset(1))
    )
    assert collect_sorted_rows(hot_key_df, "close") == [(499.0,)]
    assert collect_sorted_rows(market.days()) == expected
