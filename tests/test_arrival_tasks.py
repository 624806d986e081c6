"""Tests that arrival aggregation scales its task count with batch and log size."""

from pyspark.sql.functions import col

from tests.building import date_at_offset, collect_sorted_rows, make_small_market
from tests.test_task_sizes import (
    NUM_TASKS,
    patch_bytes_per_task,
    get_shuffle_partition_counts,
)
from tickerloom.scratch import materialize
from tickerloom.streaming import arrivals

KEY_COLUMNS = ("fetch_day", "ticker", "block")


def test_repartitions_large_batches_and_logs_and_counts_duplicates_once(
    spark, monkeypatch
):
    feeds = make_small_market()
    bars_df = feeds.market(spark).feed_bars.withColumn(
        "fetch_day", col("fetched_at").cast("date")
    )
    duplicated_df = materialize(bars_df.union(bars_df), "batch")
    patch_bytes_per_task(monkeypatch, duplicated_df)
    bitmaps_df = arrivals._build_arrival_bitmaps(duplicated_df)
    assert get_shuffle_partition_counts(bitmaps_df, *KEY_COLUMNS, "piece") == [
        NUM_TASKS
    ]

    log_df = materialize(bitmaps_df, "log")
    patch_bytes_per_task(monkeypatch, log_df)
    daily_stats_df = arrivals._compute_daily_stats(log_df)
    assert get_shuffle_partition_counts(daily_stats_df, *KEY_COLUMNS) == [NUM_TASKS]
    assert collect_sorted_rows(daily_stats_df) == [
        (date_at_offset(0), len(feeds.bars), 0, 0, 6, date_at_offset(151))
    ]
