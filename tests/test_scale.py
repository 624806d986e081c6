"""Tests that skew handling preserves results and that physical plans scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tests.building import (
    make_df,
    collect_sorted_rows,
    create_large_data_session,
    make_small_market,
)
from tickerloom import schemas
from tickerloom.market import MarketData
from tickerloom.operators import calendar, skew
from tickerloom.queries import examples, history, panel
from tickerloom.sources import csv_files
from tickerloom.sources.warehouse import StoredTable

FEED_SCAN_PATTERN = r"FileScan parquet \[[^\]]*market_time"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large_spark(spark):
    return create_large_data_session(spark, partitions=8)


@pytest.fixture(scope="module")
def lopsided(large_spark):
    """Return a skewed DataFrame in which key 0 holds about three quarters of the rows."""
    key = when(col("id") % 4 > 0, 0).otherwise(col("id") % 7)
    return large_spark.range(2_000).select(
        key.alias("key"), "id", expr("id * 7 % 31 AS x")
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_skew_join_matches_plain_join(large_spark, lopsided, how):
    large_df = lopsided.union(
        make_df(large_spark, lopsided.schema, [(None, -1, 0)] * 150)
    )
    small_df = make_df(
        large_spark, "key bigint, y int", [(0, 1), (0, 2), (3, 3), (99, 4), (None, 5)]
    )
    joined_df = skew.join_skewed(large_df, small_df, ["key"], how, fan_out=50_000)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        large_df.join(small_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(large_spark, lopsided):
    small_df = make_df(large_spark, "key bigint", [(0,)])
    joined_df = skew.join_skewed(lopsided, small_df, ["key"], fan_out=3_000)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_range_partitioned_running_aggregates_match_plain_windows(lopsided):
    window = Window.partitionBy("key").orderBy("id")
    x = col("x")
    masked_total = when(x == 3, col("total"))
    expected = lopsided.withColumn("total", F.sum(x).over(window)).withColumn(
        "mark",
        F.max(masked_total).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    aggregates = skew.running_sum("total", x), skew.running_max(
        "mark", masked_total, include_current=False
    )
    actual = skew.with_running(lopsided, ["key"], ["id"], *aggregates)
    assert "_range" in get_executed_plan(actual)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_running_sum_skips_nulls_consistently_in_both_plans(lopsided):
    total = skew.running_sum("total", when(col("id") % 300 == 150, col("x")))
    range_partitioned_df = skew.with_running(lopsided, ["key"], ["id"], total)
    plain_window_df = skew.with_running(
        lopsided, ["key"], ["id"], total, may_be_hot=False
    )
    assert collect_sorted_rows(range_partitioned_df) == collect_sorted_rows(
        plain_window_df
    )


@pytest.mark.parametrize("query", [panel.last_close_snapshot, panel.panel_fill_runs])
def test_reused_calendar_does_not_rescan_feeds(spark, sample_dir, query):
    assert (
        len(re.findall(FEED_SCAN_PATTERN, get_executed_plan(query(spark, sample_dir))))
        == 2
    )


def test_feature_matrix_scans_each_feed_once_for_values_and_once_for_dates(
    spark, sample_dir
):
    features = examples.feature_matrix(spark, sample_dir)
    features.toArrow()
    final_plan = get_executed_plan(features).split("== Initial Plan ==")[0]
    assert len(re.findall(FEED_SCAN_PATTERN, final_plan)) == 4


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_executed_plan(history.adjusted_close(spark, sample_dir))
    assert not re.search(r"FileScan parquet \[[^\]]*(open|volume|splits|notes)#", plan)


def test_adjusting_aligning_and_labelling_share_one_shuffle_by_ticker(
    spark, sample_dir
):
    plan = get_executed_plan(examples.max_return_labels(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_large_universe_never_shuffles_raw_feed_by_ticker_alone(
    large_spark, sample_dir
):
    plan_lines = get_executed_plan(
        MarketData.from_folder(large_spark, sample_dir).history()
    ).splitlines()
    for i, line in enumerate(plan_lines):
        if "FileScan" in line and "market_time" in line:
            first_shuffle = next(
                prev_line
                for prev_line in reversed(plan_lines[:i])
                if "Exchange" in prev_line
            )
            assert "date#" in first_shuffle


def test_multi_calendar_alignment_matches_single_calendar_without_shuffle_by_day(
    large_spark, monkeypatch
):
    monkeypatch.setattr(calendar, "MAX_BROADCAST_DAYS", 10)
    feeds = make_small_market()
    for action_date in (
        date(1850, 1, 1),
        date(1899, 12, 30),
        date(1969, 12, 31),
        date(1970, 1, 1),
    ):
        feeds.action("NEW", action_date, 0.5)
    market = feeds.market(large_spark)
    panels = market.dataset_panels()
    assert not re.search(
        r"hashpartitioning\(dataset#\d+, (date|day_index)", get_executed_plan(panels)
    )
    main_panel = market.listing(market.universe.where("dataset = 'main'")).panel()
    assert collect_sorted_rows(
        panels.where("dataset = 'main'"), *schemas.PANEL.names
    ) == collect_sorted_rows(main_panel)


def test_small_landed_files_are_packed_into_one_partition_per_core(spark, tmp_path):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    for i in range(5 * n_cores):
        (tmp_path / f"{i}.csv").write_text("date")
    files_df = csv_files.read_landed_files(session, str(tmp_path))
    assert (files_df.count(), files_df.rdd.getNumPartitions()) == (5 * n_cores, n_cores)


@pytest.mark.parametrize(
    "query",
    [
        examples.horizon_label_sweep,
        panel.calendar_effect,
    ],
)
def test_series_partition_count_scales_with_feed_size(
    any_spark, sample_dir, monkeypatch, query
):
    market = MarketData.from_folder(any_spark, sample_dir)
    feed_bytes = skew.estimated_bytes(market.feed_bars)
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", feed_bytes // 300)
    plan = get_executed_plan(query(any_spark, sample_dir))
    partition_counts = re.findall(
        r"hashpartitioning\(ticker#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    # A universe that is not broadcast is repartitioned to match the series.
    assert partition_counts == (
        ["300"] if skew.is_broadcastable(market.universe) else ["300", "300"]
    )


def test_latest_merge_is_read_without_shuffle(large_spark, tmp_path):
    schema = schemas.build_schema(key=schemas.STRING, value=schemas.INT)
    stored_table = StoredTable(large_spark, str(tmp_path), schema, key=["key"])
    stored_table.merge(make_df(large_spark, schema, [("a", 1), ("b", 1)]))
    stored_table.merge(make_df(large_spark, schema, [("b", 2), ("c", 2)]))
    assert collect_sorted_rows(stored_table.read()) == [("a", 1), ("b", 2), ("c", 2)]
    after_last_shuffle = get_executed_plan(stored_table.read()).rsplit("Exchange", 1)[1]
    assert re.search(r"FileScan parquet \[key#\d+,value#", after_last_shuffle)
