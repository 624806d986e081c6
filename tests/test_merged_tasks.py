"""Tests that a large feed is not coalesced to one task per core given many shuffle partitions."""

import pytest

from tests.building import collect_sorted_rows, make_small_market, write_data_folder
from tickerloom.market import MarketData
from tickerloom.operators import skew


@pytest.mark.parametrize("spare_partitions", [0, 100])
def test_large_feed_join_partitions_are_not_coalesced(
    spark, tmp_path, monkeypatch, spare_partitions
):
    session = spark.newSession()
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 1
    session.conf.set("spark.sql.shuffle.partitions", n_tasks + spare_partitions)
    market = MarketData.from_folder(
        session, write_data_folder(tmp_path, **make_small_market().tables())
    )
    expected = collect_sorted_rows(market.days())
    assert market.days().rdd.getNumPartitions() == 1

    feed_bytes = skew.estimated_bytes(market.feed_bars)
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", feed_bytes // n_tasks)
    assert market.days().rdd.getNumPartitions() == n_tasks
    assert collect_sorted_rows(market.days()) == expected
