"""Tests that jobs limit output, shuffle and per-task data sizes without changing results."""

import gzip

import numpy as np

from tests.building import (
    make_df,
    collect_sorted_rows,
    make_small_market,
    write_data_folder,
)
from tickerloom.models import pooled
from tickerloom.operators import skew
from tickerloom.sources import inputs
from tickerloom.streaming import bars


def endings(folder):
    return {"".join(file.suffixes[-2:]) for file in folder.rglob("part-*")}


def test_feed_scan_uses_small_partitions_without_changing_session_conf(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    feeds = make_small_market()
    folder = write_data_folder(tmp_path, **feeds.tables())
    original_conf = session.conf.getAll
    file_size = (tmp_path / "feed_bars.parquet").stat().st_size
    monkeypatch.setattr(inputs, "DAILY_BYTES_PER_SCAN", file_size // 5 + 1)
    feed_df = inputs.read_table(session, folder, "feed_bars")
    assert feed_df.rdd.getNumPartitions() == 5
    assert collect_sorted_rows(feed_df) == collect_sorted_rows(
        feeds.market(session).feed_bars
    )
    assert feed_df.sparkSession is session and session.conf.getAll == original_conf


def test_exact_cuts_sort_only_values_near_bin_boundaries(any_spark, monkeypatch):
    rng = np.random.default_rng(3)
    ranked_row_counts = []
    n_bins = 16
    edge_cases = [0.0, -0.0, 1e-300, -1e-300, 1e308, -1e308, 7.0] * 40
    values = np.concatenate(
        [rng.normal(0, 5, 2_500), rng.normal(1, 1e-7, 400), edge_cases]
    )

    def with_running_spy(counts_df, *args):
        ranked_row_counts.append(counts_df.count())
        return skew.with_running(counts_df, *args)

    monkeypatch.setattr(pooled, "with_running", with_running_spy)
    cuts = pooled.compute_exact_cuts(
        make_df(any_spark, "x double", values[:, None].tolist()), ["x"], n_bins
    )
    distinct_values, n_before = np.unique(np.sort(values), return_index=True)
    _, bin_starts = np.unique(n_before * n_bins // len(values), return_index=True)
    assert cuts == {"x": distinct_values[bin_starts[1:]].tolist()}
    assert sum(ranked_row_counts) < len(values) / 5
