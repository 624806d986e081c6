"""Tests that the partition count for price target tracking scales with panel size."""

from pyspark.sql.functions import col

from tests.building import collect_sorted_rows, make_series_df
from tests.test_task_sizes import (
    NUM_TASKS,
    patch_bytes_per_task,
    get_shuffle_partition_counts,
)
from tickerloom.operators import skew
from tickerloom.reports.returns import track_targets
from tickerloom.scratch import materialize


def test_track_targets_partition_count_scales_with_panel_size(any_spark, monkeypatch):
    panel = materialize(
        make_series_df(any_spark, adj_close=[1.0, 3.0, 2.0, 2.5]), "panel"
    )
    targets = materialize(panel.withColumn("predict", col("adj_close") + 1), "targets")
    patch_bytes_per_task(monkeypatch, max(panel, targets, key=skew.estimated_bytes))
    tracked_df = track_targets(targets, panel, window=3)
    assert get_shuffle_partition_counts(tracked_df, "ticker") == [NUM_TASKS, NUM_TASKS]
    assert collect_sorted_rows(tracked_df, "predict", "n_rows", "peak", "status") == [
        (2.0, 3, 3.0, "reached"),
        (3.0, 2, 2.5, "open"),
        (3.5, 1, 2.5, "open"),
        (4.0, 3, 3.0, "missed"),
    ]
