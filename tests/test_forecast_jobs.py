"""End-to-end tests for the forecast jobs, using a small market and a short horizon."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.building import (
    date_at_offset,
    make_df,
    collect_sorted_rows,
    make_series_df,
    make_small_market,
)
from tickerloom.models import pooled
from tickerloom.models.boosting import TreeParams
from tickerloom.operators.features import FEATURES
from tickerloom.plans.panel import run_panel
from tickerloom.reports.returns import track_targets
from tickerloom.sources.csv_files import read_universe_csv


@pytest.fixture(scope="module")
def market(spark):
    return make_small_market().market(spark)


@pytest.fixture(scope="module")
def panel(market, tmp_path_factory):
    return run_panel(market, str(tmp_path_factory.mktemp("job") / "panel"))


def test_pooled_boosting_on_bin_statistics_matches_row_level_boosting(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(0, 0.2, (300, 9))
    values[:, 8] = np.abs(values[:, 8] + values[:, 0] + (values[:, 1] > 0))
    values[:, 4] = 0
    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    examples = make_df(spark, schema, values.tolist())
    params = TreeParams(n_estimators=15)

    model = pooled.PooledModel.fit(examples, params, bins=30)
    assert (
        model.cuts["vrat"] == sorted(values[:, 2])[10::10]
        and model.cuts["splits"] == []
    )
    scored_df = pooled.with_bins(model.predict(examples), model.cuts)
    rows = scored_df.select(
        "bins", pooled.transform_label(col("label")), "prediction"
    ).collect()
    rows = np.array([[*row_bins, *rest] for row_bins, *rest in rows])
    bins, target = rows[:, :-2], rows[:, -2]
    expected = brute_force.predict(
        target.mean(), brute_force.fit_boosted_trees(bins, target, params), bins
    )
    assert rows[:, -1] == pytest.approx(np.expm1(expected**2), abs=1e-4)
    assert pooled.PooledModel.fit(examples.limit(0)) is None


def test_target_is_reached_only_within_its_window(spark):
    prices = make_series_df(spark, adj_close=[1.0, 2.0, 3.0, 9.0, -1.0])
    target_rows = [
        ("A", date_at_offset(offset), price)
        for offset, price in enumerate([4.0, 2.5, 3.0, 10.0, -2.0])
    ]
    targets = make_df(spark, "ticker string, date date, predict double", target_rows)
    tracked_df = track_targets(targets, prices, window=3)
    assert [row[3:] for row in collect_sorted_rows(tracked_df)] == [
        (3, 3.0, None, "missed"),
        (3, 9.0, date_at_offset(2), "reached"),
        (3, 9.0, date_at_offset(2), "reached"),
        (2, 9.0, None, "open"),
        (1, -1.0, date_at_offset(4), "reached"),
    ]
