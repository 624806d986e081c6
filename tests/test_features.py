"""Tests for features, labels, roles and folds, using series short enough to verify by hand."""

import pytest
from pyspark.sql.functions import col, lit

from tests.building import (
    collect_columns_by_date,
    date_at_offset,
    make_df,
    collect_sorted_rows,
    make_series_df,
)
from tickerloom.functions.dates import day_number
from tickerloom.operators.features import build_feature_matrix
from tickerloom.operators.folds import WalkForward, compute_fold_ranges, with_folds
from tickerloom.operators.labels import with_labels, with_roles

PRICES = [10, 12, 8, 16, 4]


def panel(spark, volume, adj_close):
    df = make_series_df(spark, volume=volume, adj_close=adj_close)
    return df.withColumns(
        {"dividends": lit(1.0), "splits": lit(0.0), "date_num": day_number(col("date"))}
    )


def test_forward_volume_ratio_is_forward_filled_on_last_rows(spark):
    features = build_feature_matrix(panel(spark, range(1, 31), [5] * 30), window=2)
    assert collect_columns_by_date(features)["vrat"] == pytest.approx(
        [8.5 / 15.5] + [9.5 / 16.5] * 28
    )


def test_trailing_volume_ratio_window_ends_at_current_row(spark):
    features = build_feature_matrix(panel(spark, range(1, 31), [5] * 30), 2, "trailing")
    expected = [21.5 / 14.5, 22.5 / 15.5, 23.5 / 16.5]
    assert collect_columns_by_date(features)["vrat"] == pytest.approx(expected)


def test_division_by_zero_price_falls_back_to_previous_feature_value(spark):
    prices = [2, 4, 0, 5] + [10] * 26
    features = collect_columns_by_date(
        build_feature_matrix(panel(spark, [1] * 30, prices), window=2)
    )
    assert features["drat"][:4] == [0.25, 0.25, 0.2, 0.1]
    assert features["adj2"][:4] == [1, -1, -1, 1]
    assert set(features["adj10"]) == {0}


def test_zero_volume_ticker_has_no_features(spark):
    assert build_feature_matrix(panel(spark, [0] * 30, [5] * 30), window=2).isEmpty()


def test_max_return_labels(spark):
    actual = collect_columns_by_date(
        with_roles(with_labels(make_series_df(spark, adj_close=PRICES), 3), 3)
    )
    assert actual["label"] == pytest.approx([0.2, 1 / 3, 1, None, None])
    assert actual["scaled"] == pytest.approx([0, 1 / 6, 1, None, None])
    assert actual["role"] == ["train", "train", "train", "score", "score"]


def test_point_labels_leave_one_row_unused(spark):
    actual = collect_columns_by_date(
        with_roles(with_labels(make_series_df(spark, adj_close=PRICES), 3, "point"), 3)
    )
    assert actual["label"] == pytest.approx([0.6, -2 / 3, None, None, None])
    assert actual["role"] == ["train", "train", "unused", "score", "score"]


@pytest.mark.parametrize(
    "gap, expected",
    [
        (0, {"1501": [1, 751], "2125": [625, 1375], "2251": [1, 751, 1501]}),
        (249, {"2125": [376, 1126]}),
    ],
)
def test_folds_require_at_least_one_training_row(spark, gap, expected):
    lengths = [1499, 1500, 1501, 2125, 2250, 2251]
    rows = [
        (str(n), date_at_offset(offset), offset, n)
        for n in lengths
        for offset in range(n)
    ]
    df = make_df(spark, "ticker string, date date, position bigint, n bigint", rows)
    folds = WalkForward(gap=gap)
    examples = with_folds(df, col("n"), folds)
    assert collect_sorted_rows(compute_fold_ranges(examples, folds)) == [
        (
            ticker,
            fold,
            n,
            date_at_offset(0),
            date_at_offset(n - 1),
            date_at_offset(n + gap),
            date_at_offset(n + gap + 749),
        )
        for ticker, train_sizes in expected.items()
        for fold, n in enumerate(train_sizes)
    ]
