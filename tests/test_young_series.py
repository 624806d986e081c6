"""Tests that feature computation skips the calendar days before a series begins."""

from tests.building import date_at_offset, collect_sorted_rows, make_series_df
from tickerloom.operators import features


def test_rolling_windows_skip_leading_null_rows_but_keep_last_row(spark, monkeypatch):
    values = [None] * 60 + [1.0 + i for i in range(40)]
    row_counts = []
    original_rolling_sums = features.with_rolling_sums

    def rolling_sums_spy(df, *args):
        row_counts.append(df.count())
        return original_rolling_sums(df, *args)

    late_start_df = make_series_df(
        spark, date_num=[0.0] * 100, **dict.fromkeys(features.FEATURE_INPUTS, values)
    )
    expected = collect_sorted_rows(features.build_feature_matrix(late_start_df, 10))
    monkeypatch.setattr(features, "with_rolling_sums", rolling_sums_spy)
    assert len(expected) == 35
    assert (
        collect_sorted_rows(
            features.build_feature_matrix(late_start_df, 10, keep_last=True)
        )
        == expected
    )
    null_features_df = features.build_feature_matrix(
        late_start_df.where("adj_close IS NULL"), 10, keep_last=True
    )
    assert collect_sorted_rows(null_features_df, "date", "adj_close") == [
        (date_at_offset(59), None)
    ]
    assert row_counts == [40, 1]
