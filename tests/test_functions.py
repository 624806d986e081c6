"""Tests for the date, number and CSV field column functions."""

from datetime import date

from pyspark.sql.functions import array, col, concat_ws, lit, transform

from tests.building import make_df
from tickerloom.functions import csv_text, dates, numbers


def assert_maps(spark, input_type, column_fn, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = make_df(spark, f"x {input_type}", [(value,) for value in expected])
    outputs = input_df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()
    assert dict(zip(expected, outputs)) == expected


def test_local_day_ignores_utc_offset_and_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        None,
        "",
        "NaT",
        "2023-02-29",
        "2024-1-4 00:00",
        " 2024-01-04",
        "0000-01-01",
    ]
    expected = {
        "2024-01-04 00:00:00+09:00": date(2024, 1, 4),
        "2024-02-29 23:30:00-05:00": date(2024, 2, 29),
        **dict.fromkeys(invalid_dates),
    }
    assert_maps(spark, "string", dates.local_day, expected)


def test_day_numbers_are_spreadsheet_serials(spark):
    expected = {date(1899, 12, 30): 0, date(1980, 1, 1): 29221, date(2024, 1, 2): 45293}
    assert_maps(spark, "date", dates.day_number, expected)


def test_next_period_start_crosses_year_boundary(spark):
    def next_period_starts(day):
        return array(
            *(dates.next_period_start(day, period) for period in dates.PERIODS)
        )

    expected = {
        date(2020, 12, 25): [date(2020, 12, 28), date(2021, 1, 1), date(2021, 1, 1)],
        date(2020, 12, 31): [date(2021, 1, 4), date(2021, 1, 1), date(2021, 1, 1)],
        date(2022, 1, 1): [date(2022, 1, 3), date(2022, 2, 1), date(2022, 4, 1)],
    }
    assert_maps(spark, "date", next_period_starts, expected)


def test_parses_only_plain_finite_numbers(spark):
    invalid_numbers = dict.fromkeys(
        ["", " 1", "1\n", "1,000", "NaN", "Infinity", "1e999", "1d", "0x1"]
    )
    decimals = {"+1.5": 1.5, "-.5e1": -5.0, "3.": 3.0}
    assert_maps(spark, "string", numbers.parse_decimal, decimals | invalid_numbers)
    integers = {"-7": -7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "1.0": None}
    assert_maps(spark, "string", numbers.parse_integer, integers | invalid_numbers)


def test_quoted_fields_round_trip(spark):
    def round_trip(text):
        line = concat_ws(",", csv_text.quote_field(text), lit("next"))
        return transform(csv_text.split_fields(line), csv_text.unquote)

    texts = ["", "plain", "a,b", '"', 'say "é", twice""', " padded ", "x," * 20_000]
    assert_maps(spark, "string", round_trip, {text: [text, "next"] for text in texts})
