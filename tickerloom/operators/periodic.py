"""Join daily rows with other daily, weekly, monthly or quarterly sources.

A periodic value is only known once its period has ended, so it applies to the *next* period.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
    year,
)

from tickerloom.functions.dates import PERIODS, next_period_start, period_start
from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.series import (
    forward_fill,
    last_non_null,
    partition_by_series,
    series_window,
)
from tickerloom.operators.skew import join_skewed
from tickerloom.operators.versions import get_latest_version

_MAX_DAYS_PER_PERIOD = {"week": 7, "month": 31, "quarter": 92}


def join_by_interval(
    daily_df: DataFrame, other_df: DataFrame, interval: str = "date", how: str = "full"
) -> DataFrame:
    """Join two sources by interval, and by ticker if both have one. Either may be empty.

    The ``date`` interval matches rows on the same date. With ``week``, ``month`` or ``quarter``,
    each row of ``other_df`` matches the days of the following period, and its own date is returned
    as ``observed``. Older periods are not forward-filled, and two observations in one period
    duplicate the daily rows. ``how`` is ``full``, or ``left`` to drop unmatched observations.
    """
    if how not in ("full", "left"):
        raise ValueError(f"how must be full or left, not {how!r}")
    keys = (
        ["ticker"]
        if "ticker" in daily_df.columns and "ticker" in other_df.columns
        else []
    )
    conflicting_cols = set(daily_df.columns) & set(other_df.columns) - {*keys, "date"}
    if conflicting_cols:
        raise ValueError(f"both sources have the columns {sorted(conflicting_cols)}")
    if interval == "date":
        if keys:
            return daily_df.join(other_df, [*keys, "date"], how)
        return join_skewed(daily_df, other_df, ["date"], how)

    days = daily_df.withColumn("_period", period_start(col("date"), interval))
    observations = other_df.withColumn(
        "_period", next_period_start(col("date"), interval)
    )
    observations = observations.withColumnRenamed("date", "observed")
    if keys:
        joined_df = join_skewed(
            observations,
            days,
            [*keys, "_period"],
            "full",
            _MAX_DAYS_PER_PERIOD[interval],
        )
    else:
        joined_df = join_skewed(days, observations, ["_period"], how)
    if how == "left":
        joined_df = joined_df.where(isnotnull("date"))
    added_cols = [
        name for name in observations.columns if name not in (*keys, "_period")
    ]
    return joined_df.select(*daily_df.columns, *added_cols)


def get_observations(series: DataFrame, period: str) -> DataFrame:
    """Return the distinct observations of one frequency, excluding null dates."""
    dated_df = series.where((col("frequency") == period) & isnotnull("date"))
    return (
        dated_df.drop("frequency")
        .withColumn("value", finite_or_null(col("value")))
        .distinct()
    )


def get_period_values(series: DataFrame) -> DataFrame:
    """Return one ``value`` per frequency and period, with its effective date in ``applies``.

    Keeps each period's latest observation, even if its value is null, breaking ties by highest ID.
    """
    frequency = col("frequency")
    effective_date = coalesce(
        *(
            when(frequency == name, next_period_start(col("date"), name))
            for name in PERIODS
        )
    )
    keys = [name for name in ("ticker", "frequency") if name in series.columns] + [
        "applies"
    ]
    valid_df = series.where(frequency.isin(*PERIODS) & isnotnull("date"))
    latest_df = get_latest_version(
        valid_df.withColumn("applies", effective_date), keys, ["date", "obs_id"]
    )
    return latest_df.select(*keys, finite_or_null(col("value")).alias("value"))


def attach_market_values(daily_df: DataFrame, market_series: DataFrame) -> DataFrame:
    """Add the market-wide ``week_value``, ``month_value`` and ``quarter_value`` to every row.

    There is one value per period, and four-digit years span only about half a million weeks, so
    the lookups are broadcast to avoid shuffling ``daily_df``.
    """
    period_values = get_period_values(market_series).where(
        year("applies").between(0, 9999)
    )
    for period in PERIODS:
        lookup_df = period_values.where(col("frequency") == period).select(
            "applies", col("value").alias(f"{period}_value")
        )
        is_effective = period_start(col("date"), period) == col("applies")
        daily_df = daily_df.join(broadcast(lookup_df), is_effective, "left").drop(
            "applies"
        )
    return daily_df


def attach_ticker_values(panel: DataFrame, ticker_series: DataFrame) -> DataFrame:
    """Add each ticker's forward-filled weekly, monthly and quarterly values to a panel.

    The values are unioned and sorted with the panel rows, so all three frequencies share one
    shuffle. A value is dropped if its effective period has no panel row.
    """
    value_struct = struct("applies", "value")
    period_values = get_period_values(ticker_series).select(
        "ticker",
        col("applies").alias("date"),
        *(
            when(col("frequency") == period, value_struct).alias(f"_{period}")
            for period in PERIODS
        ),
    )
    combined_df = panel.withColumn("_is_day", lit(True)).unionByName(
        partition_by_series(period_values), allowMissingColumns=True
    )
    window_spec = series_window(panel).orderBy("date", asc_nulls_first("_is_day"))
    value_cols = {}
    for period in PERIODS:
        latest = last_non_null(col(f"_{period}"), window_spec)
        is_effective = latest["applies"] == period_start(col("date"), period)
        value_cols[f"{period}_value"] = when(is_effective, latest["value"])
    daily_df = (
        combined_df.withColumns(value_cols)
        .where("_is_day")
        .select(*panel.columns, *value_cols)
    )
    return forward_fill(daily_df, value_cols)
