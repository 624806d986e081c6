"""Reports on realised returns, predicted returns and restatements from later downloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from tickerloom.functions.columns import count_where, evaluate_once
from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.functions.numbers import (
    TOLERANCE,
    finite_or_null,
    simple_return,
    growth_rate,
    is_restated,
)
from tickerloom.market import MarketData
from tickerloom.operators.adjust import dividend_factor
from tickerloom.operators.feeds import ACTIONS, BARS, TICKER_DAY, FeedSpec
from tickerloom.operators.series import (
    date_window,
    partition_by_series,
    series_keys,
    unbounded_window,
    with_rolling_maxima,
)
from tickerloom.operators.sketches import estimate_quantiles
from tickerloom.operators.skew import partitions_for
from tickerloom.operators.universe import BENCHMARK


def compute_realised_upside(history: DataFrame) -> DataFrame:
    """Compute the maximum forward return, where known, for each bar with a positive price."""
    valid_bars = history.where(isnotnull("real") & (col("adj_close") > 0))
    return valid_bars.select(
        *TICKER_DAY, growth_rate(col("real"), col("adj_close")).alias("upside")
    )


def compare_upside_to_benchmark(
    market: MarketData, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compare mean upside with the benchmark's per ticker and year, using dates present in both."""
    # Safe to broadcast: a single ticker has at most one row per day.
    benchmark_history = market.where(col("ticker") == benchmark).history()
    benchmark_upside = compute_realised_upside(benchmark_history).select(
        "date", col("upside").alias("benchmark")
    )
    return (
        compute_realised_upside(market.history())
        .join(broadcast(benchmark_upside), "date")
        .groupBy("ticker", year("date").alias("year_no"))
        .agg(
            count("*").alias("n_days"),
            avg("upside").alias("mean_upside"),
            avg("benchmark").alias("mean_benchmark"),
            count_where(col("upside") - col("benchmark") > TOLERANCE).alias("n_ahead"),
        )
    )


def estimate_upside_quantiles(
    history: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of realised upside across all tickers, per year."""
    upsides = compute_realised_upside(history).withColumn("year_no", year("date"))
    estimates = estimate_quantiles(
        upsides, ["year_no"], ["upside"], list(quantiles.values())
    )
    quantile_cols = [col("upside")[i].alias(name) for i, name in enumerate(quantiles)]
    return estimates.select("year_no", "n_rows", *quantile_cols)


def summarise_returns_by_horizon(
    panel: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Summarise maximum and end-of-horizon returns per ticker and horizon.

    Each horizon's maximum is derived from the next shorter one, and all horizons share one sort.
    """
    window_spec = date_window(panel)
    price = col("adj_close")
    forward_prices = panel.withColumns(
        {f"end{h}": lead(price, h).over(window_spec) for h in horizons}
    )
    forward_prices = with_rolling_maxima(
        forward_prices, price, {f"peak{h}": h for h in horizons}, window_spec
    )

    def summarise_horizon(horizon: int) -> Column:
        max_return = simple_return(price, col(f"peak{horizon}"))
        end_return = simple_return(price, col(f"end{horizon}"))
        return struct(
            lit(horizon).alias("horizon"),
            count(max_return).alias("n_best"),
            avg(max_return).alias("mean_best"),
            F.min(max_return).alias("lo_best"),
            F.max(max_return).alias("hi_best"),
            count(end_return).alias("n_point"),
            avg(end_return).alias("mean_point"),
        )

    summaries = forward_prices.groupBy("ticker").agg(
        array(*map(summarise_horizon, horizons)).alias("horizons")
    )
    return summaries.select("ticker", inline("horizons"))


def summarise_restatements(market: MarketData, cutoff: str) -> DataFrame:
    """Summarise, per ticker, how downloads at or after ``cutoff`` changed the prior history.

    The old and new histories are computed as two sets of columns, in one scan and one sort.
    """

    def get_old_and_new_values(feed: FeedSpec, field: str) -> DataFrame:
        version = struct(*feed.version, finite_or_null(col(field)).alias("value"))
        is_before_cutoff = col("fetched_at") < timestamp_ntz_literal(cutoff)
        return (
            market.downloads(feed)
            .groupBy(*TICKER_DAY)
            .agg(
                F.max(is_before_cutoff).alias(f"in_old_{feed.name}"),
                F.max(when(is_before_cutoff, version))["value"].alias(f"old_{field}"),
                F.max(version)["value"].alias(f"new_{field}"),
            )
        )

    date_desc_window = Window.partitionBy("ticker").orderBy(desc("date"))

    def adjust_close(prefix: str) -> Column:
        close = col(f"{prefix}_close")
        return close * dividend_factor(
            close, col(f"{prefix}_dividends"), date_desc_window
        )

    day = col("date")
    old = col("old")
    new = col("new")
    old_last_date = col("old_last_date")
    in_old_history = greatest("in_old_bars", "in_old_actions")
    days = get_old_and_new_values(BARS, "close").join(
        get_old_and_new_values(ACTIONS, "dividends"), TICKER_DAY, "full"
    )
    comparison = market.listed(days).withColumns(
        {
            "old": adjust_close("old"),
            "new": adjust_close("new"),
            "old_last_date": F.max(when(in_old_history, day)).over(
                unbounded_window(date_desc_window)
            ),
        }
    )
    return (
        comparison.where(old_last_date.isNotNull())
        .groupBy("ticker")
        .agg(
            count_where(in_old_history).alias("n_old"),
            F.max(old_last_date).alias("old_last_date"),
            count_where(day > old_last_date).alias("n_appended"),
            count_where(~in_old_history & (day < old_last_date)).alias("n_late"),
            count_where(in_old_history & is_restated(old, new)).alias("n_restated"),
            F.max(F.abs(growth_rate(new, old))).alias("max_change"),
        )
        .withColumn("append_safe", (col("n_late") == 0) & (col("n_restated") == 0))
    )


def rank_upside(
    predictions: DataFrame, top_n: int, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return the ``top_n`` tickers by predicted return in each dataset.

    The rank filter also runs before the shuffle, so a large dataset does not overload one task.
    """
    output_cols = ["ticker", "mae", "close_last", "predict", "predict_pct"]
    forecasts = (
        predictions.where(col("status") == "ok")
        .select("dataset", *output_cols)
        .distinct()
    )
    benchmark_return = (
        forecasts.where(col("ticker") == benchmark).agg(F.max("predict_pct")).scalar()
    )
    rank_window = Window.partitionBy("dataset").orderBy(desc("predict_pct"), "ticker")
    return (
        forecasts.select(
            "dataset", row_number().over(rank_window).alias("place"), *output_cols
        )
        .where(col("place") <= top_n)
        .withColumn("over_benchmark", col("predict_pct") - benchmark_return)
    )


def track_targets(targets: DataFrame, panel: DataFrame, window: int) -> DataFrame:
    """Evaluate each price target, ``predict``, over ``window`` panel rows starting at its ``date``.

    A target is ``reached`` on the first day the adjusted close meets or exceeds it. Otherwise it is
    ``open`` until the window is complete, and then ``missed``. Each series' prices are collected
    into one array, bounded by the calendar length, to avoid joining a target to every row in its
    window. Both sides are co-partitioned, with the partition count based on the larger input, so
    the join needs no further shuffle.
    """
    keys = series_keys(panel)
    target_price = col("predict")
    larger_input = max(panel, targets, key=partitions_for)
    recent_panel = panel.where(col("date") >= targets.agg(F.min("date")).scalar())
    sorted_prices = sort_array(collect_list(struct("date", "adj_close")))
    price_paths = (
        partition_by_series(recent_panel, like=larger_input)
        .groupBy(*keys)
        .agg(sorted_prices.alias("path"))
    )
    price_paths = price_paths.select(*keys, "path.date", "path.adj_close").toDF(
        *keys, "days", "prices"
    )
    reached_flags = transform("prices", lambda price: price >= target_price - TOLERANCE)
    target_windows = (
        partition_by_series(
            targets.select(*keys, "date", target_price), like=larger_input
        )
        .join(price_paths, keys)
        .withColumn("start", array_position("days", col("date")).cast("int"))
        .where(col("start") > 0)
        .withColumn("prices", F.slice("prices", col("start"), window))
        .withColumn(
            "steps", evaluate_once(array_position(reached_flags, True).cast("int"))
        )
    )
    is_reached = col("steps") > 0
    n_rows = size("prices")
    unreached_status = when(n_rows == window, "missed").otherwise("open")
    return target_windows.select(
        *keys,
        "date",
        target_price,
        n_rows.alias("n_rows"),
        array_max("prices").alias("peak"),
        when(is_reached, get("days", col("start") + col("steps") - 2)).alias(
            "reached_on"
        ),
        when(is_reached, "reached").otherwise(unreached_status).alias("status"),
    )
