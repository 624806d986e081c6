"""Streaming jobs that maintain tables derived only from the price feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from tickerloom import schemas
from tickerloom.functions.numbers import growth_rate
from tickerloom.operators.features import LONG_VOLUME_ROWS, SHORT_VOLUME_ROWS
from tickerloom.operators.feeds import (
    BARS,
    DEFAULT_START,
    TICKER_DAY,
    deduplicate_feed,
    filter_valid_dates,
    partition_by_day,
)
from tickerloom.operators.series import partition_by_series
from tickerloom.operators.universe import filter_listed
from tickerloom.operators.versions import get_latest_version
from tickerloom.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ
from tickerloom.sources.warehouse import StoredTable, by_year
from tickerloom.streaming.batches import StreamOptions, start_batches

MOMENTUM_LAGS = (25, 50, 125)
# Bars can be updated but never deleted, so those outside the lookback window are never needed again.
_RECENT_BAR_COUNT = max(*MOMENTUM_LAGS, LONG_VOLUME_ROWS) + 1

_CURRENT_BARS_SCHEMA = schemas.build_schema(
    ticker=STRING,
    date=DATE,
    bar_id=LONG,
    **dict.fromkeys(("open", "high", "low", "close"), DOUBLE),
    volume=LONG,
    fetched_at=TIMESTAMP_NTZ,
)
_RECENT_BAR_SCHEMA = schemas.build_schema(
    date=DATE, close=DOUBLE, volume=LONG, fetched_at=TIMESTAMP_NTZ, bar_id=LONG
)
_MOMENTUM_SCHEMA = schemas.build_schema(
    ticker=STRING,
    date=DATE,
    close=DOUBLE,
    **{f"change{lag}": DOUBLE for lag in MOMENTUM_LAGS},
    vrat=DOUBLE,
    recent=ArrayType(_RECENT_BAR_SCHEMA),
)


def _prepare_batch_bars(
    batch_df: DataFrame, universe_df: DataFrame, start_date: str
) -> DataFrame:
    repartitioned_df = partition_by_day(
        filter_valid_dates(batch_df, start_date), batch_df, BARS
    )
    return filter_listed(deduplicate_feed(repartitioned_df, BARS), universe_df)


def current_bars_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of one bar per ticker and date. Stale versions never overwrite newer ones."""
    return StoredTable(
        spark, path, _CURRENT_BARS_SCHEMA, TICKER_DAY, BARS.version, by_year("date")
    )


def stream_current_bars(
    feed_df: DataFrame,
    universe_df: DataFrame,
    table: StoredTable,
    options: StreamOptions,
    start_date: str = DEFAULT_START,
) -> StreamingQuery:
    """Upsert each micro-batch's bars by ticker and date, without needing to read the target table."""

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(_prepare_batch_bars(batch_df, universe_df, start_date), load_id)

    return start_batches(feed_df, options, upsert_batch)


def momentum_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of one row per ticker, with its latest metrics and their ``recent`` input bars."""
    return StoredTable(spark, path, _MOMENTUM_SCHEMA, key=["ticker"])


def stream_momentum(
    feed_df: DataFrame,
    universe_df: DataFrame,
    table: StoredTable,
    options: StreamOptions,
    start_date: str = DEFAULT_START,
) -> StreamingQuery:
    """Upsert the latest close, momentum and volume ratio for the tickers in each micro-batch."""

    def upsert_momentum(batch_df: DataFrame, load_id: str) -> None:
        incoming_df = _prepare_batch_bars(batch_df, universe_df, start_date).select(
            "ticker", *_RECENT_BAR_SCHEMA.names
        )
        affected_df = table.read().join(
            batch_df.select("ticker").distinct(), "ticker", "left_semi"
        )
        combined_df = partition_by_series(
            incoming_df.union(affected_df.select("ticker", inline("recent")))
        )
        table.merge(
            compute_latest_momentum(
                get_latest_version(combined_df, TICKER_DAY, BARS.version)
            ),
            load_id,
        )

    return start_batches(feed_df, options, upsert_momentum)


def compute_latest_momentum(bars_df: DataFrame) -> DataFrame:
    """Compute each ticker's momentum and volume ratio as of its latest bar.

    Lookbacks count the ticker's own bars. Prices are not adjusted and gaps are not filled.
    """
    recency_rank = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    bars_newest_first = sort_array(
        collect_list(struct(*_RECENT_BAR_SCHEMA.names)), asc=False
    )
    recent_df = (
        bars_df.withColumn("age", recency_rank)
        .where(col("age") <= _RECENT_BAR_COUNT)
        .groupBy("ticker")
        .agg(bars_newest_first.alias("recent"))
    )

    def compute_mean_volume(window_size: int) -> Column:
        total = aggregate(
            F.slice("recent.volume", 1, window_size), lit(0.0), lambda acc, x: acc + x
        )
        return when(size("recent") >= window_size, total / window_size)

    latest_bar = get("recent", 0)
    momentum_cols = {
        f"change{lag}": growth_rate(latest_bar["close"], get("recent.close", lag))
        for lag in MOMENTUM_LAGS
    }
    volume_ratio = try_divide(
        compute_mean_volume(SHORT_VOLUME_ROWS), compute_mean_volume(LONG_VOLUME_ROWS)
    )
    return recent_df.withColumns(
        {"date": latest_bar["date"], "close": latest_bar["close"], "vrat": volume_ratio}
        | momentum_cols
    )
