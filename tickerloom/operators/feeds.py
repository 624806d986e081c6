"""Clean and deduplicate raw feeds to one row per ticker and exchange-local date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, substring

from tickerloom import schemas
from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import date_literal, local_day
from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.skew import (
    find_hot_keys,
    exceeds_core_capacity,
    partitions_for,
)
from tickerloom.operators.versions import get_latest_version, partition_versions

# Default start date for prices. Corporate actions are read without a lower bound.
DEFAULT_START = "1980-01-01"

TICKER_DAY = ["ticker", "date"]

# Sample one in this many rows to detect keys with too many versions for one task. Sampling only
# affects how rows are shuffled; the result is still computed from every row.
_ROWS_PER_PROBE = 1_000


@dataclass(frozen=True)
class FeedSpec:
    """Name, ID column and value columns of a feed (prices, or dividends and splits)."""

    name: str
    row_id: str
    fields: tuple[str, ...]

    @property
    def version(self) -> list[str]:
        """Ordering columns for deduplication: prefer the latest fetch, then the highest ID."""
        return ["fetched_at", self.row_id]


BARS = FeedSpec("bars", "bar_id", schemas.BAR_FIELDS)
ACTIONS = FeedSpec("actions", "action_id", schemas.ACTION_FIELDS)


def with_local_date(raw_df: DataFrame) -> DataFrame:
    """Add the local ``date`` of ``market_time``, or null if it cannot be parsed."""
    return raw_df.withColumn("date", evaluate_once(local_day(col("market_time"))))


def filter_since(raw_df: DataFrame, start: str | None) -> DataFrame:
    """Keep rows dated on or after ``start``, or all rows if it is not set."""
    # ISO dates sort lexicographically, and a string comparison allows predicate pushdown.
    return (
        raw_df.where(col("market_time") >= date_literal(start).cast("string"))
        if start
        else raw_df
    )


def filter_valid_dates(raw_df: DataFrame, start: str | None = None) -> DataFrame:
    """Add ``date`` and keep rows where it is valid and on or after the optional ``start``."""
    return with_local_date(filter_since(raw_df, start)).where(isnotnull("date"))


def get_distinct_dates(raw_df: DataFrame) -> DataFrame:
    """Return the distinct dates of :func:`filter_valid_dates`, parsing each date only once."""
    date_str = substring("market_time", 1, len("YYYY-MM-DD"))
    return filter_valid_dates(
        raw_df.select(date_str.alias("market_time")).distinct()
    ).select("date")


def partition_by_day(
    dated_df: DataFrame,
    raw_df: DataFrame,
    feed: FeedSpec,
    like: DataFrame | None = None,
) -> DataFrame:
    """Repartition a large feed by ticker and date, scaling the partition count with ``raw_df``.

    This bounds the data that each :func:`deduplicate_feed` task sorts. If ``like`` is given, its
    size is used instead, so that two feeds can be co-partitioned for a join.
    """
    like = raw_df if like is None else like
    if not exceeds_core_capacity(like):
        return dated_df
    sample_df = filter_valid_dates(
        raw_df.select("ticker", "market_time").sample(1 / _ROWS_PER_PROBE, seed=0)
    )
    key_counts = sample_df.groupBy(*TICKER_DAY).agg(count("*").alias("n_rows"))
    hot_keys = find_hot_keys(key_counts, TICKER_DAY, fan_out=_ROWS_PER_PROBE)
    return partition_versions(
        dated_df, TICKER_DAY, feed.version, partitions_for(like), hot_keys
    )


def deduplicate_feed(dated_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Keep the latest version per ticker and date, replacing NaN and infinities with null."""
    value_cols = [
        name if name == "volume" else finite_or_null(col(name)).alias(name)
        for name in feed.fields
    ]
    latest_df = get_latest_version(dated_df, TICKER_DAY, feed.version)
    return latest_df.select(*TICKER_DAY, *value_cols, *feed.version)


def deduplicate_volatilities(option_vols: DataFrame) -> DataFrame:
    """Keep the latest option volatility record per ticker and date."""
    latest_df = get_latest_version(
        option_vols.where(isnotnull("date")), TICKER_DAY, ["vol_id"]
    )
    value_cols = [
        finite_or_null(col(name)).alias(name) for name in schemas.VOLATILITY_FIELDS
    ]
    return latest_df.select(*TICKER_DAY, *value_cols)


def join_days(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Full outer join the feeds on ticker and date. ``bar_id`` is null on dates without a bar."""
    return bars.withColumnRenamed("fetched_at", "bars_fetched_at").join(
        actions.withColumnRenamed("fetched_at", "actions_fetched_at"),
        TICKER_DAY,
        "full",
    )
