"""Market data inputs (bars, corporate actions, universe) and the derived tables shared by jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickerloom import schemas
from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.operators import feeds
from tickerloom.operators.adjust import (
    DEFAULT_WINDOW,
    adjust_prices,
    with_realised_peak,
)
from tickerloom.operators.calendar import (
    align_intervals,
    align_to_calendar,
    build_calendar,
    get_listed_dates,
    build_filled_intervals,
)
from tickerloom.operators.feeds import (
    ACTIONS,
    BARS,
    DEFAULT_START,
    TICKER_DAY,
    FeedSpec,
)
from tickerloom.operators.series import filter_series, partition_by_series
from tickerloom.operators.skew import (
    is_broadcastable,
    join_skewed,
    partitions_for,
    running_sum,
    with_running,
)
from tickerloom.operators.universe import filter_listed
from tickerloom.scratch import materialize
from tickerloom.sources.inputs import read_input, table_path

# A typical number of days in a ticker's history.
_HISTORY_DAYS = 5_000


@dataclass(frozen=True, eq=False)
class MarketData:
    """Raw price and corporate action feeds, and the universe of listings to process.

    Prices before ``start`` are excluded; corporate actions are kept regardless of age.
    """

    feed_bars: DataFrame
    feed_actions: DataFrame
    universe: DataFrame
    start: str = DEFAULT_START

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        bars_path: str,
        actions_path: str,
        universe_path: str,
        start: str = DEFAULT_START,
    ) -> MarketData:
        """Read the three inputs from their paths using explicit schemas."""
        return cls(
            read_input(spark, bars_path, "feed_bars"),
            read_input(spark, actions_path, "feed_actions"),
            read_input(spark, universe_path, "universe"),
            start,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, start: str = DEFAULT_START
    ) -> MarketData:
        """Read the three inputs from a data folder."""
        paths = (
            table_path(data_dir, name)
            for name in ("feed_bars", "feed_actions", "universe")
        )
        return cls.read(spark, *paths, start)

    def listing(self, universe: DataFrame) -> MarketData:
        """Return a copy with the same feeds and a different universe."""
        return replace(self, universe=universe)

    def where(self, condition: Column) -> MarketData:
        """Return a copy with both feeds filtered by ``condition``."""
        bars = self.feed_bars.where(condition)
        actions = self.feed_actions.where(condition)
        return replace(self, feed_bars=bars, feed_actions=actions)

    def fetched_before(self, cutoff: str) -> MarketData:
        """Filter both feeds to rows fetched before ``cutoff``."""
        return self.where(col("fetched_at") < timestamp_ntz_literal(cutoff))

    def fetched_since(self, cutoff: str) -> MarketData:
        """Filter both feeds to rows fetched at or after ``cutoff``."""
        return self.where(col("fetched_at") >= timestamp_ntz_literal(cutoff))

    def downloads(self, feed: FeedSpec) -> DataFrame:
        """Return the feed's rows with a valid ``date``, without deduplicating versions.

        May include unlisted tickers: deduplicate or aggregate first, then apply :meth:`listed`.
        """
        return self._dated[feed]

    def listed(self, df: DataFrame) -> DataFrame:
        """Filter ``df``, which must be derived from :meth:`downloads`, to listed tickers.

        A broadcastable universe has already been applied at scan time. A larger one is deferred
        until now to avoid shuffling the raw rows by ticker, which is a skewed key.
        """
        return df if self._filters_early else filter_listed(df, self.universe)

    def bars(self) -> DataFrame:
        """Return the latest bar per listed ticker and exchange-local date."""
        return self.listed(self._current(BARS))

    def actions(self) -> DataFrame:
        """Return the latest dividend and split per listed ticker and exchange-local date."""
        return self.listed(self._current(ACTIONS))

    def days(self) -> DataFrame:
        """Join bars and actions into one row per ticker and date present in either feed."""
        daily_df = feeds.join_days(self._current(BARS), self._current(ACTIONS))
        return (
            daily_df if self._filters_early else filter_series(daily_df, self.universe)
        )

    def history(self, window: int = DEFAULT_WINDOW) -> DataFrame:
        """Return dividend-adjusted history in long format, with no calendar alignment or fill."""
        return with_realised_peak(adjust_prices(self.days()), window).select(
            *schemas.HISTORY.names
        )

    def dates(self) -> DataFrame:
        """Return the distinct dates in :meth:`days`, reading only two columns of each feed."""
        if self._filters_early:
            raw_feeds = (
                feeds.filter_since(self.feed_bars, self.start),
                self.feed_actions,
            )
            bars, actions = (
                filter_listed(df, self.universe).select("market_time")
                for df in raw_feeds
            )
            return feeds.get_distinct_dates(bars.union(actions))
        return get_listed_dates(self._ticker_days(), self.listed)

    def tickers(self) -> DataFrame:
        """Return the distinct tickers in :meth:`days`."""
        return self.listed(self._ticker_days().select("ticker").distinct())

    def calendar(self) -> DataFrame:
        """Build an indexed calendar of the dates on which any listed ticker has data."""
        return build_calendar(self.dates())

    def panel(
        self,
        fill: Sequence[str] = schemas.PANEL_FIELDS,
        calendar: DataFrame | None = None,
    ) -> DataFrame:
        """Align the history to the shared calendar, or a superset, and forward-fill ``fill``."""
        series = adjust_prices(self.days()).select(*TICKER_DAY, *schemas.PANEL_FIELDS)
        calendar = self.calendar() if calendar is None else calendar
        return align_to_calendar(series, calendar, fill).select(*schemas.PANEL.names)

    def dataset_panels(self) -> DataFrame:
        """Build one panel per ``dataset``, adjusting prices only once for shared tickers."""
        return dataset_panels(adjust_prices(self.days()), self.universe)

    def _ticker_days(self) -> DataFrame:
        bars, actions = (
            self._dated[feed].select(*TICKER_DAY) for feed in (BARS, ACTIONS)
        )
        return bars.union(actions)

    @cached_property
    def _filters_early(self) -> bool:
        return is_broadcastable(self.universe.select("ticker"))

    @cached_property
    def _dated(self) -> dict[FeedSpec, DataFrame]:
        bars, actions = self.feed_bars, self.feed_actions
        if self._filters_early:
            bars = filter_listed(bars, self.universe)
            actions = filter_listed(actions, self.universe)
        return {
            BARS: feeds.filter_valid_dates(bars, self.start),
            ACTIONS: feeds.filter_valid_dates(actions),
        }

    def _current(self, feed: FeedSpec) -> DataFrame:
        raw_feeds = {BARS: self.feed_bars, ACTIONS: self.feed_actions}
        larger_feed = max(raw_feeds.values(), key=partitions_for)
        partitioned_df = feeds.partition_by_day(
            self._dated[feed], raw_feeds[feed], feed, like=larger_feed
        )
        return feeds.deduplicate_feed(partitioned_df, feed)


def dataset_panels(history: DataFrame, universe: DataFrame) -> DataFrame:
    """Build one panel per ``dataset``, each aligned to the calendar of its own listings.

    ``position`` is a ticker's 1-based rank in its dataset, ordered by first listing, and
    ``n_tickers`` is the panel's ticker count. Shared tickers are forward-filled only once.
    """
    fields = schemas.PANEL_FIELDS
    intervals = materialize(
        build_filled_intervals(partition_by_series(history), fields), "filled"
    )
    first_listings = universe.groupBy("dataset", "ticker").agg(
        F.min("listing_id").alias("first")
    )
    ranked_listings = with_running(
        first_listings, ["dataset"], ["first"], running_sum("position", lit(1))
    )
    members = materialize(
        filter_listed(ranked_listings, intervals.where("is_first")), "members"
    )
    ticker_counts = members.groupBy("dataset").agg(count("*").alias("n_tickers"))
    members = materialize(join_skewed(members, ticker_counts, ["dataset"]), "members")

    def join_datasets(df: DataFrame) -> DataFrame:
        return join_skewed(members, df, ["ticker"], fan_out=_HISTORY_DAYS)

    calendars = build_calendar(
        get_listed_dates(intervals.select(*TICKER_DAY), join_datasets)
    )
    return align_intervals(
        join_datasets(intervals), calendars, fields, ["position", "n_tickers"]
    )
