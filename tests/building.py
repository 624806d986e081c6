"""Builders for small test inputs. All tickers, prices and files are synthetic."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom import schemas
from tickerloom.market import MarketData
from tickerloom.models.grid import parameter_grid
from tickerloom.models.settings import ForecastSettings
from tickerloom.operators.folds import WalkForward
from tickerloom.sources.inputs import table_path

FETCHED_AT = datetime(2024, 1, 1, 22)

# Forecast settings small enough to run on 100 days of history.
SMALL_SETTINGS = ForecastSettings(
    window=10,
    folds=WalkForward(size=20),
    grid=parameter_grid(n_estimators=[3, 8], gamma=[0, 0.5], subsample=[0.5]),
)


def create_large_data_session(spark, partitions):
    """Create a session that forces large-data plans by disabling auto-broadcast and coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


def date_at_offset(offset):
    """Return the date ``offset`` days after Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows) if rows else [], schema)


def table(spark, name, rows):
    return make_df(spark, schemas.INPUT_TABLES[name], rows)


def make_series_df(spark, **columns):
    """Create a daily time series for one ticker with the given double columns."""
    schema = ", ".join(
        ["ticker string", "date date", *(f"{name} double" for name in columns)]
    )
    rows = [
        ("A", date_at_offset(i), *values)
        for i, values in enumerate(zip(*columns.values()))
    ]
    return make_df(spark, schema, rows[::-1])


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_columns_by_date(df):
    return df.toArrow().sort_by("date").to_pydict()


def write_data_folder(folder, **tables):
    """Write the input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


@contextmanager
def unreadable(folder, *partitions):
    """Temporarily corrupt the given partitions of stored tables so that reading them fails."""
    files_by_partition = [
        list(folder.rglob(f"*={value}/*.parquet")) for value in partitions
    ]
    assert all(files_by_partition)
    original_contents = {
        file: file.read_bytes() for files in files_by_partition for file in files
    }
    for file in original_contents:
        file.write_bytes(b"corrupt")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


class FeedBuilder:
    """Builds listing, bar and corporate action records with sequential ids."""

    def __init__(self):
        self.universe = []
        self.bars = []
        self.actions = []

    def listing(self, ticker, asset_type="stock", dataset="main", **overrides):
        listing = {"dataset": dataset, "ticker": ticker, "type": asset_type}
        self.universe.append(
            {"listing_id": len(self.universe) + 1, **listing, **overrides}
        )

    def bar(self, ticker, when, close, **overrides):
        row = {"bar_id": len(self.bars) + 1, "close": close, "volume": 100}
        self.bars.append(self._download(ticker, when) | row | overrides)

    def action(self, ticker, when, dividends=0.0, **overrides):
        row = {
            "action_id": len(self.actions) + 1,
            "dividends": dividends,
            "splits": 0.0,
        }
        self.actions.append(self._download(ticker, when) | row | overrides)

    def walk(self, ticker, day_offsets, seed, **overrides):
        """Add random-walk prices for ``day_offsets``, with periodic dividends."""
        rng = np.random.default_rng(seed)
        closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, len(day_offsets))))
        for offset, close in zip(day_offsets, closes.round(2).tolist()):
            self.bar(
                ticker,
                date_at_offset(offset),
                close,
                volume=int(rng.integers(1, 900)),
                **overrides,
            )
            self.action(
                ticker,
                date_at_offset(offset),
                0.25 if offset % 30 == 17 else 0.0,
                **overrides,
            )

    @staticmethod
    def _download(ticker, when):
        market_time = f"{when} 00:00:00+09:00" if isinstance(when, date) else when
        return {"ticker": ticker, "market_time": market_time, "fetched_at": FETCHED_AT}

    def tables(self):
        return {
            "feed_bars": self.bars,
            "feed_actions": self.actions,
            "universe": self.universe,
        }

    def market(self, spark):
        return MarketData(
            *(table(spark, name, rows) for name, rows in self.tables().items())
        )


def make_small_market():
    """Build two datasets that cover every listing status under ``SMALL_SETTINGS``."""
    feeds = FeedBuilder()
    weekdays = [offset for offset in range(150) if offset % 7 < 5]
    feeds.walk("SPY", weekdays, seed=1)
    feeds.walk("AAA.X", weekdays[:-10], seed=2)
    feeds.walk("COIN_1", range(20, 152), seed=3)
    feeds.walk("NEW", weekdays[-35:], seed=4)
    for offset in weekdays:
        feeds.bar("FLAT", date_at_offset(offset), 50.0)
        feeds.bar("IDLE", date_at_offset(offset), 50.0 + offset, volume=0)
        feeds.action("FLAT", date_at_offset(offset))
        feeds.action("IDLE", date_at_offset(offset))
    feeds.listing("SPY", "etf", notes='two\nlines, "quoted" \\ ')
    for ticker in ("AAA.X", "NEW", "FLAT", "IDLE", "UNKNOWN", None, "AAA.X"):
        feeds.listing(ticker)
    feeds.listing("COIN_1", "crypto", dataset="coins")
    feeds.listing("SPY", "etf", dataset="coins")
    feeds.listing("UNKNOWN", dataset="")
    return feeds
