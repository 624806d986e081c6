"""Streaming ingestion metrics for the nightly downloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickerloom import schemas
from tickerloom.operators.feeds import with_local_date
from tickerloom.operators.skew import exceeds_shuffle_capacity, partitions_for
from tickerloom.schemas import DATE, LONG, STRING
from tickerloom.sources.warehouse import StoredTable
from tickerloom.streaming.batches import StreamOptions, start_batches

# One bitmap per metric: all bars, bars with an unparseable date, and bars over a day old when fetched.
_BITMAP_COLUMNS = ("rows", "bad_date", "late")
# Each arrival record holds either a ticker or a block of 64 bar IDs, with one bit per ID and metric.
_ARRIVAL_SCHEMA = schemas.build_schema(
    fetch_day=DATE,
    ticker=STRING,
    block=LONG,
    **dict.fromkeys(_BITMAP_COLUMNS, LONG),
    newest_day=DATE,
)
_ARRIVAL_KEY = ("fetch_day", "ticker", "block")
_DAILY_STATS_SCHEMA = schemas.build_schema(
    fetch_day=DATE,
    n_rows=LONG,
    n_tickers=LONG,
    n_bad_date=LONG,
    n_late=LONG,
    newest_day=DATE,
)


class FeedArrivals:
    """Tables for the arrival log (``seen``) and the statistics per fetch day (``per_day``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.seen = StoredTable(spark, f"{path}/seen", _ARRIVAL_SCHEMA)
        self.per_day = StoredTable(
            spark, f"{path}/per_day", _DAILY_STATS_SCHEMA, key=["fetch_day"]
        )


def stream_arrivals(
    feed_df: DataFrame, target: FeedArrivals, options: StreamOptions
) -> StreamingQuery:
    """Incrementally update the statistics for each fetch day, counting every bar exactly once.

    Duplicates of a bar share its fetch day, so each micro-batch only recomputes its own date
    range. Log files for other days are skipped using their Parquet statistics.
    """

    def update_daily_stats(batch_df: DataFrame, load_id: str) -> None:
        bars_df = batch_df.withColumn("fetch_day", col("fetched_at").cast("date"))
        target.seen.append(_build_arrival_bitmaps(bars_df), load_id)
        min_day, max_day = bars_df.agg(F.min("fetch_day"), F.max("fetch_day")).first()
        affected_df = target.seen.read().where(
            col("fetch_day").between(min_day, max_day)
        )
        target.per_day.merge(_compute_daily_stats(affected_df), load_id)

    return start_batches(feed_df, options, update_daily_stats)


def _build_arrival_bitmaps(bars_df: DataFrame) -> DataFrame:
    """Encode bar IDs as bitmaps, so that duplicates set the same bit and are counted once."""

    def set_bit_if(condition: Column) -> Column:
        return when(condition, expr("1L << int(bar_id & 63)")).otherwise(0)

    exploded_df = with_local_date(bars_df).withColumn(
        "is_id", explode(lit([True, False]))
    )
    is_id = col("is_id")
    arrivals_df = exploded_df.select(
        "fetch_day",
        when(~is_id, col("ticker")).alias("ticker"),
        when(is_id, shiftright("bar_id", 6)).alias("block"),
        set_bit_if(is_id).alias("rows"),
        set_bit_if(is_id & isnull("date")).alias("bad_date"),
        set_bit_if(is_id & (datediff("fetch_day", "date") > 1)).alias("late"),
        col("date").alias("newest_day"),
    )
    if not exceeds_shuffle_capacity(bars_df):
        return _merge_bitmaps(arrivals_df)
    # Salt the key with the input partition ID, so that no single task receives all duplicates of a bar.
    salted_df = arrivals_df.withColumn("piece", spark_partition_id())
    repartitioned_df = salted_df.repartition(
        partitions_for(bars_df), *_ARRIVAL_KEY, "piece"
    )
    return _merge_bitmaps(repartitioned_df, "piece").drop("piece")


def _merge_bitmaps(arrivals_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    return arrivals_df.groupBy(*_ARRIVAL_KEY, *extra_group_cols).agg(
        *(bit_or(metric).alias(metric) for metric in _BITMAP_COLUMNS),
        F.max("newest_day").alias("newest_day"),
    )


def _compute_daily_stats(arrivals_df: DataFrame) -> DataFrame:
    counts = [
        F.sum(bit_count(metric)).alias(f"n_{metric}") for metric in _BITMAP_COLUMNS
    ]
    # Log rows compress to a few bytes, so an input partition has far more keys than fit in task memory.
    repartitioned_df = arrivals_df.repartition(
        partitions_for(arrivals_df), *_ARRIVAL_KEY
    )
    return (
        _merge_bitmaps(repartitioned_df)
        .groupBy("fetch_day")
        .agg(
            *counts,
            count("ticker").alias("n_tickers"),
            F.max("newest_day").alias("newest_day"),
        )
    )
