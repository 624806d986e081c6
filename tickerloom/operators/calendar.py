"""Build the shared calendar and align every series to it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from tickerloom.functions.dates import SERIAL_EPOCH, date_literal, day_number
from tickerloom.operators.series import (
    date_window,
    calendar_keys,
    last_non_null,
    series_keys,
)
from tickerloom.scratch import materialize

MAX_BROADCAST_DAYS = 3_000_000
MAX_BROADCAST_BLOCKS = 2_000_000

# Dates are packed into one ``days`` bitmask per 64-day ``block``.
_BLOCK_EXPR = "unix_date(date) >> 6 AS block"
_DAY_BITMASK_EXPR = "bit_or(1L << (unix_date(date) & 63)) AS days"


def is_valid_calendar_date(day: Column) -> Column:
    """Check that a date has a positive spreadsheet serial number, as calendar dates must."""
    return day > date_literal(SERIAL_EPOCH)


def get_listed_dates(
    ticker_days: DataFrame, join_listings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the distinct dates of ``join_listings(ticker_days)``, per dataset if there is one.

    ``join_listings`` joins rows to listings on ticker. It receives each ticker's dates packed into
    64-day bitmasks, which shrinks the join and the surrounding shuffles accordingly.
    """
    packed = ticker_days.groupBy("ticker", expr(_BLOCK_EXPR)).agg(
        expr(_DAY_BITMASK_EXPR)
    )
    listed = join_listings(packed)
    keys = calendar_keys(listed)
    return (
        listed.groupBy(*keys, "block")
        .agg(bit_or("days").alias("days"))
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .where("bit_get(days, bit) = 1")
        .select(*keys, expr("date_from_unix_date(block * 64 + bit)").alias("date"))
    )


def build_calendar(dates: DataFrame) -> DataFrame:
    """Build a calendar of the distinct ``dates``, indexed from 1, per dataset if there is one.

    Returns ``date``, ``day_index`` and ``last_index``. Index 0 is the spreadsheet epoch, a
    sentinel for all dates too old for a calendar.

    There are under three million days from the epoch to the year 9999, regardless of feed size,
    so a single calendar is sorted in one task and broadcast. Per-dataset calendars are broadcast
    only if their total row count is within ``MAX_BROADCAST_DAYS``.
    """
    keys = calendar_keys(dates)
    epoch = date_literal(SERIAL_EPOCH)
    distinct_dates = dates.select(
        *keys, greatest("date", epoch).alias("date")
    ).distinct()
    with_epoch = array_union(array(epoch), collect_list("date"))
    calendar = (
        distinct_dates.groupBy(*keys)
        .agg(sort_array(with_epoch).alias("days"))
        .select(
            *keys,
            (size("days") - 1).alias("last_index"),
            posexplode("days").alias("day_index", "date"),
        )
    )
    if keys:
        calendar = materialize(calendar, "calendars")
        if calendar.count() > MAX_BROADCAST_DAYS:
            return calendar
    return broadcast(calendar)


def align_to_calendar(
    series: DataFrame,
    calendar: DataFrame,
    fill: Sequence[str],
    constant_cols: Sequence[str] = (),
) -> DataFrame:
    """Reindex every series to the dates of ``calendar``, which must contain all their dates.

    The ``fill`` columns are forward-filled without a limit, and ``constant_cols`` are copied to
    every row of their series. Other columns are null on the added rows. Also adds ``day_index``
    and ``date_num``.

    Each row is exploded up to its series' next row. This avoids a cross join of tickers and dates,
    and needs no shuffle if ``series`` is partitioned by ticker and the calendar is broadcast.
    """
    dataset_keys = calendar_keys(series)
    keys = [*series_keys(series), *constant_cols]
    window_spec = date_window(series)
    other_cols = [name for name in series.columns if name not in (*keys, "date", *fill)]
    source_idx = col("_own")
    day_idx = col("day_index")

    indexed = series.withColumn(
        "date", greatest("date", date_literal(SERIAL_EPOCH))
    ).join(calendar.withColumnRenamed("day_index", "_own"), [*dataset_keys, "date"])
    intervals = indexed.select(
        *keys,
        source_idx,
        *other_cols,
        *(
            last_non_null(when(source_idx > 0, col(name)), window_spec).alias(name)
            for name in fill
        ),
        when(lag(source_idx).over(window_spec).isNull() | (source_idx == 0), 1)
        .otherwise(source_idx)
        .alias("_from"),
        coalesce(lead(source_idx).over(window_spec) - 1, "last_index").alias("_to"),
    ).where(col("_from") <= col("_to"))
    return (
        intervals.withColumn("day_index", explode(sequence("_from", "_to")))
        .join(calendar.drop("last_index"), [*dataset_keys, "day_index"])
        .select(
            *keys,
            "date",
            *(when(day_idx >= source_idx, col(name)).alias(name) for name in fill),
            *(
                when(day_idx == source_idx, col(name)).alias(name)
                for name in other_cols
            ),
            day_number(col("date")).alias("date_num"),
            day_idx,
        )
    )


def build_filled_intervals(series: DataFrame, fill: Sequence[str]) -> DataFrame:
    """Build date intervals, the calendar-independent step of :func:`align_to_calendar`.

    The ``fill`` columns are forward-filled. Each row covers the ``n_days`` up to its series' next
    row (null on the last row), and ``is_first`` flags the first row of each series.
    """
    window_spec = date_window(series)
    day = col("date")
    return series.select(
        *series_keys(series),
        day,
        *(
            last_non_null(
                when(is_valid_calendar_date(day), col(name)), window_spec
            ).alias(name)
            for name in fill
        ),
        lag(day).over(window_spec).isNull().alias("is_first"),
        datediff(lead(day).over(window_spec), day).alias("n_days"),
    )


def align_intervals(
    intervals: DataFrame,
    calendars: DataFrame,
    fill: Sequence[str],
    constant_cols: Sequence[str] = (),
) -> DataFrame:
    """Align the output of :func:`build_filled_intervals` to each dataset's calendar.

    Rows are aligned as in :func:`align_to_calendar`. Packing dates into 64-day bitmasks allows
    tens of thousands of calendars to be broadcast, so the intervals are not shuffled.
    """
    days_by_block = calendars.where(col("day_index") > 0).groupBy(
        "dataset", expr(_BLOCK_EXPR)
    )
    blocks = materialize(
        days_by_block.agg(expr(_DAY_BITMASK_EXPR), F.min("day_index").alias("_index")),
        "blocks",
    )
    block_bounds = blocks.groupBy("dataset").agg(
        F.min("block").alias("_lo"), F.max("block").alias("_hi")
    )
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = broadcast(blocks)
        block_bounds = broadcast(block_bounds)

    unix_day = unix_date("date")
    offset = col("block") * 64
    # An unbounded start or end is null, which ``greatest`` and ``least`` ignore.
    start = when(~col("is_first"), unix_day)
    end = unix_day + col("n_days") - 1
    first_block = greatest(shiftright(start, 6), "_lo")
    last_block = least(shiftright(end, 6), "_hi")
    bits = sequence(greatest(start - offset, lit(0)), least(end - offset, lit(63)))
    day = date_from_unix_date(offset + col("bit"))
    return (
        intervals.join(block_bounds, "dataset")
        .where(first_block <= last_block)
        .withColumn("block", explode(sequence(first_block, last_block)))
        .join(blocks, ["dataset", "block"])
        .withColumn("bit", explode(bits))
        .where("bit_get(days, bit) = 1")
        .select(
            *series_keys(intervals),
            *constant_cols,
            day.alias("date"),
            *(when(day >= col("date"), col(name)).alias(name) for name in fill),
            day_number(day).alias("date_num"),
            expr("_index + bit_count(days & ~shiftleft(-1L, bit)) AS day_index"),
        )
    )


def extend_panel(panel: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the rows to add to a filled panel for the distinct ``dates`` not flagged ``known``.

    Each row is forward-filled from the ticker's row on the previous known date. Dates before the
    first known date get that date's tickers with null values. One row per new date is broadcast,
    so the panel is not shuffled.
    """
    calendar = dates.agg(
        sort_array(collect_list(struct("date", "known"))).alias("days")
    )
    known_dates = F.filter("days", lambda day: day["known"])["date"]
    new_positions = array_compact(
        transform("days", lambda day, i: when(~day["known"], i))
    )
    arrays = calendar.select(
        "days.date", known_dates.alias("known"), new_positions.alias("new_places")
    )
    n_known_before = col("place") - col("new_before")
    date_mapping = arrays.select(
        "*", posexplode("new_places").alias("new_before", "place")
    ).select(
        get("known", greatest(n_known_before - 1, lit(0))).alias("source"),
        get("date", "place").alias("date"),
    )

    day = col("date")
    value_cols = panel.drop("ticker", "date", "date_num").columns
    values = {name: when(col("source") < day, col(name)) for name in value_cols}
    rows = panel.withColumnRenamed("date", "source").join(
        broadcast(date_mapping), "source"
    )
    return rows.withColumns({**values, "date_num": day_number(day)}).select(
        *panel.columns
    )
