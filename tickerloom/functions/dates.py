"""Column expressions for trading days, spreadsheet serial dates and calendar periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    lit,
    regexp_extract,
    timestamp_add,
    trunc,
    unix_micros,
)

# Day 0 of spreadsheet serial numbers.
SERIAL_EPOCH = "1899-12-30"
PERIODS = ("week", "month", "quarter")

_UNIX_EPOCH = "1970-01-01 00:00:00"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def date_literal(day: str) -> Column:
    """Create a date literal from a ``YYYY-MM-DD`` string."""
    return lit(day).cast("date")


def timestamp_ntz_literal(timestamp: str) -> Column:
    """Create a TIMESTAMP_NTZ literal, comparable with UTC feed times in any session time zone."""
    return lit(timestamp).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC TIMESTAMP_NTZ, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_UNIX_EPOCH)
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_ntz_literal(_UNIX_EPOCH)).cast("decimal(18, 6)") * 10**6
    ).cast("long")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null for invalid input."""
    return regexp_extract(text, rf"{_ISO_DATE_PATTERN}\z", 0).try_cast("date")


def local_day(market_time: Column) -> Column:
    """The exchange-local day of a time such as ``2024-01-04 00:00:00+09:00``.

    The day is cut from the text, because parsing the offset would move it into another zone.
    """
    return regexp_extract(market_time, _ISO_DATE_PATTERN, 0).try_cast("date")


def day_number(day: Column) -> Column:
    """Convert a date to its spreadsheet serial number, e.g. 2024-01-02 to 45293."""
    return datediff(day, date_literal(SERIAL_EPOCH))


def period_start(day: Column, period: str) -> Column:
    """Truncate ``day`` to the start of its week (Monday), month or quarter."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return trunc(day, period)


def next_period_start(day: Column, period: str) -> Column:
    """Return the first day of the next period after ``day``, handling year boundaries."""
    start = period_start(day, period)
    if period == "week":
        return date_add(start, 7)
    return add_months(start, 1 if period == "month" else 3)
