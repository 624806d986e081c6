"""Null-safe arithmetic and strict numeric parsing. Missing values are null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, try_divide, when

# Differences within this tolerance are treated as rounding error.
TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null on null input, division by zero or overflow."""
    return finite_or_null(try_divide(numerator, denominator))


def growth_rate(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1``, with the same null handling as :func:`ratio`."""
    return ratio(current, previous) - 1


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Return ``(end_price - start_price) / start_price``, handling nulls like :func:`ratio`."""
    return ratio(end_price - start_price, start_price)


def is_restated(old: Column, new: Column) -> Column:
    """Check whether a value changed to or from null, or by more than the relative tolerance."""
    old, new = old.cast("double"), new.cast("double")
    exceeds_tolerance = F.abs(new - old) > TOLERANCE * greatest(F.abs(old), F.abs(new))
    return coalesce(exceeds_tolerance, old.isNull() != new.isNull())


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent, returning null for other input.

    A plain cast would also accept padding, ``NaN``, ``1d`` and hexadecimal numbers.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or padding, returning null for other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_integer_lenient(text: Column) -> Column:
    """Parse like :func:`parse_integer`, but also accept spreadsheet volumes such as ``1200.0``."""
    return coalesce(parse_integer(text), parse_decimal(text).try_cast("bigint"))
