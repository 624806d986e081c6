"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, count, explode, when


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, regardless of how many downstream filters use it.

    Predicate pushdown inlines a projected expression into every filter, which repeats
    expensive text parsing. Spark does not inline the output of a generator.
    """
    return explode(array(expression))


def count_where(condition: Column) -> Column:
    """Count the rows where ``condition`` is true. Also works over a window."""
    return count(when(condition, True))
