"""Registry of named queries, discovered from the query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries import (
    examples,
    feeds,
    forecasts,
    history,
    loads,
    models,
    panel,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (feeds, history, panel, examples, models, forecasts, loads, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
