"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feeds compress to a few bytes per row, so use smaller input partitions than the default.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    # Keep a ticker's full daily history (under 20,000 rows since 1980) in the
    # window operator's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # One forecast generates more classes than the default codegen cache holds, which would force
    # every streaming micro-batch to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map=DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
