"""Readers for the raw input tables, always using their declared schemas."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickerloom import schemas
from tickerloom.sources.csv_files import read_csv, read_universe_csv
from tickerloom.sources.exports import resolve_published_path

# A daily row takes a few bytes on disk but about 100 bytes in memory during a sort.
DAILY_BYTES_PER_SCAN = 8 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_FEEDS = ("feed_bars", "feed_actions")


def read_daily_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet in partitions small enough to sort, without changing the session's config.

    File splits follow the config of the session that reads the files, so the scan uses a separate
    session. A union inherits the session of its first input, which binds the result to ``spark``.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= DAILY_BYTES_PER_SCAN
    ):
        return spark.read.schema(schema).parquet(path)
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set(_MAX_PARTITION_BYTES_KEY, DAILY_BYTES_PER_SCAN)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return (
        spark.range(0)
        .select(null_cols)
        .limit(0)
        .union(scan_session.read.schema(schema).parquet(path))
    )


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of ``schemas.INPUT_TABLES``: as CSV if ``path`` ends in ``.csv``, else Parquet."""
    schema = schemas.INPUT_TABLES[table]
    if not path.rstrip("/").endswith(".csv"):
        if table in _FEEDS:
            return read_daily_rows(spark, resolve_published_path(spark, path), schema)
        return spark.read.schema(schema).parquet(resolve_published_path(spark, path))
    if table == "universe":
        return read_universe_csv(spark, path)
    return read_csv(spark, path, schema)


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path for ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a data folder."""
    return read_input(spark, table_path(data_dir, table), table)


def stream_table(
    spark: SparkSession, inbox: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in ``inbox``.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of roughly that size.
    """
    reader = spark.readStream.schema(schemas.INPUT_TABLES[table]).options(
        recursiveFileLookup=True
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(inbox)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored panel."""
    return read_daily_rows(spark, resolve_published_path(spark, path), schemas.PANEL)
