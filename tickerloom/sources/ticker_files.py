"""Reader for manually downloaded price histories, stored as one CSV file per ticker."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_csv, xxhash64

from tickerloom import schemas
from tickerloom.functions.dates import local_day
from tickerloom.functions.numbers import finite_or_null, parse_integer_lenient
from tickerloom.operators.wide import FIELD_TITLES
from tickerloom.sources.csv_files import file_modification_time, decode_file_tag

DATE_HEADER = "Date"


def read_ticker_files(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read every ``<ticker>.csv`` under ``input_dir`` as ``feed_bars`` or ``feed_actions``.

    Each download may be a single file or a directory of part files, and its name may be
    percent-encoded. All files must share the same header: ``Date`` and a subset of the field
    titles, in any order. A header mismatch fails the job. The file modification time is used
    as ``fetched_at``.
    """
    reader = spark.read.options(
        pathGlobFilter="*.csv", recursiveFileLookup=True, mode="FAILFAST"
    )
    schema = schemas.INPUT_TABLES[table_name]
    try:
        raw_df = reader.csv(
            input_dir, header=True, escape='"', enforceSchema=False, multiLine=True
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)

    def get_column_or_null(header: str) -> Column:
        return col(header) if header in raw_df.columns else lit(None).cast("string")

    row_id = xxhash64(
        "_metadata.file_path", file_modification_time(), to_csv(struct("*"))
    )
    columns = {
        name: get_column_or_null(header) for name, header in FIELD_TITLES.items()
    } | {
        "bar_id": row_id,
        "action_id": row_id,
        "ticker": decode_file_tag(col("_metadata.file_path")),
        "market_time": col(DATE_HEADER),
        "fetched_at": file_modification_time(),
        "volume": parse_integer_lenient(get_column_or_null(FIELD_TITLES["volume"])),
    }
    return raw_df.select(
        *(columns[f.name].try_cast(f.dataType).alias(f.name) for f in schema)
    )


def union_ticker_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine all price files in ``input_dir`` into a long-format table, one row per CSV record.

    ``date`` is the exchange-local date. NaN and infinite values become null. Dates are not
    aligned across tickers, and missing values are not filled.
    """
    price_cols = [
        finite_or_null(col(name)).alias(name)
        for name in schemas.BAR_FIELDS
        if name != "volume"
    ]
    date_col = local_day(col("market_time")).alias("date")
    return read_ticker_files(spark, input_dir, "feed_bars").select(
        date_col, *price_cols, "volume", "ticker"
    )
