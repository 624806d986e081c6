"""Schemas for the input tables and the files exchanged between jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are stored in UTC without a time zone, so the session time zone never shifts them.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema.fields])


_PRICES = {"open": DOUBLE, "high": DOUBLE, "low": DOUBLE, "close": DOUBLE}
_ACTIONS = {"dividends": DOUBLE, "splits": DOUBLE}

BAR_FIELDS = (*_PRICES, "volume")
ACTION_FIELDS = tuple(_ACTIONS)
PANEL_FIELDS = (*_ACTIONS, *_PRICES, "adj_close", "volume")
VOLATILITY_FIELDS = (
    "hv10",
    "hv180",
    "phv10",
    "phv180",
    "iv_call10",
    "iv_put10",
    "iv_call1080",
    "iv_put1080",
)

UNIVERSE = build_schema(
    listing_id=LONG,
    dataset=STRING,
    ticker=STRING,
    type=STRING,
    name=STRING,
    venue=STRING,
    notes=STRING,
)

INPUT_TABLES = {
    "universe": UNIVERSE,
    "feed_bars": build_schema(
        bar_id=LONG,
        ticker=STRING,
        market_time=STRING,
        **_PRICES,
        volume=LONG,
        fetched_at=TIMESTAMP_NTZ
    ),
    "feed_actions": build_schema(
        action_id=LONG,
        ticker=STRING,
        market_time=STRING,
        **_ACTIONS,
        fetched_at=TIMESTAMP_NTZ
    ),
    "option_vols": build_schema(
        vol_id=LONG,
        ticker=STRING,
        date=DATE,
        **dict.fromkeys(VOLATILITY_FIELDS, DOUBLE)
    ),
    "ticker_series": build_schema(
        obs_id=LONG, ticker=STRING, frequency=STRING, date=DATE, value=DOUBLE
    ),
    "market_series": build_schema(
        obs_id=LONG, frequency=STRING, date=DATE, value=DOUBLE
    ),
    "csv_files": build_schema(
        file_id=LONG, uri=STRING, landed_at=TIMESTAMP_NTZ, content=STRING
    ),
    "load_requests": build_schema(
        request_id=LONG, received_at=TIMESTAMP_NTZ, content_type=STRING, body=STRING
    ),
    "wide_sheets": build_schema(sheet_id=LONG, content=STRING),
}

HISTORY = build_schema(
    date=DATE,
    **_ACTIONS,
    **_PRICES,
    adj_close=DOUBLE,
    volume=LONG,
    real=DOUBLE,
    ticker=STRING
)

PANEL = build_schema(
    ticker=STRING,
    date=DATE,
    **_ACTIONS,
    **_PRICES,
    adj_close=DOUBLE,
    volume=LONG,
    date_num=INT
)

# Columns that a forecast adds to each listing in the universe.
FORECAST_RESULTS = build_schema(
    mae=DOUBLE,
    predict=DOUBLE,
    close_last=DOUBLE,
    predict_date=DATE,
    predict_pct=DOUBLE,
    status=STRING,
)

# Row schema of a vendor price file.
VENDOR_PRICES = build_schema(
    date=DATE, **_ACTIONS, **_PRICES, volume=LONG, ticker=STRING
)
