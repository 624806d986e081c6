"""Feature engineering for the model's eight features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lag,
    lead,
    lit,
    posexplode,
    try_divide,
)

from tickerloom.functions.numbers import growth_rate, ratio
from tickerloom.operators.series import (
    date_window,
    forward_fill,
    partition_by_series,
    series_keys,
    with_rolling_sums,
)

FEATURES = ("date_num", "adj_close", "vrat", "drat", "splits", "adj2", "adj5", "adj10")
# The panel columns that the features are derived from.
FEATURE_INPUTS = ("dividends", "splits", "adj_close", "volume")

# Window sizes, in rows, of the short and long moving averages of volume.
SHORT_VOLUME_ROWS = 14
LONG_VOLUME_ROWS = 28
# The momentum feature ``adjN`` has a lookback of 1/N of the forecast window.
MOMENTUM_DIVISORS = (2, 5, 10)
VOLUME_DIRECTIONS = {"forward": 1, "trailing": -1}


def build_feature_matrix(
    panel: DataFrame,
    window: int,
    volume_direction: str = "forward",
    keep_last: bool = False,
) -> DataFrame:
    """Compute the features of a filled panel, keeping only the rows that have all eight.

    ``vrat`` is the ratio of the short to the long moving average of volume, and ``drat`` is the
    dividend yield. Missing features are forward-filled. With ``keep_last``, each series' last row
    is kept even if it is incomplete.

    The ``forward`` volume windows start at the current row, so they look ahead 27 rows and the
    latest rows get a forward-filled ratio. The ``trailing`` windows end at the current row.
    """
    window_spec = date_window(panel)
    price = col("adj_close")
    # All-null rows only occur before a series' first value, and no feature depends on them.
    has_input = expr(" OR ".join(f"{name} IS NOT NULL" for name in FEATURE_INPUTS))
    if keep_last:
        rows = partition_by_series(panel).withColumn(
            "stays", lead("date").over(window_spec).isNull()
        )
        rows = rows.where(has_input | col("stays"))
    else:
        rows = partition_by_series(panel.dropna(how="all", subset=list(FEATURE_INPUTS)))
        rows = rows.withColumn("stays", lit(False))
    volume_sums = with_rolling_sums(
        rows,
        col("volume"),
        {"short": SHORT_VOLUME_ROWS, "long": LONG_VOLUME_ROWS},
        window_spec,
        VOLUME_DIRECTIONS[volume_direction],
    )
    derived = {
        "vrat": try_divide(
            col("short") / SHORT_VOLUME_ROWS, col("long") / LONG_VOLUME_ROWS
        ),
        "drat": ratio(col("dividends"), price),
    }
    for divisor in MOMENTUM_DIVISORS:
        derived[f"adj{divisor}"] = growth_rate(
            price, lag(price, window // divisor).over(window_spec)
        )
    filled = forward_fill(volume_sums.withColumns(derived), derived)
    complete = filled.where(has_all_features() | col("stays"))
    return complete.select(*series_keys(panel), "date", *FEATURES)


def has_all_features() -> Column:
    """Check that all of a row's features are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def unpivot_features(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot the features into ``feature_no`` and ``value`` rows, keeping ``passthrough_cols``.

    Unlike ``DataFrame.unpivot``, this preserves the partitioning of ``rows``.
    """
    values = array(*(col(name).cast("double") for name in FEATURES))
    return rows.select(
        *passthrough_cols, posexplode(values).alias("feature_no", "value")
    )


def feature_name(feature_idx: Column) -> Column:
    """Look up a feature's name by its index in ``FEATURES``."""
    return get(lit(list(FEATURES)), feature_idx)
