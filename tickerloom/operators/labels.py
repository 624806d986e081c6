"""Compute and scale forward-return labels, and split rows into training and scoring sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lead,
    row_number,
    try_divide,
    when,
)

from tickerloom.functions.numbers import simple_return
from tickerloom.operators.series import (
    date_window,
    cumulative_window,
    unbounded_window,
    with_rolling_maxima,
)

LABEL_KINDS = ("max", "point")


def with_labels(features: DataFrame, horizon: int, kind: str = "max") -> DataFrame:
    """Add ``label``: the maximum return within ``horizon`` rows, or the return at that offset."""
    window_spec = date_window(features)
    price = col("adj_close")
    if kind == "max":
        forward_df = with_rolling_maxima(
            features, price, {"_later": horizon}, window_spec
        )
    elif kind == "point":
        forward_df = features.withColumn(
            "_later", lead(price, horizon).over(window_spec)
        )
    else:
        raise ValueError(f"label kind must be one of {LABEL_KINDS}, not {kind!r}")
    return forward_df.withColumn("label", simple_return(price, col("_later"))).drop(
        "_later"
    )


def with_roles(labelled_df: DataFrame, horizon: int) -> DataFrame:
    """Min-max scale each series' labels from ``lo``..``hi`` to 0..1 and assign each row a ``role``.

    The last ``horizon - 1`` rows have no known outcome yet and are marked ``score``. Earlier rows
    are marked ``train`` if they have a ``scaled`` label and ``unused`` otherwise. The same pass
    adds ``n_labels`` per series and a zero-based ``position`` among its labelled rows.
    """
    window_spec = date_window(labelled_df)
    full_window = unbounded_window(window_spec)
    stats_df = labelled_df.withColumns(
        {
            "lo": F.min("label").over(full_window),
            "hi": F.max("label").over(full_window),
            "n_labels": count("label").over(full_window),
            "position": when(
                isnotnull("label"),
                count("label").over(cumulative_window(window_spec)) - 1,
            ),
            "rows_after": count("*").over(full_window) - row_number().over(window_spec),
        }
    )
    scaled = try_divide(col("label") - col("lo"), col("hi") - col("lo"))
    role = (
        when(col("rows_after") < horizon - 1, "score")
        .when(scaled.isNotNull(), "train")
        .otherwise("unused")
    )
    return stats_df.withColumns({"scaled": scaled, "role": role})


def with_price_prediction(scored_df: DataFrame) -> DataFrame:
    """Convert a scaled ``prediction`` to a return (``predict_pct``) and a price (``predict``).

    The return is not clipped to ``lo``..``hi``.
    """
    predict_pct = col("lo") + (col("hi") - col("lo")) * col("prediction")
    return scored_df.withColumns(
        {"predict_pct": predict_pct, "predict": col("adj_close") * (1 + predict_pct)}
    )
