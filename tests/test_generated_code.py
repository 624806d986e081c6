"""Tests that rolling windows reuse generated code, since Spark's codegen cache is bounded."""

from pyspark.sql.functions import col

from tests.building import make_series_df
from tickerloom.operators.series import (
    date_window,
    with_rolling_maxima,
    with_rolling_sums,
)


def test_rolling_maxima_reuse_generated_code_from_rolling_sums(spark):
    metrics = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics
    get_compilation_count = metrics.METRIC_COMPILATION_TIME().getCount
    df = make_series_df(
        spark.newSession(), **dict.fromkeys("abcdefghijklmnopq", [1.0, None, 3.0] * 5)
    )
    with_rolling_sums(df.drop("b"), col("a"), {"total": 7}, date_window(df)).collect()
    count_before = get_compilation_count()
    with_rolling_maxima(df, col("q"), {"peak": 7}, date_window(df)).collect()
    # Without code reuse, each of the six shifts would compile two classes.
    assert get_compilation_count() - count_before < 12
