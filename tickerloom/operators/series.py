"""Window operations on daily series.

A series is identified by ``ticker``, plus ``dataset`` if that column is present. It has at most
one row per day, so its window partition is bounded by the calendar and cannot be a hot key.
Offsets always count rows, not days.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, last, lead, lit, nanvl

from tickerloom.operators.skew import partitions_for, shuffle_partitions

# Number of shifted columns combined per pass. Spark recomputes a sliding window frame for each
# row; three passes with a fan-in of seven cover 250 rows about five times faster.
_FAN_IN = 7
_PARTITIONS_PER_CORE = 4


def series_keys(frame: DataFrame) -> list[str]:
    """Return the key columns that identify a series in ``frame``."""
    return [*calendar_keys(frame), "ticker"]


def calendar_keys(frame: DataFrame) -> list[str]:
    """Return the key columns that identify a calendar; empty if all series share one."""
    return ["dataset"] if "dataset" in frame.columns else []


def partition_by_series(frame: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition by series key. Spark skips the shuffle if the partitioning already matches.

    Windows and training are expensive per byte, so partition coalescing is only allowed when there
    are many partitions per core; otherwise a coalesced task would become a straggler. For large
    inputs, the partition count scales with input size to bound the data sorted per task.
    If ``like`` is given, its size is used instead, so the two can be co-partitioned for a join.
    """
    spark = frame.sparkSession
    keys = series_keys(frame)
    n_configured = shuffle_partitions(spark)
    n_required = partitions_for(frame if like is None else like)
    if (
        n_required
        <= _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        < n_configured
    ):
        return frame.repartition(*keys)
    return frame.repartition(max(n_configured, n_required), *keys)


def filter_series(frame: DataFrame, selection: DataFrame) -> DataFrame:
    """Keep the series in ``selection``, partitioning ``frame`` by series in a single shuffle.

    Spark would push a semi join below the repartition and shuffle twice. A shuffle hash join only
    holds each task's partition of ``selection``; a sort-merge join would sort and buffer all rows.
    """
    keys = series_keys(frame)
    distinct_keys = partition_by_series(selection.select(*keys).distinct(), like=frame)
    return partition_by_series(frame).join(distinct_keys.hint("shuffle_hash"), keys)


def series_window(frame: DataFrame) -> WindowSpec:
    """Return a window partitioned by series."""
    return Window.partitionBy(*series_keys(frame))


def date_window(frame: DataFrame) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return series_window(frame).orderBy("date")


def cumulative_window(order: WindowSpec) -> WindowSpec:
    """Return ``order`` with a frame from the first row through the current row."""
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(order: WindowSpec) -> WindowSpec:
    """Return ``order`` with an unbounded frame, evaluated in the same pass as its other frames."""
    return order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def last_non_null(value: Column, order: WindowSpec) -> Column:
    """Return the last non-null ``value`` up to and including the current row."""
    return last(value, ignorenulls=True).over(cumulative_window(order))


def forward_fill(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Forward-fill nulls within each series, with no lookback limit. Leading nulls remain."""
    window_spec = date_window(frame)
    return frame.withColumns(
        {name: last_non_null(F.col(name), window_spec) for name in columns}
    )


def with_rolling_maxima(
    frame: DataFrame,
    value: Column,
    sizes: Mapping[str, int],
    order: WindowSpec,
    step: int = 1,
) -> DataFrame:
    """Add a rolling maximum of ``value`` for each column name and window size in ``sizes``.

    Windows start at the current row and extend forward in ``order``, or backward if ``step`` is
    -1. The result is null if the window is incomplete or contains a missing value.
    """

    def max_or_null(cols: list[Column]) -> Column:
        # NaN sorts above every number, so it propagates missing values through the maximum.
        nan = lit(float("nan"))
        return nanvl(greatest(*(coalesce(col, nan) for col in cols)), lit(None))

    frame = frame.withColumn("_peak", nanvl(value.cast("double"), lit(None)))
    span = 1
    for name, size in sorted(sizes.items(), key=lambda item: item[1]):
        while span < size:
            next_span = min(span * _FAN_IN, size)
            offsets = [
                min(start, next_span - span) for start in range(span, next_span, span)
            ]
            frame = _with_offset_aggregate(
                frame, "_peak", "_peak", max_or_null, offsets, order, step
            )
            span = next_span
        frame = frame.withColumn(name, F.col("_peak"))
    return frame.drop("_peak")


def with_rolling_sums(
    frame: DataFrame,
    value: Column,
    sizes: Mapping[str, int],
    order: WindowSpec,
    step: int = 1,
) -> DataFrame:
    """Add rolling sums, using the same windows as :func:`with_rolling_maxima`."""

    def shift_column(column: str, offsets: range) -> list[Column]:
        return [
            lead(column, step * offset).over(order) if offset else F.col(column)
            for offset in offsets
        ]

    def rolling_sum(size: int) -> Column:
        rows_in_blocks = size - size % _FAN_IN
        block_sums = shift_column("_block", range(0, rows_in_blocks, _FAN_IN))
        return reduce(
            add, block_sums + shift_column("_term", range(rows_in_blocks, size))
        )

    terms = frame.withColumn("_term", value.cast("double"))
    offsets = range(1, _FAN_IN)
    return (
        _with_offset_aggregate(
            terms, "_block", "_term", partial(reduce, add), offsets, order, step
        )
        .withColumns({name: rolling_sum(size) for name, size in sizes.items()})
        .drop("_term", "_block")
    )


def _with_offset_aggregate(
    frame: DataFrame,
    output_col: str,
    input_col: str,
    combine: Callable[[list[Column]], Column],
    offsets: Iterable[int],
    order: WindowSpec,
    step: int,
) -> DataFrame:
    """Add ``output_col`` by combining ``input_col`` with its values at the given ``offsets``.

    Spark generates code for each ordinal of a shifted column, and its codegen cache is limited.
    Always placing that column first lets all passes share the same code, reducing recompilation.
    """
    projected_df = frame.select(F.col(input_col).alias("_source"), "*")
    shifted_cols = [lead("_source", step * offset).over(order) for offset in offsets]
    return projected_df.withColumn(
        output_col, combine([F.col("_source"), *shifted_cols])
    ).drop("_source")
