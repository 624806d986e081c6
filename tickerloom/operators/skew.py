"""Joins and running aggregates that handle data skew."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickerloom.scratch import materialize

ROWS_PER_TASK = 100_000
# Only the most frequent keys are salted. Each remaining key holds under 0.1% of the rows and
# is joined in a single task.
MAX_SALTED_KEYS = 1_000
# More salts than this per shuffle partition would not spread a key any further.
_SALTS_PER_PARTITION = 16
# Joins whose output cannot exceed this size do not justify an extra job to count keys.
_BYTES_PER_TASK = 128 * 2**20
# Daily rows expand to about 100x their on-disk size in a task's sorts and windows.
STORED_BYTES_PER_TASK = 4 * 2**20
# Spark's default size estimate for a source without statistics is far above this threshold.
_LARGEST_KNOWN_BYTES = 2**50
_TASKS_PER_CORE = 2
_MAX_PARTITIONS = 100_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(frame: DataFrame) -> int:
    """Return a partition count that bounds the data per task as ``frame`` grows.

    The count is based on the largest source, so all steps of a job agree and can share a shuffle.
    """
    spark = frame.sparkSession
    n_tasks = _estimate_task_count(frame)
    if n_tasks is None:
        return shuffle_partitions(spark)
    return max(_target_parallelism(spark), n_tasks)


def exceeds_shuffle_capacity(frame: DataFrame) -> bool:
    """Return whether ``frame`` needs more than the configured number of shuffle partitions."""
    return partitions_for(frame) > shuffle_partitions(frame.sparkSession)


def exceeds_core_capacity(frame: DataFrame) -> bool:
    """Return whether ``frame`` is known to need more tasks than the target parallelism.

    Regardless of the initial partition count, AQE may coalesce down to one partition per core. It
    uses compressed sizes, which are a poor estimate of how much data a task has to sort.
    """
    return (_estimate_task_count(frame) or 0) > _target_parallelism(frame.sparkSession)


def _estimate_task_count(frame: DataFrame) -> int | None:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if max_bytes > _LARGEST_KNOWN_BYTES:
        return None
    return min(max_bytes // STORED_BYTES_PER_TASK, _MAX_PARTITIONS)


def _target_parallelism(spark: SparkSession) -> int:
    return min(
        shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is within Spark's broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def estimated_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate for ``frame``; for a stored table, this is its size on disk."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(
    sizes: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> DataFrame | None:
    """Return keys whose ``n_rows * fan_out`` exceeds ``ROWS_PER_TASK``, or ``None`` if none do."""
    spark = sizes.sparkSession
    n_tasks = ceil(col("n_rows") * fan_out / ROWS_PER_TASK)
    n_salts = least(n_tasks, lit(_SALTS_PER_PARTITION * shuffle_partitions(spark)))
    hot_keys = (
        sizes.where(n_tasks > 1)
        .orderBy(desc("n_rows"))
        .limit(MAX_SALTED_KEYS)
        .select(struct(*keys).alias("_key"), n_salts.alias("_salts"))
    )
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if len(arrow_table)
        else None
    )


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    ``fan_out`` is the approximate maximum number of rows per key in ``lookup_df``. Unless the join
    is small or a broadcast lookup, the rows of ``skewed_df`` are first counted per key. Pass
    ``sizes`` with an ``n_rows`` column to supply precomputed counts.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"how must be inner, left or full, not {how!r}")
    keys = list(keys)
    fits_one_task = (
        is_broadcastable(skewed_df)
        and estimated_bytes(skewed_df) * fan_out <= _BYTES_PER_TASK
    )
    if fits_one_task or (
        fan_out == 1 and how != "full" and is_broadcastable(lookup_df)
    ):
        return skewed_df.join(lookup_df, keys, how)
    if sizes is None:
        sizes = skewed_df.groupBy(*keys).agg(count("*").alias("n_rows"))
    hot_keys = find_hot_keys(sizes, keys, fan_out)
    return (
        skewed_df.join(lookup_df, keys, how)
        if hot_keys is None
        else _join_salted(skewed_df, lookup_df, keys, how, hot_keys)
    )


def _join_salted(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    def with_salt_count(df: DataFrame, is_eligible: Column) -> DataFrame:
        is_hot = (struct(*keys) == col("_key")) & is_eligible
        return df.join(broadcast(hot_keys), is_hot, "left").drop("_key")

    def partition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        # An explicit count stops AQE from coalescing partitions that are small only before the join.
        n_partitions = max(
            shuffle_partitions(skewed_df.sparkSession), partitions_for(lookup_df)
        )
        return df.withColumn("_salt", salt).repartition(n_partitions, *keys, "_salt")

    n_salts = coalesce("_salts", lit(1))
    # Hashing the partition ID spreads exact duplicates and is stable across task retries.
    row_salt = pmod(xxhash64(struct("*"), spark_partition_id()), n_salts)
    left_df = partition_by_salt(
        with_salt_count(skewed_df, lit(True)), row_salt
    ).withColumn("_left", lit(True))
    # Null keys are salted like any other, but never match, so their lookup rows are not replicated.
    keys_not_null = reduce(and_, map(isnotnull, keys))
    right_df = partition_by_salt(
        with_salt_count(lookup_df, keys_not_null),
        explode(sequence(lit(0), n_salts - 1)),
    )
    joined_df = left_df.drop("_salts").join(right_df, [*keys, "_salt"], how)
    return joined_df.where(col("_left") | isnull("_salts")).drop(
        "_salt", "_salts", "_left"
    )


class RunningAggregate(NamedTuple):
    """A running aggregate for :func:`with_running`; ``combine`` merges two partial results."""

    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def running_sum(name: str, value: Column) -> RunningAggregate:
    """Define a running sum through the current row; null until the first non-null ``value``."""
    return RunningAggregate(
        name, value, F.sum, lambda acc, x: coalesce(acc + x, acc, x)
    )


def running_max(
    name: str, value: Column, include_current: bool = True
) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(name, value, F.max, greatest, 0 if include_current else -1)


def with_running(
    frame: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: RunningAggregate,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add running aggregates over groups of any size. Each may reference earlier aggregates.

    A plain window would sort each group in one task. Unless ``frame`` is small or known to
    have no hot keys, it is range-partitioned instead; each range is aggregated independently and
    then combined with the totals of the group's preceding ranges. ``keys`` must not be null.
    """

    def build_window(
        last_row: int, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        ordered_window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return ordered_window.rowsBetween(Window.unboundedPreceding, last_row)

    if not may_be_hot or is_broadcastable(frame):
        for agg in aggregates:
            window_spec = build_window(agg.last_row, keys, order_cols)
            frame = frame.withColumn(
                agg.name, agg.aggregate(agg.value).over(window_spec)
            )
        return frame

    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned_df = frame.repartitionByRange(*keys, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    frame = materialize(partitioned_df, "ranges")
    range_keys = [*keys, "_range"]
    for agg in aggregates:
        range_totals = frame.groupBy(*range_keys).agg(
            agg.aggregate(agg.value).alias("_total")
        )
        prefix_agg = agg.aggregate(col("_total")).over(
            build_window(-1, keys, ["_range"])
        )
        local_agg = agg.aggregate(agg.value).over(
            build_window(agg.last_row, range_keys, order_cols)
        )
        frame = (
            frame.join(
                range_totals.select(*range_keys, prefix_agg.alias("_before")),
                range_keys,
            )
            .withColumn(agg.name, agg.combine(col("_before"), local_agg))
            .drop("_before")
        )
    return frame.drop("_range")
