"""Deduplicate versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, row_number, struct


def get_latest_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``.

    Spark applies the rank filter both before and after the shuffle, so each input partition emits
    one row per key regardless of the number of duplicates. Column pruning still applies.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    ranked_df = df.withColumn("_rank", row_number().over(window_spec))
    return ranked_df.where(col("_rank") == 1).drop("_rank")


def partition_versions(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    n_partitions: int,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Repartition by key so that :func:`get_latest_version` runs on ``n_partitions`` partitions.

    Spark does not push the rank filter below an explicit repartition, so ``hot_keys`` (from
    ``skew.find_hot_keys``) are first deduplicated separately to one row each.
    """
    if hot_keys is not None:
        hot_keys = broadcast(hot_keys)
        is_hot = struct(*keys) == col("_key")
        latest_hot_df = get_latest_version(
            df.join(hot_keys, is_hot, "left_semi"), keys, version_cols
        )
        df = df.join(hot_keys, is_hot, "left_anti").union(latest_hot_df)
    return df.repartition(n_partitions, *keys)
