"""Staged publishing of output folders that each run fully overwrites.

Spark's overwrite mode clears the target before computing anything, so a failed run loses the
previous output and a job cannot overwrite its own input. This module stages the new output next to
the target and then moves it into place. Previous outputs are retained in ``<target>.versions``.
"""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickerloom.filesystem import StoragePath
from tickerloom.scratch import freeing_shuffle_files

PARQUET_OPTIONS = {"compression": "zstd"}

_PREVIOUS_SUFFIX = ".previous"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a new staging folder and move that folder to ``path`` on success."""
    target = StoragePath(spark, path)
    started_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    staging_dir = _versions_folder(target).new_subfolder(started_at)
    try:
        with freeing_shuffle_files(spark):
            write(staging_dir.path)
    except Exception:
        staging_dir.remove()
        raise
    if target.exists():
        target.move_to(StoragePath(spark, staging_dir.path + _PREVIOUS_SUFFIX))
    # A concurrent reader may have already completed the swap.
    if staging_dir.exists():
        staging_dir.move_to(target)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Complete any :func:`publish` interrupted after archiving the old output, and return ``path``.

    All readers of published output resolve their path through this function.
    """
    target = StoragePath(spark, path)
    versions = [] if target.exists() else _versions_folder(target).names()
    complete_versions = [
        name for name in versions if name + _PREVIOUS_SUFFIX in versions
    ]
    if complete_versions:
        (_versions_folder(target) / complete_versions[-1]).move_to(target)
    return path


def _versions_folder(target: StoragePath) -> StoragePath:
    return StoragePath(target.spark, f"{target.path}.versions")


def export_parquet(frame: DataFrame, path: str) -> None:
    """Overwrite the Parquet folder at ``path`` with ``frame``."""
    publish(frame.sparkSession, path, frame.write.options(**PARQUET_OPTIONS).parquet)
