"""Temporary storage and caching for intermediate results reused across steps.

Scratch folders are created under ``spark.checkpoint.dir``, which all executors share, so their
data survives executor loss. They are removed when their scope or the process exits.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tickerloom.filesystem import StoragePath, OwnedDirectory

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[OwnedDirectory | None] = ContextVar("scratch_scope", default=None)
_lock = Lock()
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> StoragePath:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = StoragePath(spark, Path(tempfile.gettempdir()).as_uri())
        context.setCheckpointDir(_get_process_folder(temp_dir).path)
        path = context.getCheckpointDir()
    return StoragePath(spark, path)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new scratch folder."""
    scope = _scope.get() or _get_process_folder(get_scratch_root(spark))
    return scope.new_subfolder(label).path


def _get_process_folder(parent: StoragePath) -> OwnedDirectory:
    def try_remove_folder() -> None:
        with suppress(Py4JError, OSError):
            folder.remove()

    folder = parent.new_subfolder("tickerloom")
    atexit.register(try_remove_folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove scratch folders created in the block on exit, e.g. after a streaming micro-batch."""
    folder = get_scratch_root(spark).new_subfolder("tickerloom")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files as soon as each job in the block finishes.

    The session setting stays enabled until the last thread using it exits.
    """
    with _lock:
        previous_values = _saved_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_values.pop())


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to scratch and read it back to truncate lineage and get size statistics."""
    spark = frame.sparkSession
    path = new_scratch_folder(spark, label)
    with freeing_shuffle_files(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block, preserving its partitioning and lineage."""
    frame.persist()
    try:
        # Populate the cache eagerly so branches of a downstream plan do not each recompute it.
        frame.count()
        yield frame
    finally:
        frame.unpersist()
