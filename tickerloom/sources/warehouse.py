"""Warehouse tables with atomic loads."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Container, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, isnull, lit, when
from pyspark.sql.types import DataType, StructType

from tickerloom import schemas
from tickerloom.filesystem import StoragePath
from tickerloom.functions.columns import named
from tickerloom.operators.skew import is_broadcastable
from tickerloom.operators.versions import get_latest_version
from tickerloom.scratch import freeing_shuffle_files, materialize, scratch_scope
from tickerloom.sources.exports import PARQUET_OPTIONS

# A partition is compacted once it accumulates this many appends and merges.
LOADS_BEFORE_COMPACTION = 16

_METADATA_SCHEMA = schemas.build_schema(_load=schemas.INT, _cleared=schemas.BOOLEAN)
_PARTITION_COLUMN = "table_part"


def by_year(column: str) -> str:
    """Return a SQL expression that partitions by the year of a date or timestamp column."""
    return f"year({column})"


def by_month(column: str) -> str:
    """Return a SQL expression that partitions by the month (yyyyMM) of a date or timestamp column."""
    return f"year({column}) * 100 + month({column})"


class _PartitionSegment(NamedTuple):
    """The data written to one partition by a single load."""

    partition: int
    kind: str
    folder: str


class StoredTable:
    """A table stored as one Parquet directory per load, for clusters without a transactional format.

    A load is committed once its marker, which lists the active directories, is in ``_loads``.
    Failed loads are therefore never visible, and a load can read the table it modifies. Loads
    with an already committed ``load_id`` are skipped, which makes restarts idempotent.
    Concurrent writers are not supported.

    ``key`` names the non-null columns that :meth:`merge` matches on. The latest merge wins,
    unless ``version`` names columns that rank the rows of each key. ``partition`` is a SQL
    expression for a row's partition number; a load only reads or rewrites the partitions it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        version: Sequence[str] = (),
        partition: str | None = None,
    ):
        self.spark = spark
        self.name = path
        self.schema = schema
        self.key = list(key)
        self.version = list(version)
        self.partition = partition
        self._root = StoragePath(spark, path)
        self._markers = self._root / "_loads"
        self._declare()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table using the metadata saved when it was created."""
        metadata = json.loads((StoragePath(spark, path) / "_table.json").read_text())
        columns = {
            name: DataType.fromDDL(ddl_type)
            for name, ddl_type in metadata.pop("columns")
        }
        return cls(spark, path, schemas.build_schema(**columns), **metadata)

    def _declare(self) -> None:
        metadata = {
            "columns": [
                [field.name, field.dataType.simpleString()] for field in self.schema
            ],
            "key": self.key,
            "version": self.version,
            "partition": self.partition,
        }
        metadata_path = self._root / "_table.json"
        if not metadata_path.exists():
            metadata_path.write_text(json.dumps(metadata))
        elif json.loads(metadata_path.read_text()) != metadata:
            raise ValueError(f"{self.name} holds a table with another layout")

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given ``partitions``, unaffected by later loads."""
        segments = self._parts()
        return self._rows(
            [s for s in segments if partitions is None or s.partition in partitions]
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition numbers of ``rows``."""
        return {
            partition
            for (partition,) in rows.select(self._partition()).distinct().collect()
        }

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self.read(self.partitions_of(rows) if self._parts() else ())

    def count(self) -> int:
        return self.read().count()

    def load_ids(self) -> set[str]:
        """Return the IDs of all committed loads."""
        return {name.split(".", 1)[1] for name in self._markers.names()}

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._commit("append", self._conform(rows), load_id, self._parts())
        self._compact_crowded()

    def replace(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit("base", self._conform(rows), load_id, [])

    def merge(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        clear: DataFrame | None = None,
        former_partition: Column | None = None,
        rebalance: bool = True,
    ) -> None:
        """Upsert ``rows``, replacing stored rows that have the same key.

        Rows in ``clear`` are deleted. It needs the key columns and those used by the partition
        expression, and must include any rows that move to another partition, unless
        ``former_partition`` derives their previous partition from ``rows``. Only the changes are
        written, so the cost scales with the batch size rather than the table size.

        By default, each partition's rows are shuffled into a few files. With ``rebalance=False``,
        each task writes its own rows, which suits large batches that are already evenly distributed.
        """
        if not self.key:
            raise ValueError(f"{self.name} has no key to merge by")
        if self.version and (clear is not None or former_partition is not None):
            raise ValueError(f"keys of {self.name} change only by newer versions")
        changes_df = self._conform(rows)
        segments = self._parts()
        if former_partition is not None and segments:
            changes_df = self._moving(rows, former_partition)
        if clear is not None and segments:
            tombstones_df = clear.select(
                *self.key, self._partition(), lit(True).alias("_cleared")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(
            "merge" if segments else "base", changes_df, load_id, segments, rebalance
        )
        self._compact_crowded()

    def compact(self) -> None:
        """Rewrite the current rows as a single load, so that reading them is a plain scan."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or interrupted loads, for a retention policy to expire."""
        active_dirs = {segment.folder for segment in self._parts()}
        unused_dirs = [
            n
            for n in self._root.names()
            if n.startswith("rows-") and n not in active_dirs
        ]
        return [f"{self._root.path}/{name}" for name in unused_dirs]

    def _compact_crowded(self) -> None:
        """Compact partitions that have reached ``LOADS_BEFORE_COMPACTION``.

        Base segments are rewritten only if the partition has merges to apply.
        """
        segments, to_compact = self._parts(), set()
        for partition in {s.partition for s in segments}:
            partition_segments = [s for s in segments if s.partition == partition]
            deltas = [s for s in partition_segments if s.kind != "base"]
            if len(deltas) >= LOADS_BEFORE_COMPACTION:
                to_compact.update(
                    partition_segments
                    if any(s.kind == "merge" for s in deltas)
                    else deltas
                )
        if to_compact:
            compacted_df = self._conform(
                self._rows([s for s in segments if s in to_compact])
            )
            self._commit(
                "base", compacted_df, None, [s for s in segments if s not in to_compact]
            )

    def _rows(self, parts: list[_PartitionSegment]) -> DataFrame:
        """Return the current rows of ``parts`` (given in load order), applying upserts and deletes."""
        merge_segments = [s for s in parts if s.kind == "merge"]
        if not merge_segments:
            df = self._scan(parts)
        elif self.version:
            df = self._highest_versions(self._scan(parts), self._scan(merge_segments))
        else:
            # The last load cannot be superseded, so only its keys take part in the join.
            last_segments = [s for s in parts if s.folder == parts[-1].folder]
            earlier_df = self._scan([s for s in parts if s not in last_segments])
            df = self._latest_loads(earlier_df, self._scan(merge_segments)).union(
                self._scan(last_segments)
            )
        return df.where(isnull("_cleared")).select(*map(named, self.schema.names))

    def _latest_loads(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_loads_df = changes_df.groupBy(*self.key).agg(
            F.max("_load").alias("_load")
        )
        key_conditions = [
            col(f"stored.{name}") == col(f"newest.{name}") for name in self.key
        ]
        is_superseded = [*key_conditions, col("stored._load") < col("newest._load")]
        return rows.alias("stored").join(
            latest_loads_df.alias("newest"), is_superseded, "left_anti"
        )

    def _highest_versions(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest version.

        If the changed keys are small enough to broadcast, other rows pass through without a shuffle.
        """
        changed_keys_df = changes_df.select(*self.key)
        if not is_broadcastable(changed_keys_df):
            return get_latest_version(rows, self.key, self.version)
        latest_df = get_latest_version(
            rows.join(changed_keys_df, self.key, "left_semi"), self.key, self.version
        )
        return rows.join(changed_keys_df, self.key, "left_anti").unionByName(latest_df)

    def _partition(self) -> Column:
        return coalesce(expr(self.partition or "0"), lit(0)).alias(_PARTITION_COLUMN)

    def _conform(self, rows: DataFrame) -> DataFrame:
        conformed_df = rows.select(*map(named, self.schema.names)).to(self.schema)
        return conformed_df.select("*", self._partition())

    def _moving(self, rows: DataFrame, former_partition: Column) -> DataFrame:
        """Conform ``rows`` and, in the same pass, add a tombstone in each moved row's old partition."""
        extended_schema = schemas.concat_schemas(
            self.schema, schemas.build_schema(_former=schemas.INT)
        )
        columns = [*map(named, self.schema.names), former_partition.alias("_former")]
        conformed_df = (
            rows.select(*columns).to(extended_schema).select("*", self._partition())
        )
        has_moved = col("_former") != col(_PARTITION_COLUMN)
        is_tombstone = col("_cleared")
        tombstone_flags = F.slice(
            array(lit(None), lit(True)), 1, when(has_moved, 2).otherwise(1)
        )
        value_cols = [name for name in self.schema.names if name not in self.key]
        return (
            conformed_df.withColumn("_cleared", explode(tombstone_flags))
            .withColumns(
                {name: when(is_tombstone.isNull(), named(name)) for name in value_cols}
            )
            .withColumn(
                _PARTITION_COLUMN,
                when(is_tombstone, col("_former")).otherwise(col(_PARTITION_COLUMN)),
            )
            .drop("_former")
        )

    def _parts(self) -> list[_PartitionSegment]:
        markers = self._markers.names()
        manifest = (
            json.loads((self._markers / markers[-1]).read_text()) if markers else []
        )
        return [_PartitionSegment(*entry) for entry in manifest]

    def _scan(self, parts: list[_PartitionSegment]) -> DataFrame:
        schema = schemas.concat_schemas(self.schema, _METADATA_SCHEMA)
        if not parts:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        paths = [
            f"{self._root.path}/{s.folder}/{_PARTITION_COLUMN}={s.partition}"
            for s in parts
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        load_id: str | None,
        retained_segments: list[_PartitionSegment],
        rebalance: bool = True,
    ) -> None:
        load_id = load_id or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
            raise ValueError(
                f"a load id may hold letters, digits and _.- only: {load_id!r}"
            )
        committed_loads = dict(name.split(".", 1) for name in self._markers.names())
        if load_id in committed_loads.values():
            return
        load_number = int(max(committed_loads, default=0)) + 1
        load_dir = self._root.new_subfolder("rows")
        if self.partition:
            # Sort by key so that key filters can skip most of each file.
            rows = rows.hint("rebalance", _PARTITION_COLUMN) if rebalance else rows
            rows = rows.sortWithinPartitions(_PARTITION_COLUMN, *self.key)
        try:
            writer = rows.withColumn("_load", lit(load_number)).write.options(
                **PARQUET_OPTIONS
            )
            with freeing_shuffle_files(rows.sparkSession):
                writer.partitionBy(_PARTITION_COLUMN).parquet(load_dir.path)
        except Exception:
            load_dir.remove()
            raise
        written_partitions = [
            name.split("=")[1]
            for name in load_dir.names()
            if name.startswith(_PARTITION_COLUMN)
        ]
        marker = load_dir / "_marker"
        marker.write_text(
            json.dumps(
                [
                    *retained_segments,
                    *((int(n), kind, load_dir.name) for n in written_partitions),
                ]
            )
        )
        self._markers.make_folder()
        marker.move_to(self._markers / f"{load_number:09d}.{load_id}")


class CatalogTable:
    """An existing table in the session catalog, used as the target of a CSV load.

    Rows are staged first, so invalid input never reaches the table. Whether the insert itself
    is atomic depends on the table format.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.schema = spark.table(name).schema

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def count(self) -> int:
        return self.read().count()

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        self._insert(rows, load_id, overwrite=False)

    def replace(self, rows: DataFrame, load_id: str | None = None) -> None:
        self._insert(rows, load_id, overwrite=True)

    def _insert(self, rows: DataFrame, load_id: str | None, overwrite: bool) -> None:
        if load_id is not None:
            raise ValueError("a catalog table does not remember load ids")
        with scratch_scope(self.spark):
            materialize(rows, "load").write.insertInto(self.name, overwrite=overwrite)
