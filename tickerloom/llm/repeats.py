"""Find the hashed word windows that occur more than once in a corpus.

A corpus has about as many windows as words, so shuffling one row per window would move several
times more data than the text itself. Instead, documents are batched into *blocks* of a few
megabytes, and windows are shuffled as packed arrays:

1. :func:`partition_block` pre-aggregates a block's key counts and emits one row per hash bucket.
   Each key is sent once per block, regardless of its frequency, so hot keys cannot skew a task.
2. :func:`count_keys` groups by bucket, sums the counts and returns, for each block, its keys that
   occur at least twice in the corpus.
3. :func:`decode_repeats`, after grouping by block, restores every occurrence of these keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import (
    to_binary_array,
    from_binary_array,
    mix64,
    factorize_rows,
)
from tickerloom.llm.frames import rebatch
from tickerloom.operators.skew import shuffle_partitions

# Minimum and maximum text size of a block. A task needs about twenty times as much memory.
_BLOCK_BYTES = 4 * 2**20, 64 * 2**20
# Bytes of text that yield about 16 keys, enough to amortise the overhead of a shuffled row.
_TEXT_PER_ROW = 100

# A non-null ``documents`` marks a block's metadata row, which also holds the occurrences that were
# not bucketed by key (all but the first of each key).
_EXCHANGE_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "block": pa.int64()}
    | dict.fromkeys(["keys", "slots", "counts", "heads", "documents"], pa.binary())
)
EXCHANGE_SCHEMA = from_arrow_schema(_EXCHANGE_ARROW_SCHEMA)


class KeyBlock(NamedTuple):
    """The key occurrences in a block of documents.

    Each occurrence has a 64-bit hash in ``keys`` and its position within the block in ``slots``.
    ``documents`` holds three integers per document, passed through unchanged. ``checks`` is an
    optional second hash that the buckets use to resolve key collisions between blocks.
    """

    keys: np.ndarray
    slots: np.ndarray
    documents: np.ndarray
    checks: np.ndarray | None = None


class RepeatedKeys(NamedTuple):
    """A block filtered to repeated keys, with the corpus-wide count of each occurrence's key.

    Two keys have equal ``heads`` if they first occur in the same slot of the same block.
    """

    block: KeyBlock
    counts: np.ndarray
    heads: np.ndarray | None


class PartitionSizing(NamedTuple):
    """The bytes of text per block and the number of hash buckets for its keys."""

    block_bytes: int
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int | None = None) -> PartitionSizing:
        """Derive the sizing from total ``text`` bytes, so a bucket has no more keys than a block.

        Unless ``block_bytes`` is given, block size grows with the square root of the corpus size
        for very large corpora, so that the per-bucket arrays do not shrink to single keys.
        """
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        block_bytes = block_bytes or int(
            np.clip(math.sqrt(total_bytes * _TEXT_PER_ROW), *_BLOCK_BYTES)
        )
        buckets = max(
            math.ceil(total_bytes / block_bytes), shuffle_partitions(docs.sparkSession)
        )
        return cls(block_bytes, buckets)


def partition_documents(
    docs: DataFrame,
    to_block: Callable[[pa.RecordBatch], KeyBlock],
    sizing: PartitionSizing,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``) into blocks and run :func:`partition_block` on each."""
    block_bytes, buckets = sizing

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, chunk in enumerate(
            rebatch(batches, "text", block_bytes), first_block_id
        ):
            yield from partition_block(block_id, to_block(chunk), buckets).to_batches()

    # Sort so that a task retried after executor loss produces the same blocks.
    return docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        partition_batches, EXCHANGE_SCHEMA
    )


def partition_block(block_id: int, block: KeyBlock, buckets: int) -> pa.Table:
    """Hash-partition a block's key counts into a row per non-empty bucket, plus a metadata row."""
    key_ids, first_indices = factorize_rows(block.keys)
    key_buckets = (block.keys[first_indices] % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(key_buckets, kind="stable")
    bucket_ids, bounds = _find_runs(key_buckets[order].astype(np.int64))
    sorted_indices = first_indices[order]
    hashes = [
        column[sorted_indices]
        for column in (block.keys, block.checks)
        if column is not None
    ]
    partial_counts = _rows(
        bucket=bucket_ids,
        block=np.full(len(bucket_ids), block_id),
        keys=_pack_hashes(np.column_stack(hashes), bounds),
        slots=_pack_uint32(block.slots[sorted_indices], bounds),
        counts=_pack_uint32(np.bincount(key_ids)[order], bounds),
    )
    duplicate_indices = np.delete(np.arange(len(key_ids)), first_indices)
    bounds = np.array([0, len(duplicate_indices)])
    metadata = _rows(
        bucket=(mix64(np.array([block_id])) % np.uint64(buckets)).astype(np.int64),
        block=[block_id],
        keys=_pack_hashes(block.keys[duplicate_indices], bounds),
        slots=_pack_uint32(block.slots[duplicate_indices], bounds),
        documents=[block.documents.astype("<i8").tobytes()],
    )
    return pa.concat_tables([partial_counts, metadata])


def count_keys(partitioned: DataFrame, with_heads: bool = False) -> DataFrame:
    """Sum key counts per bucket and keep repeated keys. Read the result with :func:`map_blocks`."""
    return partitioned.groupBy("bucket").applyInArrow(
        lambda rows: _count_bucket_keys(rows, with_heads), EXCHANGE_SCHEMA
    )


def has_repeats(key_counts: DataFrame) -> bool:
    """Return whether any key occurs more than once."""
    return not key_counts.where(isnull("documents")).isEmpty()


def map_blocks(
    key_counts: DataFrame,
    func: Callable[[int, RepeatedKeys], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block's id and repeated keys, and return the resulting rows."""

    def process_block(rows: pa.Table) -> pa.Table:
        return func(rows["block"][0].as_py(), decode_repeats(rows))

    return key_counts.groupBy("block").applyInArrow(process_block, schema)


def decode_repeats(rows: pa.Table) -> RepeatedKeys:
    """Decode all occurrences of repeated keys in one block, in no particular order."""
    metadata, key_counts = _split_metadata_rows(rows)
    documents = np.frombuffer(metadata["documents"][0].as_py(), "<i8").reshape(-1, 3)
    combined = pa.concat_tables([key_counts, metadata])
    slots, _ = _unpack_uint32(combined["slots"])
    keys = _unpack_hashes(combined["keys"])
    # The counted keys come first and are distinct, so a key's id is also its index in ``counts``.
    key_ids, _ = factorize_rows(keys)
    counts, _ = _unpack_uint32(key_counts["counts"])
    heads = None
    if not key_counts["heads"].null_count:
        heads = _unpack_hashes(key_counts["heads"])[key_ids]
    return RepeatedKeys(KeyBlock(keys, slots, documents), counts[key_ids], heads)


def _count_bucket_keys(rows: pa.Table, with_heads: bool) -> pa.Table:
    metadata, partial_counts = _split_metadata_rows(rows)
    if not len(partial_counts):
        return metadata
    slots, sizes = _unpack_uint32(partial_counts["slots"])
    keys = _unpack_hashes(partial_counts["keys"]).reshape(len(slots), -1)
    key_ids, first_indices = factorize_rows(*keys.T)
    totals = np.bincount(key_ids, _unpack_uint32(partial_counts["counts"])[0])
    repeat_indices = np.flatnonzero((totals > 1)[key_ids])
    key_ids = key_ids[repeat_indices]
    slots = slots[repeat_indices]
    key_blocks = np.repeat(partial_counts["block"].to_numpy(), sizes)[repeat_indices]
    block_ids, bounds = _find_runs(key_blocks)
    columns = {
        "block": block_ids,
        "keys": _pack_hashes(keys[repeat_indices, 0], bounds),
        "slots": _pack_uint32(slots, bounds),
        "counts": _pack_uint32(np.minimum(totals[key_ids], 2**32 - 1), bounds),
    }
    if with_heads:
        heads = np.full(len(first_indices), np.iinfo(np.uint64).max)
        np.minimum.at(heads, key_ids, mix64(key_blocks) + slots.view(np.uint64))
        columns["heads"] = _pack_hashes(heads[key_ids], bounds)
    return pa.concat_tables([_rows(**columns), metadata.cast(_EXCHANGE_ARROW_SCHEMA)])


def _split_metadata_rows(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    return rows.filter(rows["documents"].is_valid()), rows.filter(
        rows["documents"].is_null()
    )


def _rows(**columns: object) -> pa.Table:
    num_rows = len(columns["block"])
    return pa.table(
        {
            name: columns.get(name, [None] * num_rows)
            for name in _EXCHANGE_ARROW_SCHEMA.names
        },
        _EXCHANGE_ARROW_SCHEMA,
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return values[starts], np.append(starts, len(values))


def _pack_hashes(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(
        hashes.astype("<u8").tobytes(), bounds * 8 * math.prod(hashes.shape[1:])
    )


def _unpack_hashes(column: pa.ChunkedArray) -> np.ndarray:
    return from_binary_array(column)[0].view("<u8")


def _pack_uint32(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack uint32 values into binary rows, split into byte planes for better compression."""
    value_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = np.empty(value_bytes.size, np.uint8)
    for plane, indices in enumerate(_iter_byte_plane_indices(bounds)):
        data[indices] = value_bytes[:, plane]
    return to_binary_array(data, 4 * bounds)


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = from_binary_array(column)
    value_bytes = np.empty((len(data) // 4, 4), np.uint8)
    for plane, indices in enumerate(_iter_byte_plane_indices(bounds // 4)):
        value_bytes[:, plane] = data[indices]
    return value_bytes.ravel().view("<u4").astype(np.int64), np.diff(bounds) // 4


def _iter_byte_plane_indices(bounds: np.ndarray) -> Iterator[np.ndarray]:
    sizes = np.diff(bounds)
    indices = np.arange(bounds[-1]) + np.repeat(3 * bounds[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(4):
        yield indices
        indices += strides
