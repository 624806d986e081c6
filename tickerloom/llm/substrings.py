"""Substring deduplication by level-wise window doubling.

A window of words can only repeat if all of its sub-windows do. The corpus is therefore counted
once at a short window length. Only the repeated windows are combined into windows of twice that
length and counted again, until no candidates remain. A longer window's key is derived from the
hashes of its two halves (Karp, Miller and Rosenberg, 1972), so later levels do not read the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, xxhash64

from tickerloom.filesystem import StoragePath
from tickerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    ranges_to_mask,
    merge_ranges,
    mix64,
    sizes_to_group_ids,
    reduce_groups,
)
from tickerloom.llm.frames import (
    ColumnArrays,
    materialise,
    materialise_with_cleanup,
    repartition_if_small,
    write_and_reload,
    make_temp_column_name,
    with_computed_columns,
)
from tickerloom.llm.repeats import (
    EXCHANGE_SCHEMA,
    KeyBlock,
    RepeatedKeys,
    PartitionSizing,
    map_blocks,
    count_keys,
    partition_block,
    partition_documents,
    has_repeats,
)
from tickerloom.llm.words import TextBuffer, hash_ngrams
from tickerloom.scratch import new_scratch_folder

WINDOW = 35
# Much shorter windows repeat by chance, so counting them would prune few candidates.
MIN_LEVEL_LENGTH = 8

_SPANS_SCHEMA = (
    "doc_id long, text_hash long, spans array<struct<first_word: long, end_word: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, block_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs elsewhere.

    Words are delimited by ASCII whitespace. Repeats are detected on the original input and every
    occurrence is removed, including repeats within one document. A passage's trailing whitespace
    is removed with it; the rest of the text is unchanged. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (half-open ranges of zero-based word indices).

    Returns one row per input row, so empty input gives empty output. Null and empty texts are
    unchanged and have no words; long texts are not truncated. Every row is a separate document,
    even if its integer ``doc_id`` is null or duplicated, so duplicate rows count as repeats of each
    other. Other columns are preserved unless an added column has the same name.
    """

    def compute_final_spans() -> DataFrame:
        *_, (length, key_counts) = _iter_levels(
            docs, _get_initial_window_length(window), window, block_bytes
        )
        return map_blocks(
            key_counts, partial(_build_repeat_spans, length), _SPANS_SCHEMA
        ).distinct()

    match_col = make_temp_column_name()
    spans = materialise_with_cleanup(
        docs.sparkSession, "spans", compute_final_spans
    ).select(struct("*").alias(match_col))
    doc_id, text_hash = _document_join_keys()
    join_condition = (doc_id == col(match_col).doc_id) & (
        text_hash == col(match_col).text_hash
    )
    removed_spans = coalesce(col(match_col).spans, array())
    with_spans = (
        repartition_if_small(docs)
        .join(spans, join_condition, "left")
        .withColumn("removed_spans", removed_spans)
    )
    added_schema = "text string, n_words long, n_removed long"
    return with_computed_columns(
        with_spans.drop(match_col),
        _remove_spans,
        added_schema,
        col("text"),
        col("removed_spans"),
    )


def profile_repeat_lengths(
    docs: DataFrame,
    initial_length: int = MIN_LEVEL_LENGTH,
    block_bytes: int | None = None,
) -> DataFrame:
    """Profile the lengths of repeated passages by doubling the window until no repeats remain.

    Returns one row per ``doc_id`` (0 if null) and window ``length`` at which the document has
    repeats, with the word ``spans`` they cover. Input rows are treated as in
    :func:`remove_repeated_passages`.
    """
    profile = docs.sparkSession.createDataFrame([], f"{_SPANS_SCHEMA}, length int")
    for length, key_counts in _iter_levels(docs, initial_length, None, block_bytes):
        spans = materialise(
            map_blocks(key_counts, partial(_build_repeat_spans, length), _SPANS_SCHEMA),
            "spans",
        )
        profile = profile.unionByName(spans.withColumn("length", lit(length)))
    return profile.select("doc_id", "length", "spans")


def _get_initial_window_length(window: int) -> int:
    length = window
    while (half := (length + 1) // 2) >= MIN_LEVEL_LENGTH:
        length = half
    return length


def _document_join_keys() -> tuple[Column, Column]:
    """Return the document id and text hash used as join keys.

    Identical texts have identical spans; the id prevents skew when a text has many duplicates.
    """
    return coalesce(col("doc_id").cast("long"), lit(0)), xxhash64("text")


def _iter_levels(
    docs: DataFrame, length: int, max_length: int | None, block_bytes: int | None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and repeated keys, valid until the next level is written.

    The two halves of a window may overlap at the last level, so its length is exactly ``max_length``.
    """
    if length < 1:
        raise ValueError(f"a window needs at least one word, not {length}")
    doc_id, text_hash = _document_join_keys()
    texts = repartition_if_small(docs).select(
        doc_id.alias("doc_id"), text_hash.alias("text_hash"), "text"
    )
    sizing = PartitionSizing.of(docs, block_bytes)
    partitioned = partition_documents(
        texts, partial(_build_window_block, length), sizing
    )
    levels_root = StoragePath(
        docs.sparkSession, new_scratch_folder(docs.sparkSession, "levels")
    )
    previous_folder = None
    while True:
        folder = levels_root.new_subfolder("level")
        key_counts = write_and_reload(count_keys(partitioned), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        yield length, key_counts
        if length == max_length or not has_repeats(key_counts):
            return
        step = length if max_length is None else min(length, max_length - length)
        partitioned = map_blocks(
            key_counts, partial(_extend_windows, step, sizing.buckets), EXCHANGE_SCHEMA
        )
        length += step


def _build_window_block(length: int, docs: pa.RecordBatch) -> KeyBlock:
    """Hash each word window. Slots are word indices in the block, skipping one between documents."""
    words = TextBuffer.of(docs["text"]).spaced_words()
    hashes, rows, positions = hash_ngrams(words.hashes(), words.counts, length)
    first_slots = words.bounds[:-1] + np.arange(len(docs))
    documents = np.column_stack([docs["doc_id"], docs["text_hash"], first_slots])
    return KeyBlock(hashes, positions + rows, documents)


def _extend_windows(
    step: int, buckets: int, number: int, found: RepeatedKeys
) -> pa.Table:
    """Extend windows by ``step`` words where every sub-window repeats, and partition the result."""
    order = np.argsort(found.block.slots)
    slots = found.block.slots[order]
    hashes = found.block.keys[order]
    contiguous = np.flatnonzero(slots[step:] - slots[:-step] == step)
    left = hashes[contiguous]
    right = hashes[contiguous + step]
    extended = KeyBlock(
        mix64(mix64(left) + right),
        slots[contiguous],
        found.block.documents,
        checks=left,
    )
    return partition_block(number, extended, buckets)


def _build_repeat_spans(length: int, _: int, found: RepeatedKeys) -> pa.Table:
    doc_ids, text_hashes, first_slots = found.block.documents.T
    slots = np.sort(found.block.slots)
    starts, ends = merge_ranges(slots, slots + length)
    rows = np.searchsorted(first_slots, starts, side="right") - 1
    spans = to_struct_array(
        first_word=starts - first_slots[rows], end_word=ends - first_slots[rows]
    )
    rows, counts = np.unique(rows, return_counts=True)
    spans = to_list_array(spans, sizes_to_offsets(counts))
    return pa.table(
        {"doc_id": doc_ids[rows], "text_hash": text_hashes[rows], "spans": spans}
    )


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> ColumnArrays:
    texts = TextBuffer.of(column)
    words = texts.spaced_words()
    counts = spans.value_lengths().to_numpy()
    rows = sizes_to_group_ids(counts)
    row_bounds = sizes_to_offsets(counts)
    first_word, end_word = (
        field.to_numpy() + words.bounds[rows] for field in spans.flatten().flatten()
    )
    starts = words.starts[first_word]
    ends = np.minimum(
        np.append(words.starts, len(texts.data))[end_word], texts.bounds[rows + 1] - 1
    )
    keep_mask = ~ranges_to_mask(starts, ends, len(texts.data))
    keep_mask[texts.bounds[1:] - 1] = False
    sizes = np.diff(texts.bounds) - 1 - reduce_groups(np.add, ends - starts, row_bounds)
    deduped_texts = to_binary_array(
        texts.codes[keep_mask], sizes_to_offsets(sizes)
    ).view(pa.string())
    return {
        "text": pc.if_else(column.is_valid(), deduped_texts, None),
        "n_words": words.counts,
        "n_removed": reduce_groups(np.add, end_word - first_word, row_bounds),
    }
