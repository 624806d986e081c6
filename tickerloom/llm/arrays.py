"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=bounds[1:])
    return bounds


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """The group of each element, for consecutive groups of these sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each element and its place in that group."""
    group = sizes_to_group_ids(sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def reduce_groups(
    operation: np.ufunc,
    values: np.ndarray,
    bounds: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each of the consecutive groups that make up ``values``; an empty one gives 0."""
    filled = np.flatnonzero(np.diff(bounds))
    reduced = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    reduced[filled] = operation.reduceat(values, bounds[filled], dtype=reduced.dtype)
    return reduced


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct rows as they appear: each row's number, and each number's first row."""
    numbers = pd.factorize(columns[0])[0]
    for column in columns[1:]:
        numbers = pd.factorize(numbers * len(numbers) + pd.factorize(column)[0])[0]
    return numbers, np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite the half-open ranges that overlap or touch. ``starts`` must ascend."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    apart = starts[1:] > reach[:-1]
    return starts[np.r_[True, apart]], reach[np.r_[apart, True]]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` places lies in one of these ascending, disjoint ranges."""
    stretches = np.diff(np.r_[0, np.column_stack([starts, ends]).ravel(), size])
    return np.repeat(np.arange(len(stretches)) & 1 == 1, stretches)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column with one row per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of an Arrow list column and the size of each row; null counts as empty."""
    lists = to_contiguous_array(column)
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def to_binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.BinaryArray:
    """An Arrow binary column that cuts ``data`` at the byte offsets ``bounds``."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow binary or string column without nulls, and its rows' bounds."""
    values = to_contiguous_array(column.cast(pa.large_binary()))
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A table's column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
