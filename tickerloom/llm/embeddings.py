"""Exact near-duplicate search on embeddings using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. If the
coordinates are split into blocks, each with a proportional share of that bound, at least one block
stays within its share. A range join in each low-dimensional block therefore finds every matching
pair, and only its candidates need an exact cosine. A fixed rotation first evens out the variance.

Each range join is partitioned on a grid. A vector is a build row in its own cell and a probe row
in higher-numbered cells within the distance bound. Skewed cells are split into tiles of bounded
size. A pair is verified only by the first block that finds it, and each tile returns match counts
and a spanning forest instead of the pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    expand_groups,
    from_binary_array,
    from_list_array,
)
from tickerloom.llm.components import connected_components, union_components
from tickerloom.llm.frames import rebatch, materialise, materialise_with_cleanup
from tickerloom.operators.skew import join_skewed, shuffle_partitions

# Rotated coordinates are quantised to multiples of 1 / _SCALE. Block distances are then exact
# even in single precision, so all tasks agree on which block finds a pair first.
_SCALE = 1024
_BLOCK_ROWS = 128
_MAX_BATCH_VALUES = 2**19
_PROBE_ROWS_PER_BUILD_ROW = 4


class CosineSettings(NamedTuple):
    """Vectors match at cosine similarity >= ``threshold``. Other fields only affect performance."""

    threshold: float = 0.95
    block_dimensions: int = 8
    tile_rows: int = 4096

    def blocks(self, dimensions: int) -> list[tuple[slice, float]]:
        """Return each block's slice and maximum squared distance, allowing for rounding error."""
        blocks = []
        for start in range(0, dimensions, self.block_dimensions):
            width = min(self.block_dimensions, dimensions - start)
            radius = _SCALE * math.sqrt((2 - 2 * self.threshold) * width / dimensions)
            blocks.append(
                (slice(start, start + width), math.ceil((radius + width**0.5) ** 2))
            )
        return blocks


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows whose ``embedding`` has a cosine similarity at or above the
    threshold, computed in double precision. ``component_id`` is the smallest integer id in the
    row's connected component, and the row with that id is marked ``kept``.

    A vector that is null, empty or all zeros, contains a null or non-finite value, or has a null
    id matches nothing and is kept. Vectors of different lengths never match. Duplicate rows match
    each other, and rows with the same id share a component. Empty input gives empty output, and
    other columns are ignored.
    """
    if not -1 <= settings.threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, not at {settings.threshold}")
    vectors = vectors.select(col("vec_id").cast("long"), "embedding")
    return materialise_with_cleanup(
        vectors.sparkSession, "vectors", lambda: _assign_components(vectors, settings)
    )


def _assign_components(vectors: DataFrame, settings: CosineSettings) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    # Identify each vector by two differently prefixed hashes to avoid shuffling the embedding.
    fingerprint = struct(
        xxhash64("embedding"), xxhash64(size("embedding"), "embedding")
    )
    vectors = vectors.withColumn("name", when(is_valid, fingerprint))
    valid_vectors = vectors.where(isnotnull("name"))
    unique_vectors = valid_vectors.groupBy("name").agg(
        F.min("vec_id").alias("point"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    unique_vectors = materialise(
        unique_vectors.withColumn("number", monotonically_increasing_id()), "points"
    )

    tiles = _build_tiles(unique_vectors, settings).groupBy(
        "dimensions", "cell", "part", "visit"
    )
    schema = "number long, point long, n_links long, reached long"
    tiles = materialise(
        tiles.applyInArrow(lambda tile: _join_tile(tile, settings), schema), "tiles"
    )
    roots = connected_components(
        tiles.select("point", "reached").union(
            _map_exact_duplicates(valid_vectors, unique_vectors)
        )
    )
    link_counts = tiles.groupBy("number").agg(F.sum("n_links").alias("n"))
    degrees = unique_vectors.join(link_counts, "number", "left")
    n_links = col("copies") - 1 + coalesce("n", lit(0))
    degrees = materialise(degrees.select("name", n_links.alias("n_links")), "degrees")

    with_degrees = join_skewed(
        vectors.select("vec_id", "name"), degrees, ["name"], "left"
    )
    component_id = coalesce("root", "vec_id")
    return with_degrees.join(roots.toDF("vec_id", "root"), "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _map_exact_duplicates(
    valid_vectors: DataFrame, unique_vectors: DataFrame
) -> DataFrame:
    duplicates = unique_vectors.where(col("copies") > 1).select(
        "name", "point", "copies"
    )
    key_counts = duplicates.withColumnRenamed("copies", "n_rows")
    joined = join_skewed(
        valid_vectors.select("name", "vec_id"), duplicates, ["name"], sizes=key_counts
    )
    return joined.select("vec_id", "point")


def _build_tiles(vectors: DataFrame, settings: CosineSettings) -> DataFrame:
    """Assign rows to tiles, one per cell, build bucket (``part``) and probe bucket (``visit``)."""
    n_cells = math.ceil(vectors.count() / settings.tile_rows)
    vectors = vectors.drop("name")
    schema = f"{vectors.schema.toDDL()}, dimensions int, rotated binary, "
    schema += "homes array<long>, visits array<long>"
    assigned = materialise(
        vectors.mapInArrow(partial(_assign_cells, settings, n_cells), schema), "placed"
    )

    def explode_cells(column: str) -> DataFrame:
        exploded = assigned.withColumns(
            {"cell": explode(column), "lives": lit(column == "homes")}
        )
        return exploded.drop("homes", "visits")

    cell_rows = explode_cells("homes").union(explode_cells("visits"))
    join_keys = ["dimensions", "cell"]
    cell_stats = cell_rows.groupBy(*join_keys).agg(
        count("*").alias("n_rows"),
        ceil(count_if("lives") / settings.tile_rows).alias("parts"),
        ceil(count("*") / (_PROBE_ROWS_PER_BUILD_ROW * settings.tile_rows)).alias(
            "n_visits"
        ),
    )
    cell_stats = materialise(cell_stats.where(col("parts") > 0), "cells")
    build_bucket = when(col("lives"), pmod(xxhash64("number"), "parts")).otherwise(-1)
    probe_bucket = pmod(xxhash64("number", "cell"), "n_visits")
    # A vector probes the later build buckets of its own cell, and all those of the cells in range.
    target_buckets = sequence(greatest(build_bucket, lit(0)), col("parts") - 1)
    all_probe_buckets = when(col("resident"), sequence(lit(0), col("n_visits") - 1))
    return (
        join_skewed(cell_rows, cell_stats.drop("n_rows"), join_keys, sizes=cell_stats)
        .withColumn("part", explode(target_buckets))
        .withColumn("resident", col("part") == build_bucket)
        .withColumn("visit", explode(all_probe_buckets.otherwise(array(probe_bucket))))
        .drop("lives", "parts", "n_visits")
        .repartition(
            shuffle_partitions(vectors.sparkSession), *join_keys, "part", "visit"
        )
    )


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    matrix = from_list_array(column)[0].astype(np.float64).reshape(len(column), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _rotate(matrix: np.ndarray) -> np.ndarray:
    """Normalise, apply distance-preserving random sign flips and Hartley transforms, and quantise."""
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for signs in np.random.default_rng(0).choice([-1.0, 1.0], (2, matrix.shape[1])):
        spectrum = np.fft.fft(matrix * signs, norm="ortho")
        matrix = spectrum.real - spectrum.imag
    return np.rint(matrix * _SCALE).astype("<i2")


def _assign_cells(
    settings: CosineSettings, n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, "embedding", _MAX_BATCH_VALUES):
        lengths = chunk["embedding"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            rows = chunk.filter(pa.array(lengths == dimensions))
            rotated = _rotate(_to_scaled_matrix(rows["embedding"]))
            blocks = settings.blocks(dimensions)
            build_cells, probe_rows, probe_cells = [], [], []
            for block_id, (axes, max_sq_dist) in enumerate(blocks):
                build_cell, probe_row, probe_cell = _find_candidate_cells(
                    rotated[:, axes], max_sq_dist, n_cells, dimensions
                )
                build_cells.append(build_cell * len(blocks) + block_id)
                probe_cells.append(probe_cell * len(blocks) + block_id)
                probe_rows.append(probe_row)
            probe_rows = np.concatenate(probe_rows)
            row_offsets = np.arange(len(rows) + 1)
            probe_cells = np.concatenate(probe_cells)[
                np.argsort(probe_rows, kind="stable")
            ]
            new_columns = {
                "dimensions": np.full(len(rows), dimensions, np.int32),
                "rotated": to_binary_array(
                    rotated.tobytes(), row_offsets * rotated[0].nbytes
                ),
                "homes": to_list_array(
                    np.column_stack(build_cells).ravel(), row_offsets * len(blocks)
                ),
                "visits": to_list_array(
                    probe_cells,
                    sizes_to_offsets(np.bincount(probe_rows, minlength=len(rows))),
                ),
            }
            yield pa.record_batch(
                dict(zip(rows.schema.names, rows.columns)) | new_columns
            )


def _find_candidate_cells(
    block: np.ndarray, max_sq_dist: float, n_cells: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's own cell and the (row, later cell) pairs within ``max_sq_dist``."""
    bins_per_axis = [1] * block.shape[1]
    while math.prod(bins_per_axis) < n_cells:
        bins_per_axis[bins_per_axis.index(min(bins_per_axis))] += 1
    distribution = NormalDist(0, _SCALE / math.sqrt(dimensions))
    build_cell = np.zeros(len(block), np.int64)
    row = np.arange(len(block))
    cell = build_cell.copy()
    sq_dist = np.zeros(len(block))
    for values, n_bins in zip(block.T, bins_per_axis):
        bin_edges = np.array(
            [
                -np.inf,
                *(distribution.inv_cdf(k / n_bins) for k in range(1, n_bins)),
                np.inf,
            ]
        )
        build_cell = (
            build_cell * n_bins + np.searchsorted(bin_edges, values, side="right") - 1
        )
        pair_idx, bin_idx = expand_groups(np.full(len(row), n_bins))
        value = values[row[pair_idx]]
        sq_dist = (
            sq_dist[pair_idx]
            + (value - np.clip(value, bin_edges[bin_idx], bin_edges[bin_idx + 1])) ** 2
        )
        in_range = sq_dist <= max_sq_dist
        row = row[pair_idx][in_range]
        cell = (cell[pair_idx] * n_bins + bin_idx)[in_range]
        sq_dist = sq_dist[in_range]
    is_later_cell = cell > build_cell[row]
    return build_cell, row[is_later_cell], cell[is_later_cell]


def _join_tile(tile: pa.Table, settings: CosineSettings) -> pa.Table:
    """Return each matched row's link count and smallest connected id within the tile."""
    tile = tile.sort_by([("resident", "descending")])
    blocks = settings.blocks(tile["dimensions"][0].as_py())
    block_id = tile["cell"][0].as_py() % len(blocks)
    rotated = from_binary_array(tile["rotated"])[0].view("<i2").reshape(len(tile), -1)
    subspaces = [
        (rotated[:, axes].astype(np.float32), max_sq_dist)
        for axes, max_sq_dist in blocks
    ]
    matrix = _to_scaled_matrix(tile["embedding"])
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    n_build_rows = int(tile["resident"].to_numpy().sum())
    batch_size = _MAX_BATCH_VALUES // matrix.shape[1]
    # Build rows are replicated to every probe bucket, so self-join them only in the first.
    probe_start = n_build_rows if tile["visit"][0].as_py() else 0
    for left, right in _range_join(
        *subspaces[block_id], n_build_rows, probe_start, max(batch_size, 1)
    ):
        for earlier_block, max_sq_dist in subspaces[:block_id]:
            diffs = earlier_block.take(left, axis=0) - earlier_block.take(right, axis=0)
            is_new = np.einsum("ij,ij->i", diffs, diffs) > max_sq_dist
            left, right = left[is_new], right[is_new]
        dot_products = np.einsum(
            "ij,ij->i", matrix.take(left, axis=0), matrix.take(right, axis=0)
        )
        is_match = (
            dot_products / np.sqrt(sq_norms[left] * sq_norms[right])
            >= settings.threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_components(roots, left, right)
    min_ids = np.full(len(tile), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, roots, tile["point"].to_numpy())
    result = tile.select(["number", "point"]).append_column("n_links", [n_links])
    return result.append_column("reached", [min_ids[roots]]).filter(n_links > 0)


def _range_join(
    block: np.ndarray,
    max_sq_dist: float,
    n_build_rows: int,
    probe_start: int,
    batch_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (build row, later row) pairs within ``max_sq_dist``, up to ``batch_size`` at a time."""
    sq_norms = np.einsum("ij,ij->i", block, block)
    ones = np.ones(len(block), np.float32)
    probe_matrix = np.column_stack([block, sq_norms, ones])
    build_matrix = np.column_stack([-2 * block, ones, sq_norms])[:n_build_rows].T.copy()
    for start in range(probe_start, len(block), _BLOCK_ROWS):
        end = start + _BLOCK_ROWS
        sq_dist = probe_matrix[start:end] @ build_matrix[:, :end]
        in_range = np.flatnonzero(sq_dist <= max_sq_dist)
        probe_idx, build_idx = np.divmod(in_range, max(sq_dist.shape[1], 1))
        is_ordered = build_idx < probe_idx + start
        build_idx = build_idx[is_ordered]
        probe_idx = probe_idx[is_ordered] + start
        for offset in range(0, len(probe_idx), batch_size):
            yield build_idx[offset : offset + batch_size], probe_idx[
                offset : offset + batch_size
            ]
