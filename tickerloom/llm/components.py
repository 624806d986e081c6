"""Connected components for graphs with integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from tickerloom.llm.frames import materialise
from tickerloom.operators.skew import join_skewed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest ID in its component.

    Root nodes have no output row. Each iteration attaches every node to its smallest neighbour,
    applies path compression and keeps only the edges between different trees, so both loops
    run a logarithmic number of times. Joins are salted for high-degree nodes to mitigate skew.
    """
    forest = edges.sparkSession.createDataFrame([], "node long, root long")
    edges = _deduplicate_edges(edges.toDF("node", "root"))
    while not edges.isEmpty():
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("root"))
        forest = _compress_paths(
            materialise(forest.unionByName(min_neighbours), "hooks")
        )
        reversed_edges = (
            _jump_pointers(edges, forest).select("root", "node").toDF("node", "root")
        )
        edges = _deduplicate_edges(_jump_pointers(reversed_edges, forest))
    return forest


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return materialise(
        edges.where(col("node") != col("root")).select(*endpoints).distinct(), "links"
    )


def _jump_pointers(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Replace each ``root`` with its parent in ``forest``, if any; ``moved`` flags updated rows."""
    joined = join_skewed(edges, forest.toDF("root", "above"), ["root"], "left")
    root = coalesce("above", "root")
    has_parent = isnotnull("above")
    return joined.select("node", root.alias("root"), has_parent.alias("moved"))


def _compress_paths(forest: DataFrame) -> DataFrame:
    while True:
        updated_forest = materialise(_jump_pointers(forest, forest), "forest")
        forest = updated_forest.drop("moved")
        if updated_forest.where("moved").isEmpty():
            return forest


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the ``(left, right)`` edges locally within a task.

    Updates ``roots`` in place, mapping each index to the smallest index in its component.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
