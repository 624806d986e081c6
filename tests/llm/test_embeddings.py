"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import brute_force_components
from tickerloom.llm.embeddings import CosineSettings, find_near_duplicate_vectors


@pytest.mark.parametrize("dimensions, threshold", [(64, 0.95), (11, 0.8)])
def test_edges_and_components_match_brute_force_across_cells_and_tiles(
    spark, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))
    # Skew a third of the vectors into one cluster, with many pairs near the threshold.
    cluster_ids = np.r_[np.zeros(150, int), rng.integers(60, size=300)]
    noise_scale = np.sqrt(1 / threshold - 1) * rng.uniform(0.6, 1.4, (450, 1))
    vectors = centroids[cluster_ids] + noise_scale * rng.normal(size=(450, dimensions))
    vectors = np.vstack([vectors, vectors[:20], 3 * vectors[:5]]).astype(np.float32)
    vectors = rng.permutation(vectors)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = brute_force_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = make_df(
        spark, "vec_id long, embedding array<float>", list(enumerate(vectors.tolist()))
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, CosineSettings(threshold, tile_rows=24)
    )
    assert collect_sorted_rows(result_df) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ]


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(i, vector, "x") for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None)] * 2
    rows += [(21, [1e300, 1e300], None), (22, [1e-300, 1e-300], None)]
    rows += [(23, [1.0, 1.0, 0.0], None), (None, [1.0, 1.0], None)]
    vectors_df = make_df(
        spark, "vec_id int, embedding array<double>, name string", rows
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors_df)) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 3, 20, False),
        (23, 0, 23, True),
    ]
    assert find_near_duplicate_vectors(vectors_df.limit(0)).count() == 0
