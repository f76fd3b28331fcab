import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.llm.embedding_dedup import (
    _prune_candidates,
    _split_into_tiles,
    find_embedding_duplicates,
    compute_principal_axes,
)
from sensorlens.session import create_small_df
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.rows import collect_sorted_tuples


def make_vectors_df(spark, rows, element_type="double"):
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(("dims", "slab_rows"), [(5, 100), (30, 700)])
def test_duplicates_match_brute_force_on_skewed_data(
    spark, tiny_shards, dims, slab_rows
):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(200, dims)) / np.arange(1, dims + 1) ** 0.5
    points = normalize_rows(centroids)[
        np.r_[rng.integers(200, size=1000), np.zeros(500, int)]
    ]
    points = (points + rng.normal(size=points.shape) * 0.22 / dims**0.5).astype(
        np.float32
    )
    points = np.vstack([points, points[[3] * 100]])
    unit_vectors = normalize_rows(points.astype(np.float64))
    expected = reference_connected_components(
        range(len(points)),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist(),
    )
    result_df = find_embedding_duplicates(
        make_vectors_df(spark, enumerate(points.tolist()), "float"), slab_rows=slab_rows
    )
    assert collect_sorted_tuples(result_df) == [
        (node, degree, root, node == root)
        for node, (root, degree) in sorted(expected.items())
    ]


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    singletons = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2 + [[1.0], [1.0, 0.0, 0.0]]
    valid_rows = [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [4.0, 3.0]),
        (23, [0.0, 1.0]),
    ]
    rows = [
        *enumerate(singletons),
        *valid_rows,
        (None, [1.0, 0.0]),
        (30, [1.0] * 5000),
        (31, [2.0] * 5000),
    ]
    actual = collect_sorted_tuples(
        find_embedding_duplicates(
            with_conflicting_columns(make_vectors_df(spark, rows)), 0.8
        )
    )
    assert actual[: len(singletons)] == [
        (vec_id, 0, vec_id, True) for vec_id in range(len(singletons))
    ]
    expected_groups = [
        (20, 2, 20),
        (21, 2, 20),
        (22, 2, 20),
        (23, 0, 23),
        (30, 1, 30),
        (31, 1, 30),
    ]
    assert [row[:3] for row in actual[len(singletons) :]] == expected_groups


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(find_embedding_duplicates(make_vectors_df(spark, [])))
        == []
    )


def test_first_principal_axis_is_dominant_direction(spark):
    points = np.random.default_rng(1).normal(size=(300, 3)) * [0.1, 0.1, 5]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist())).select(
        F.col("embedding").alias("vector"), F.lit(3).alias("dims")
    )
    assert abs(compute_principal_axes(vectors_df)[2, 0]) > 0.99


def test_pruning_keeps_only_similar_pair_for_exact_check():
    unit_vectors = normalize_rows(np.random.default_rng(2).normal(size=(600, 64)))
    unit_vectors[400] = unit_vectors[7]
    (left,), (right,) = _split_into_tiles(
        unit_vectors, np.arange(300)
    ), _split_into_tiles(unit_vectors, np.arange(300, 600))
    assert [indices.tolist() for indices in _prune_candidates(left, right, 0.95)] == [
        [7],
        [400],
    ]
