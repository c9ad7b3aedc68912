"""Test the grid order join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallywatch.llm.components import EdgeAggregator
from tallywatch.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.corpora import CONFLICTING_COLUMNS, by_id, find_components

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(matrix: np.ndarray, threshold: float) -> dict:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    edges = [
        tuple(edge)
        for edge in np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        ).tolist()
    ]
    roots = find_components(range(len(matrix)), edges)
    degree = Counter(node for edge in edges for node in edge)
    return {node: (degree[node], root, node == root) for node, root in roots.items()}


def test_clusters_duplicates_and_chains_across_blocks(tight):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12)) * np.geomspace(4, 0.2, 12)
    matrix = centres[rng.integers(40, size=500)] + rng.normal(0, 0.3, (500, 12))
    matrix[rng.random(500) < 0.3] = centres[0]
    vectors_df = tight.createDataFrame(enumerate(matrix.tolist()), SCHEMA)
    assert by_id(
        near_duplicate_vectors(vectors_df, 0.98, 4, block_rows=16)
    ) == brute_force_dedup(matrix, 0.98)


def test_interval_bisection_within_task_matches_brute_force(spark):
    matrix = np.random.default_rng(6).normal(size=(2600, 3))
    vectors_df = spark.createDataFrame(enumerate(matrix.tolist()), SCHEMA)
    result_df = near_duplicate_vectors(vectors_df, 0.9995, block_rows=1500)
    assert by_id(result_df) == brute_force_dedup(matrix, 0.9995)


def test_threshold_check_uses_double_precision_in_every_wave(spark, monkeypatch):
    monkeypatch.setattr("tallywatch.llm.embedding_dedup._WAVES_PER_MERGE", 2)
    bases = np.linalg.qr(np.random.default_rng(7).normal(size=(200, 64, 2))).Q
    cosines = 0.95 + np.tile([1e-12, -1e-12], 100)[:, None]
    rotated = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors_df = spark.createDataFrame(
        enumerate([*bases[..., 0].tolist(), *rotated.tolist()]), SCHEMA
    )
    # The vectors are evenly spread, so no block pairs are pruned and the join takes several waves.
    actual = by_id(near_duplicate_vectors(vectors_df, block_rows=50))
    assert [actual[vec_id][0] for vec_id in range(400)] == [1, 0] * 200


@pytest.mark.parametrize("density", [0.0, 0.01, 0.04, 0.5, 1.0])
def test_adjacency_matrix_and_edge_list_give_same_summary(density):
    rng = np.random.default_rng(8)
    ids = rng.permutation(100)
    weights = rng.integers(1, 5, 100)
    left, right = np.arange(70), np.arange(30, 100)
    adjacency = (rng.random((70, 70)) < density) & (left[:, None] < right)
    matrix_agg = EdgeAggregator(ids, weights)
    edge_list_agg = EdgeAggregator(ids, weights)
    matrix_agg.add_matrix(left, right, adjacency)
    i, j = np.nonzero(adjacency)
    edge_list_agg.add(left[i], right[j])
    assert matrix_agg.summary() == edge_list_agg.summary()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [3.0, 4.0]),
        (2, [3e200, 4e200]),
        (3, [3e-200, 4e-200]),
        (4, [3.0, 4.0, 0.0]),
    ]
    rows += [
        (5, [-3.0, -4.0]),
        *enumerate(invalid_vectors, 10),
        rows[0],
        (2, None),
        (None, [3.0, 4.0]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMNS}
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in [4, 5, *range(10, 22)]}
    duplicates = {vec_id: (2, 1, vec_id == 1) for vec_id in (1, 2, 3)}
    assert by_id(near_duplicate_vectors(vectors_df)) == duplicates | singletons


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
