"""Test that the index has high recall when probing a few partitions and is exact when probing all of them."""

import math

import numpy as np
import pytest

from cellcast.llm import learned_index, queries
from cellcast.llm.learned_index import LearnedIndex, build_knn_graph, partition_graph
from cellcast.llm.vectors import l2_normalise
from tests.llm.support import create_embeddings_df, read_rows


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 16))[rng.integers(0, 40, count)] + 0.4 * rng.normal(
        size=(count, 16)
    )


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


def test_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(l2_normalise(generate_clustered_vectors(2000)), 11)
    partition_ids = partition_graph(neighbours, 3, np.random.default_rng(0))
    assert (
        235
        <= np.bincount(partition_ids).min()
        <= np.bincount(partition_ids).max()
        <= 265
    )
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9


def test_probing_few_partitions_achieves_high_recall(spark):
    matrix = generate_clustered_vectors(4000)
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    index = LearnedIndex.build(embeddings_df, sample_rows=3000)
    probes = index.probes_for(0.95, 10)
    assert sum(index.sizes) == 4000 and probes <= len(index.sizes) / 4
    actual = index.search(embeddings_df.where("vec_id % 20 = 0"), 10, probes).collect()
    assert (
        compute_recall(actual, brute_force_top_k(matrix, range(0, 4000, 20), 10)) >= 0.9
    )


def test_probing_all_partitions_is_exact_with_ties_edge_cases_and_tiling(
    spark, monkeypatch
):
    matrix = generate_clustered_vectors(600, seed=1)
    matrix[::3] = matrix[0]
    matrix[1, -1] = 0
    rows = [
        (i, vector[:-1] if i == 1 else vector)
        for i, vector in enumerate(matrix.tolist())
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [None] + [9.0] * 15,
    ]
    embeddings_df = create_embeddings_df(
        spark,
        [*rows, *enumerate(invalid_vectors, start=1000), rows[2], (None, rows[4][1])],
    )
    monkeypatch.setattr(learned_index, "_TILE_ROWS", 150)
    actual = sorted(
        LearnedIndex.build(embeddings_df).search(embeddings_df, 5, probes=100).collect()
    )
    expected = list(brute_force_top_k(matrix, range(600), 5))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    embeddings_df = create_embeddings_df(
        spark, enumerate(generate_clustered_vectors(count).tolist())
    )
    index = LearnedIndex.build(embeddings_df)
    assert index.search(
        embeddings_df, 20, index.probes_for(0.95, 20)
    ).count() == count * (count - 1)


def test_job_achieves_90_percent_recall(spark, small_dir):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(small_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    actual = queries.nearest_neighbours(spark, small_dir).collect()
    assert (
        len(actual) == len(matrix)
        and compute_recall(
            actual, brute_force_top_k(matrix, range(0, len(matrix), 20), 20)
        )
        >= 0.9
    )
