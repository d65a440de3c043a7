"""Tests that the Jaccard and cosine joins produce the same pairs and components as brute-force comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from cellcast.llm import chosen_path, queries, queries_sql
from cellcast.llm.chosen_path import jaccard_join, runs_for_recall
from cellcast.llm.components import connected_components
from cellcast.llm.subspace_join import cosine_join
from cellcast.runtime import create_local_df
from tests.llm.support import (
    compute_connected_components,
    create_documents_df,
    create_embeddings_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, run_sql


def collect_components(join_result):
    rows = join_result.classes().collect()
    assert all(row.kept == (row.id == row.class_id) for row in rows) and len(
        rows
    ) == len({row.id for row in rows})
    return {row.id: (row.class_id, row.n_links) for row in rows}


def compute_jaccard_links(rows):
    words_by_id = {
        doc_id: (text or "").encode().lower().split()
        for doc_id, text in rows
        if doc_id is not None
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for doc_id, words in sorted(words_by_id.items())
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    similarities = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return list(shingles), {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def generate_random_words(rng, count):
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def test_connected_components_handles_chains_and_stars_across_partitions(
    spark, as_if_large
):
    rng = random.Random(1)
    nodes = rng.sample(range(-5000, 5000), 1000)
    edges = [
        *zip(nodes[:299], nodes[1:300], strict=True),
        *((max(nodes[300:700]), leaf) for leaf in nodes[300:700]),
    ]
    edges += [rng.sample(nodes[700:], 2) for _ in range(150)]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "id long, root long"
    )
    expected = [
        (node, root)
        for node, (root, _) in compute_connected_components(nodes, edges).items()
        if node != root
    ]
    assert sorted(map(tuple, connected_components(edges_df).table.collect())) == sorted(
        expected
    )


def test_jaccard_join_handles_edge_cases_dense_clusters_and_borderline_pairs(
    spark, long_text, monkeypatch
):
    rng = random.Random(2)
    base_words, shared_prefix, chain_words = (
        generate_random_words(rng, count) for count in (80, 40, 300)
    )
    texts = [
        base_words[:i] + generate_random_words(rng, 1) + base_words[i + 1 :]
        for i in range(80)
    ] + [base_words] * 30
    texts += [shared_prefix + generate_random_words(rng, 30) for _ in range(150)]
    texts += [chain_words[i : i + 100] for i in range(0, 200, 8)]
    for _ in range(100):
        words = generate_random_words(
            rng, 54
        )  # 50 shingles: sharing 40 meets the threshold, 39 does not
        texts += [words, words[:44], words[11:]]
    rows = make_edge_case_rows(long_text) + [
        (899, long_text[100:].upper()),
        *enumerate(map(" ".join, texts), start=1000),
    ]
    monkeypatch.setattr(chosen_path, "_BLOCK_SIGNATURES", 32)
    monkeypatch.setattr(chosen_path, "_BLOCK_TEXTS", 16)

    join_result = jaccard_join(create_documents_df(spark, rows), small_bucket=20)
    ids, edges = compute_jaccard_links(rows)
    assert collect_components(join_result) == compute_connected_components(ids, edges)
    representatives = {row.representative for row in join_result.members.collect()}
    expected = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if representatives.issuperset(pair)
    ]
    assert sorted(map(tuple, join_result.pairs().collect())) == sorted(expected)


def test_higher_recall_requires_more_runs():
    assert [runs_for_recall(0.8, recall) for recall in (0.6, 0.99, 0.9999)] == [
        1,
        5,
        10,
    ]
    assert runs_for_recall(1.0, 0.9999) == 1


def test_near_duplicate_texts_matches_brute_force(spark, small_dir, sample_docs):
    actual_df = queries.near_duplicate_texts(spark, small_dir)
    documents = pq.read_table(f"{small_dir}/documents.parquet")
    assert {
        row.doc_id: row[1:] for row in actual_df.collect()
    } == compute_connected_components(*compute_jaccard_links(sample_docs))
    assert_same_rows(
        actual_df, run_sql(small_dir, queries_sql.TEXT_CLASSES_SQL, documents=documents)
    )


def test_cosine_join_handles_edge_cases_dense_clusters_and_borderline_pairs(spark):
    sample_normal = np.random.default_rng(4).normal
    base_vectors = sample_normal(size=(300, 21))
    near_duplicates = 3 * (base_vectors + 0.33 * sample_normal(size=base_vectors.shape))
    matrix = np.vstack(
        [
            base_vectors,
            near_duplicates,
            base_vectors[0] + 0.2 * sample_normal(size=(200, 21)),
            [base_vectors[1]] * 40,
            1e200 * base_vectors[2:3],
        ]
    )
    matrix[5, -1] = 0
    rows = [
        (i, vector[:-1] if i == 5 else vector)
        for i, vector in enumerate(matrix.tolist())
    ]
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 21,
        [0.0] * 21,
        [math.nan] * 21,
        [math.inf] * 21,
        [None] + [1.0] * 20,
    ]
    rows += [
        *enumerate(invalid_vectors, start=-len(invalid_vectors)),
        rows[7],
        (None, rows[8][1]),
    ]

    matrix[-1] /= 1e200
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    join_result = cosine_join(create_embeddings_df(spark, rows), cell_rows=20)
    assert collect_components(join_result) == compute_connected_components(
        range(-len(invalid_vectors), len(matrix)), edges
    )


def test_near_duplicate_vectors_matches_brute_force(spark, small_dir, tmp_path):
    # The sample vectors are unrelated, so add a shifted copy of each with cosine similarity near the threshold.
    sample_df = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    shifted_df = sample_df.selectExpr(
        "vec_id + 1000", "transform(embedding, x -> float(x + 0.041))", "label + 1"
    )
    sample_df.union(shifted_df).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = run_sql(
        small_dir,
        queries_sql.VECTOR_CLASSES_SQL,
        embeddings=sample_df.union(shifted_df).toArrow(),
    )
    assert 550 < sum(expected["kept"].to_pylist()) < 950
    assert_same_rows(queries.near_duplicate_vectors(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_components(spark):
    assert (
        collect_components(jaccard_join(create_documents_df(spark, [])))
        == collect_components(cosine_join(create_embeddings_df(spark, [])))
        == {}
    )
