"""Tests that the quality classifier learns passage attention from document-level labels."""

import random
import zlib

import numpy as np
import pytest

from cellcast.llm import queries
from cellcast.llm.quality import NUM_FEATURES, PASSAGE_WORDS, QualityClassifier
from cellcast.runtime import create_local_df
from tests.llm.support import (
    create_documents_df,
    normalize_row_order,
    make_edge_case_rows,
    read_rows,
)


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def bags(long_text):
    """Return (text, corrupted index) pairs. Each text has eight passages; every other text has one uppercased."""
    rng = random.Random(5)
    words = [word.lower() for word in long_text.split() if word.isalpha()]
    examples = []
    for doc_id in range(300):
        passages = [" ".join(rng.choices(words, k=PASSAGE_WORDS)) for _ in range(8)]
        corrupt_idx = rng.randrange(8) if doc_id % 2 else None
        examples.append(
            (
                " ".join(
                    text.upper() if i == corrupt_idx else text
                    for i, text in enumerate(passages)
                ),
                corrupt_idx,
            )
        )
    return examples


@pytest.fixture(scope="module")
def classifier(spark, bags):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(bags)]
    labels = [
        (doc_id, int(corrupt_idx is None))
        for doc_id, (_, corrupt_idx) in enumerate(bags[:200])
    ]
    edge_case_docs = [rows[0], (900, None), (None, "no id")]
    edge_case_labels = [labels[1], (250, None), (900, 1), (901, 0), (None, 0)]
    return QualityClassifier.fit(
        create_documents_df(spark, rows + edge_case_docs),
        create_labels_df(spark, labels + edge_case_labels),
        180,
        1200,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = QualityClassifier.untrained(rng).weights
    model = QualityClassifier(
        {
            name: 0.3 * rng.normal(size=values.shape)
            for name, values in initial_weights.items()
        }
    )
    passages = rng.random((6, NUM_FEATURES))
    sizes = np.array([1, 3, 2])
    labels = np.array([1, 0, 1])

    def loss(name, delta):
        perturbed_model = QualityClassifier(
            {**model.weights, name: model.weights[name] + delta}
        )
        scores = perturbed_model.forward(passages, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradient(passages, sizes, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_attention_identifies_corrupted_passage_in_unseen_documents(
    spark, classifier, bags
):
    scored = classifier.score(
        create_documents_df(
            spark, [(doc_id, bags[doc_id][0]) for doc_id in range(200, 300)]
        )
    ).collect()
    assert all((row.score >= 0.5) == (bags[row.doc_id][1] is None) for row in scored)
    assert all(
        np.argmax(row.attention) == bags[row.doc_id][1]
        for row in scored
        if row.score < 0.5
    )


def test_scores_edge_cases_and_preserves_accepted_rows(spark, classifier, long_text):
    rows = make_edge_case_rows(long_text)
    docs_df = create_documents_df(spark, rows)
    scored = classifier.score(docs_df, keep=["doc_id", "text", "score"]).collect()
    assert normalize_row_order(row[:2] for row in scored) == normalize_row_order(rows)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in scored
    )
    assert max(len(row.attention) for row in scored) == -(
        -len(long_text.split()) // PASSAGE_WORDS
    )
    passing_texts = {row.text for row in scored if row.score >= 0.5}
    accepted_df = classifier.accepted(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    assert normalize_row_order(accepted_df.collect()) == normalize_row_order(
        row for row in docs_df.collect() if row.text in passing_texts
    )


def test_score_defaults_to_half_without_labels(spark):
    model = QualityClassifier.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        model.score(create_documents_df(spark, [(1, "any text")])).first().score == 0.5
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_quality_scores_are_accurate_on_held_out_labels(spark, medium_dir):
    true_labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
