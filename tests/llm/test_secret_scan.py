"""Tests that pattern matching and the conditional random field (CRF) detect secrets and ignore other text.

All credentials in this file are synthetic test data.
"""

import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cellcast.llm import queries
from cellcast.llm.crf import OUTSIDE, TAGS, ChainCrf
from cellcast.llm.secret_examples import inject_synthetic_secrets
from cellcast.llm.secret_scan import TAGGED, SecretScanner, find_pattern_spans
from tests.llm.support import (
    create_documents_df,
    normalize_row_order,
    make_edge_case_rows,
    read_rows,
)

HEX = "0a1b2c3d4e5f60718293a4b5"


@pytest.fixture(scope="module")
def scanner(spark, sample_docs):
    return SecretScanner.fit(create_documents_df(spark, sample_docs))


def compute_path_scores(crf, scores):
    def score_path(tags):
        transitions = pairwise([OUTSIDE, *tags, OUTSIDE])
        return scores[range(len(tags)), tags].sum() + sum(
            crf.transition[transition] for transition in transitions
        )

    return {tags: score_path(tags) for tags in product(TAGS, repeat=len(scores))}


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(30):
        crf, scores = ChainCrf(np.empty(0), rng.normal(size=(3, 3))), 2 * rng.normal(
            size=(10, 3)
        ) + [1, 0, 0]
        scores_per_sequence = [
            compute_path_scores(crf, sequence) for sequence in np.split(scores, [5, 6])
        ]
        best_tags = [
            tag
            for path_scores in scores_per_sequence
            for tag in max(path_scores, key=path_scores.get)
        ]
        assert crf.decode(scores, np.array([5, 0, 1, 4])).tolist() == best_tags


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        "emission": rng.normal(size=(5, 3)),
        "transition": rng.normal(size=(3, 3)),
    }
    features = rng.integers(0, 5, (2, 6))
    tags = np.array([0, 1, 2, 2, 1, 0])

    def loss(name, delta):
        crf = ChainCrf(**{**weights, name: weights[name] + delta})
        total = 0
        for sequence in (slice(0, 4), slice(4, 6)):
            path_scores = compute_path_scores(crf, crf.scores(features[:, sequence]))
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(tags[sequence])]
            )
        return total

    for name, gradient in (
        ChainCrf(**weights).gradient(features, tags, np.array([4, 2])).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('é🙂 ApiKey\' :  "abc.d=" x', [("assign", 15, 21)]),
        ("token=short secret=token=abcdef", [("assign", 19, 31)]),
        ("passwd: token: abcdef", []),
        ("to\N{KELVIN SIGN}en=abcdef password\t=abcdef", []),
        ("AKIA" + "Z" * 15 + " xAKIA" + "Z" * 16, [("access", 21, 41)]),
        (f"{HEX[1:]} token={HEX}", [("assign", 30, 54), ("hex", 30, 54)]),
    ],
)
def test_pattern_spans(scanner, text, spans):
    assert (
        [span for span in scanner.find(pa.array([text]))[0] if span.kind != TAGGED]
        == spans
        == find_pattern_spans(text)
    )


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        (
            "é🙂 send the header Authorization: Bearer ",
            "Zx81kQm3Lp0Vt7YbN2cW9sRe",
            " with it",
        ),
        ("host = local\nport = 5432\npwd = ", "Walrus2041", "\nuser = ann"),
        ("it was ", "ghp_k3J9xQ2mZ7pL0vB5nT8cR1yW4hF6dS9aG2eU", " and then"),
        ("connect to postgres://ann:", "u7Hq2LmX9z", "@db:5432/main today"),
    ],
)
def test_crf_detects_secrets_missed_by_patterns(scanner, before, secret, after):
    assert scanner.find(pa.array(["", before + secret + after]))[1] == [
        (TAGGED, len(before), len(before + secret))
    ]


def test_detects_secrets_injected_into_unseen_texts(scanner, medium_dir):
    rng = random.Random(7)
    texts = [
        text[:400]
        for (text,) in read_rows(medium_dir, "documents", "text")[500:]
        if not find_pattern_spans(text)
    ]
    examples = [inject_synthetic_secrets(text, rng) for text in texts]
    detections = scanner.find(pa.array([text for text, _ in examples]))
    tagged = {
        (i, pos)
        for i, spans in enumerate(detections)
        for s in spans
        if s.kind == TAGGED
        for pos in range(*s[1:])
    }
    injected = {
        (i, pos)
        for i, (_, spans) in enumerate(examples)
        for span in spans
        for pos in range(*span)
    }
    assert len(tagged & injected) > 0.97 * max(len(tagged), len(injected))


def test_redaction_changes_only_secrets(spark, scanner, long_text):
    clean_text = " ".join(word for word in long_text.split() if word.isalpha())
    rows = make_edge_case_rows(f'{clean_text} token = "{HEX}" end')
    docs_df = create_documents_df(spark, rows)
    redacted_df = scanner.redact(docs_df)
    expected = [
        (row[0], row[1] and row[1].replace(HEX, "[SECRET]"), *row[2:])
        for row in docs_df.collect()
    ]
    assert redacted_df.dtypes == docs_df.dtypes and normalize_row_order(
        redacted_df.collect()
    ) == normalize_row_order(expected)
    detections = scanner.scan(docs_df).collect()
    assert normalize_row_order(
        (i, bool(spans)) for i, spans in detections
    ) == normalize_row_order((i, HEX in (t or "")) for i, t in rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        SecretScanner.fit(create_documents_df(spark, []), sample_texts=50)
        .scan(create_documents_df(spark, []))
        .collect()
        == []
    )


def test_secret_spans_preserves_pattern_matches_and_does_not_flag_clean_documents(
    spark, medium_dir
):
    texts = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    rows = queries.secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(TAGGED in row.spans for row in rows)
    for row in rows:
        spans = sorted(
            find_pattern_spans(texts[row.doc_id], whole_matches=True),
            key=lambda span: span.start,
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:5] == (
            *map(serialized.count, ("assign", "access", "hex")),
            sha256(serialized.encode()).hexdigest(),
        )
        assert re.sub(rf",{TAGGED}:\d+:\d+", "", row.spans) == serialized


def test_secret_spans_covers_assignment_name_and_value(spark, tmp_path):
    rows = [(1, f'é🙂 Token = "{HEX}" passwd=short AKIA{"Z" * 16}'), (2, None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(
        row[:5] for row in queries.secret_spans(spark, str(tmp_path)).collect()
    )
    digest = sha256(b"assign:3:36,hex:12:36,access:51:71").hexdigest()
    assert actual == [(1, 1, 1, 1, digest), (2, 0, 0, 0, sha256(b"").hexdigest())]
