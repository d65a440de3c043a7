"""Test that the automaton's probabilities match the smoothing formula regardless of corpus block size."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cellcast.llm import queries
from cellcast.llm.backoff_lm import score_texts
from tests.llm.support import create_documents_df, make_edge_case_rows, read_rows

END_TOKEN = b" "


def compute_brute_force_scores(rows, is_held_out, order, prior):
    tokenized_docs = [
        (
            doc_id,
            [END_TOKEN, *re.findall(rb"\S+", (text or "").encode().lower()), END_TOKEN],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        tuple(tokens[start : end + 1])
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for end in range(1, len(tokens))
        for start in range(max(0, end - order + 1), end + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        return (counts[ngram] + prior * compute_probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    for doc_id, tokens in tokenized_docs:
        ngrams = [
            tuple(tokens[max(0, end - order + 1) : end + 1])
            for end in range(1, len(tokens))
        ]
        in_vocab_count = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(math.log10(compute_probability(ngram[-size:])) for ngram in ngrams)
            for size in (1, order)
        )
        yield doc_id, is_held_out(doc_id), len(ngrams), in_vocab_count, total, *scores


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: str(row[0])) for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [score for row in actual for score in row[5:]] == pytest.approx(
        [s for row in expected for s in row[5:]]
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_in"),
    [(1, 2**20, 256), (2, 50_000, 256), (4, 6000, 3)],
)
def test_edge_case_scores_match_brute_force(
    spark, sample_docs, long_text, order, block_bytes, fan_in
):
    rows = make_edge_case_rows(long_text[:100_000]) + [
        (1000 + doc_id, text) for doc_id, text in sample_docs[20:60]
    ]
    scores_df = score_texts(
        create_documents_df(spark, rows),
        col("doc_id") % 3 == 0,
        order,
        5.0,
        block_bytes,
        fan_in,
    )
    assert_same_scores(
        scores_df.collect(),
        compute_brute_force_scores(
            rows, lambda i: i is not None and i % 3 == 0, order, 5.0
        ),
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    [row] = score_texts(create_documents_df(spark, [(1, "a b a")]), lit(True)).collect()
    assert tuple(row) == (1, True, 4, 0, 0, 0.0, 0.0)


def test_empty_input_returns_no_rows(spark):
    assert score_texts(create_documents_df(spark, []), lit(False)).collect() == []


def test_job_matches_brute_force_and_beats_unigram_baseline_on_holdout(
    spark, medium_dir
):
    actual = queries.language_model_scores(spark, medium_dir).collect()
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_scores(
        actual,
        compute_brute_force_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2, 3, 2000.0
        ),
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
