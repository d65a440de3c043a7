"""Test that the token count of every prefix matches the reference tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellcast.llm import queries
from cellcast.llm.prefix_counts import (
    PrefixCounter,
    count_prefixes,
    tokens_in_prefix,
    total_tokens,
    truncated,
)
from cellcast.llm.word_bpe import WordBpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    normalize_row_order,
    make_edge_case_rows,
)

_TEXT_FRAGMENTS = [
    *"'srevl İÉΣ1,.!\n<",
    "the",
    "<|endoftext|>",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING DOT BELOW}",
]
_TEXTS = (
    st.text()
    | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join)
    | st.sampled_from(EDGE_CASE_TEXTS[1:-1])
)


@pytest.fixture(scope="module")
def counter(word_bpe):
    return PrefixCounter(word_bpe)


@settings(max_examples=400)
@given(_TEXTS)
def test_prefix_counts_match_independent_encoding(counter, word_bpe, library_ids, text):
    expected = [len(library_ids(text[:end])) for end in range(1, len(text) + 1)]
    assert counter.tables(pa.array([text, text])).to_pylist() == [expected, expected]
    assert word_bpe.encode_texts(pa.array([text])).to_pylist() == [library_ids(text)]


def test_edge_case_token_counts_match_reference(
    spark, word_bpe, library_ids, long_text
):
    rows = make_edge_case_rows(long_text)
    counts_df = count_prefixes(create_documents_df(spark, rows), word_bpe)
    actual = counts_df.select(
        "doc_id", total_tokens(), tokens_in_prefix(9), tokens_in_prefix(0)
    ).collect()
    expected = [
        (doc_id, len(library_ids(text)), len(library_ids((text or "")[:9])), 0)
        for doc_id, text in rows
    ]
    assert normalize_row_order(actual) == normalize_row_order(expected)


def test_truncation_returns_longest_prefix_within_token_budget(
    spark, word_bpe, library_ids
):
    # Prefixes of "photography" have more tokens than the whole word.
    texts = [None, "", "photography is fun", *EDGE_CASE_TEXTS[5:12]]
    budgets = (0, 1, 5)
    counts_df = count_prefixes(
        create_documents_df(spark, enumerate(texts)), word_bpe, keep=["text"]
    )
    for text, *truncated_texts in counts_df.select(
        "text", *map(truncated, budgets)
    ).collect():
        prefixes = [(text or "")[:end] for end in range(len(text or "") + 1)]
        assert truncated_texts == [
            max((p for p in prefixes if len(library_ids(p)) <= budget), key=len)
            for budget in budgets
        ]


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert count_prefixes(create_documents_df(spark, []), word_bpe).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.load("byte_bpe_50k.json")


def test_job_counts_bytes_and_tokens(spark, small_dir, sample_docs, library_ids):
    expected_counts = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in sample_docs
    ]
    actual = queries.token_counts(spark, small_dir).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        (*row, row[2] > 2048) for row in expected_counts
    )
