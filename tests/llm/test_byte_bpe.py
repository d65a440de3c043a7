"""Test that the transducer's token IDs match tiktoken and that decoding restores the original text."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellcast.llm import queries
from cellcast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, StreamDecoder
from cellcast.llm.machines import LazyTransducer
from cellcast.runtime import create_local_df
from tests.llm.support import (
    create_documents_df,
    normalize_row_order,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.load(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def decoder(codec):
    return StreamDecoder(codec.merges.spellings)


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=codec.merges.tokens,
        special_tokens={},
    )


@settings(max_examples=150)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F)) | st.text("ab',. \n\tsté1!\xa0日")
    )
)
def test_encoding_matches_tiktoken_for_random_texts(codec, library, texts):
    assert codec.encode_texts(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_encoding_matches_tiktoken_for_concatenated_tokens(codec, library):
    texts = [
        library.decode(ids).replace(" ", "")
        for ids in np.random.default_rng(1).integers(0, 50_000, (500, 6))
    ]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_emits_tokens_before_pretoken_ends(codec, library):
    transducer = codec._encoder.machine
    text = "internationalisation" * 50 + "a" * 1000
    _, emitted = transducer.feed(transducer.start, text.encode())
    assert emitted == library.encode_ordinary(text)[: len(emitted)]
    assert len(text) - len(library.decode(emitted)) < 2 * max(
        map(len, codec.merges.tokens)
    )


def test_arc_cache_eviction_does_not_change_results():
    transducer = LazyTransducer(
        0, lambda total, symbol: (total + symbol, [total + symbol]), max_arcs=10
    )
    symbols = np.arange(1000)
    offsets = np.array([0, 3, 3, 900, 1000])
    expected = [
        np.cumsum(segment).tolist() for segment in np.split(symbols, offsets[1:-1])
    ]
    assert (
        transducer.run(symbols, offsets).to_pylist()
        == transducer.run(symbols, offsets).to_pylist()
        == expected
    )
    assert transducer.arc_count <= 10


def test_arcs_and_states_remain_distinct_on_hash_collision():
    transducer = LazyTransducer(
        0, lambda total, symbol: (total + symbol, [total + symbol])
    )
    symbols = np.random.default_rng(2).integers(0, 2**20, (40_000, 4))
    for _ in range(2):
        emitted = transducer.run(symbols.ravel(), np.arange(0, symbols.size + 1, 4))
        assert emitted.to_pylist() == symbols.cumsum(axis=1).tolist()
        assert transducer.arc_count == len(
            set(zip(symbols.cumsum(axis=1).ravel(), symbols.ravel(), strict=True))
        )


@settings(max_examples=300)
@given(st.lists(st.integers(90, 255) | st.integers(0, 50_255)))
def test_decoding_matches_python_utf8_decoder(decoder, library, ids):
    expected = library.decode_bytes(ids).decode(errors="replace")
    assert "".join(decoder.stream([token] for token in ids)) == expected
    assert (
        decoder.decode_all(pa.array([ids, ids], pa.list_(pa.int32()))).to_pylist()
        == [expected.encode()] * 2
    )


def test_stream_decoder_buffers_incomplete_character(codec, decoder):
    chunks = [[codec.merges.tokens[bytes([byte])]] for byte in "a€".encode()]
    assert list(decoder.stream(chunks)) == ["a", "", "", "€", ""]


def test_edge_case_rows_round_trip(spark, codec, library, long_text):
    rows = make_edge_case_rows(long_text)
    encoded_df = codec.encode(create_documents_df(spark, rows), keep=["doc_id", "ids"])
    actual = codec.decode(encoded_df, keep=["doc_id", "ids"]).collect()
    expected = [
        (doc_id, library.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert normalize_row_order(actual) == normalize_row_order(expected)


def test_decode_handles_null_empty_and_unknown_ids(spark, codec):
    encoded_df = create_local_df(
        spark,
        [(1, None), (2, []), (3, [None, -4, 10**6])],
        "doc_id long, ids array<int>",
    )
    assert dict(codec.decode(encoded_df).collect()) == {
        1: "",
        2: "",
        3: "\N{REPLACEMENT CHARACTER}" * 3,
    }


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.decode(codec.encode(create_documents_df(spark, []))).collect() == []


def test_job_hashes_token_ids_and_text(spark, small_dir, sample_docs, library):
    def compute_count_and_digests(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = queries.byte_bpe_round_trip(spark, small_dir).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in sample_docs
    )
