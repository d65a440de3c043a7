"""Test that packing includes each token exactly once, fills sequences contiguously and keeps padding low."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellcast.llm import queries
from cellcast.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    assign_windows,
    pack_documents,
)
from tests.llm.support import (
    create_documents_df,
    normalize_row_order,
    make_edge_case_rows,
)


def build_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_differencing_matches_hand_computed_partitions():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]
    assert sorted(
        load for load, _ in partition_by_differencing([5, 5, 5, 4, 4, 3, 3, 1], 3)
    ) == [9, 10, 11]


def test_window_count_increases_until_all_chunks_fit():
    assert sorted(assign_windows(np.array([6, 6, 6, 6, 6]), 10)) == [0, 1, 2, 3, 4]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
def test_no_window_exceeds_capacity(lengths):
    assert np.bincount(assign_windows(np.array(lengths), 30), lengths).max() <= 30


def test_padding_is_under_one_percent_for_typical_lengths():
    lengths = 1 + np.random.default_rng(3).lognormal(6.4, 1, 3000).astype(int) % 2048
    assert lengths.sum() / (2048 * len(set(assign_windows(lengths, 2048)))) > 0.99


def test_packed_sequences_preserve_edge_case_rows(
    spark, word_bpe, library_ids, long_text
):
    rows = make_edge_case_rows(long_text[:50_000]) + [(901, "one of many")] * 100
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        word_bpe,
        separator=1,
        capacity=64,
        shard_pieces=200,
    )
    chunks = packed_df.collect()
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            np.frombuffer(chunk.ids, "<u4").tolist(),
        )
        for chunk in chunks
    ]
    assert normalize_row_order(actual) == normalize_row_order(expected)

    concatenated = {
        seq_id: b"".join(chunk.ids for chunk in seq_chunks)
        for seq_id, seq_chunks in build_sequences(chunks, 64).items()
    }
    padded = {
        seq_id: (ids + b"\x07\0\0\0" * 64)[:256] for seq_id, ids in concatenated.items()
    }
    assert (
        dict(
            assemble_sequences(packed_df, padding=7, capacity=64)
            .select("sequence_id", "ids")
            .collect()
        )
        == padded
    )


def test_empty_input_returns_no_chunks(spark, word_bpe):
    assert (
        pack_documents(create_documents_df(spark, []), word_bpe, separator=1).collect()
        == []
    )


def test_job_computes_checksum_for_every_chunk(
    spark, small_dir, sample_docs, library_ids
):
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in sample_docs
    }
    chunks = queries.packed_pieces(spark, small_dir).collect()
    assert all(
        chunk.ids_crc32
        == zlib.crc32(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    assert (
        sum(map(len, ids_by_doc.values())) / (2048 * len(build_sequences(chunks, 2048)))
        > 0.97
    )
