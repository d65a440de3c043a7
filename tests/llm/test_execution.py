"""Test that batches are coalesced and sliced without dropping or reordering rows."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellcast.llm.execution import coalesce_batches, map_batches, slice_batch

TEXTS = st.lists(st.none() | st.text(max_size=40), max_size=12)


def _make_batch(texts):
    return pa.record_batch({"text": pa.array(texts, pa.string())})


def _extract_texts(batches):
    return [text for batch in batches for text in batch["text"].to_pylist()]


@settings(max_examples=200)
@given(st.lists(TEXTS, max_size=8), st.integers(0, 400))
def test_coalesce_batches_preserves_rows_and_merges_within_size_limit(
    text_batches, max_bytes
):
    batches = list(map(_make_batch, text_batches))
    coalesced = list(coalesce_batches(batches, max_bytes))
    assert _extract_texts(coalesced) == _extract_texts(batches)
    assert all(
        batch in batches
        or len("".join(filter(None, _extract_texts([batch]))).encode()) <= max_bytes
        for batch in coalesced
    )


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 100))
def test_slice_batch_preserves_rows(texts, limit):
    assert _extract_texts(slice_batch(_make_batch(texts), "text", limit)) == texts


def test_map_batches_coalesces_beyond_session_batch_size(spark):
    def get_batch_sizes(coalesce_bytes):
        sizes_df = map_batches(
            spark.range(0, 30_000, 1, 1),
            lambda batch: [[[len(batch)]]],
            "size long",
            coalesce_bytes,
        )
        return [row.size for row in sizes_df.collect()]

    assert get_batch_sizes(0) == [10_000] * 3
    assert get_batch_sizes(200_000) == [20_000, 10_000]
