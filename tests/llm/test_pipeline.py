"""Test each corpus pipeline stage on sample, edge-case and empty inputs."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from cellcast.runtime import materialize, create_local_df
from tests.llm.support import normalize_row_order, read_rows, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, rows, data_dir):
    docs_df = with_conflicting_columns(
        create_local_df(
            spark, [(i, text, None, None, None) for i, text in rows], SCHEMA
        )
    )
    expected_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


@pytest.fixture(scope="module")
def good_texts(small_dir, sample_docs):
    quality_labels = dict(read_rows(small_dir, "labels", "doc_id", "quality"))
    texts_by_snippet = {
        text[300:340]: text
        for i, text in sample_docs
        if quality_labels.get(i) and len(text) > 1500 and "=" not in text
    }
    return list(texts_by_snippet.values())


def test_each_stage_handles_edge_case_rows(spark, medium_dir, good_texts, library_ids):
    first, second, third, fourth, *others = good_texts
    # The credential and the corrupted text are synthetic test data.
    text_with_secret = f'{second} token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" end'
    corrupted_text = "!! ".join(third.upper().split())
    rows = [
        (1, first),
        (2, first),
        (3, f"{first} more"),
        (4, text_with_secret),
        (5, corrupted_text),
        (6, third),
        (6, third),
    ]
    rows += [(None, fourth), (7, "\n".join(others)), (8, None), (9, "")]
    results = run_pipeline_stages(spark, rows, medium_dir)

    def get_ids_with_text(stage):
        return sorted((row.doc_id for row in results[stage] if row.text), key=str)

    assert get_ids_with_text("quality") == [1, 2, 3, 4, 6, 6, 7, None]
    assert (
        get_ids_with_text("near_duplicates")
        == get_ids_with_text("secrets")
        == [1, 4, 6, 7, None]
    )
    masked_text = f'{second} token = "[SECRET]" end'
    changed_rows = set(results["secrets"]) - set(results["near_duplicates"])
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (4, masked_text, len(masked_text))
    ]
    packed_token_counts = {(row.doc_id, row.doc_tokens) for row in results["packing"]}
    assert packed_token_counts == {
        (row.doc_id, len(library_ids(row.text)) + 1) for row in results["secrets"]
    }


def test_deduplicates_many_blank_texts_to_one_row(spark, small_dir, as_if_large):
    docs_df = create_local_df(
        spark,
        [(i, text, None, None, None) for i, text in enumerate([None, "", " "] * 100)],
        SCHEMA,
    )
    assert normalize_row_order(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, small_dir).collect()
    ) == [(0, *[None] * 4)]


def test_empty_input_returns_no_rows(spark, small_dir):
    assert not any(run_pipeline_stages(spark, [], small_dir).values())


def test_pipeline_packs_deduplicated_high_quality_documents(
    spark, small_dir, sample_docs
):
    packed_doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir)
        .where(col("start") == 0)
        .collect()
    ]
    texts = dict(sample_docs)
    quality_labels = dict(read_rows(small_dir, "labels", "doc_id", "quality"))
    assert (
        len({texts[doc_id] for doc_id in packed_doc_ids})
        == len(packed_doc_ids)
        > 0.7 * len(texts)
    )
    assert all(quality_labels.get(doc_id) != 0 for doc_id in packed_doc_ids)
