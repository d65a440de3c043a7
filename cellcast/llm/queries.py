"""Jobs that run each operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html). Jobs whose output would be as large as the corpus return digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length

from cellcast.llm.backoff_lm import score_texts
from cellcast.llm.byte_bpe import ByteBpe
from cellcast.llm.chosen_path import jaccard_join
from cellcast.llm.execution import sanitised_text
from cellcast.llm.extraction import extract_articles, infer_wrappers
from cellcast.llm.learned_index import LearnedIndex
from cellcast.llm.packing import CAPACITY, pack_documents
from cellcast.llm.prefix_counts import count_prefixes, total_tokens
from cellcast.llm.quality import QualityClassifier
from cellcast.llm.secret_scan import PATTERNS, TAGGED, SecretScanner
from cellcast.llm.subspace_join import cosine_join
from cellcast.llm.word_bpe import WordBpe
from cellcast.sources.tables import get_table_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATOR_ID = 1

NUM_NEIGHBOURS = 20
TARGET_RECALL = 0.95


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 other vectors by inner product for every twentieth vector, using a learned index."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = LearnedIndex.build(embeddings)
    probes = index.probes_for(TARGET_RECALL, NUM_NEIGHBOURS)
    return index.search(
        embeddings.where("vec_id % 20 = 0"), NUM_NEIGHBOURS, probes
    ).withColumnRenamed("id", "vec_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six of seven corpus folds."""
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), held_out=_in_fold(2, 7)
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str = BYTE_RANKS_FILE
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = ByteBpe.load(ranks_file)
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity >= 0.8 on 5-word shingles."""
    clusters = jaccard_join(read_corpus_table(spark, data_dir, "documents")).classes()
    return clusters.selectExpr("id AS doc_id", "class_id", "n_links")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its connected component and its ``kept`` flag."""
    clusters = cosine_join(read_corpus_table(spark, data_dir, "embeddings")).classes()
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "kept"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_articles(pages, infer_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_TOKENIZER_FILE
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    n_bytes = octet_length(sanitised_text("text")).cast("long")
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "n_bytes", n_bytes
    )
    counts = count_prefixes(
        docs, WordBpe.load(tokenizer_file), keep=["doc_id", "n_bytes"]
    )
    n_tokens = total_tokens().cast("long")
    return counts.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CAPACITY).alias("over_limit"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    pattern_spans = f"filter(spans, span -> span.kind != '{TAGGED}')"
    counts = [
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERNS
    ]
    scan_results = SecretScanner.fit(docs).scan(docs, whole_matches=True)
    return scan_results.selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two of three folds, holding out the third."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    classifier = QualityClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_TOKENIZER_FILE
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        WordBpe.load(tokenizer_file),
        SEPARATOR_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
