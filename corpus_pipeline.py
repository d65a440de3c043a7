"""Pipeline from raw documents to training sequences: quality filtering, deduplication, secret redaction and packing.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cellcast.llm.chosen_path import jaccard_join
from cellcast.llm.packing import pack_documents
from cellcast.llm.quality import QualityClassifier
from cellcast.llm.queries import SEPARATOR_ID, WORD_TOKENIZER_FILE, read_corpus_table
from cellcast.llm.secret_scan import SecretScanner
from cellcast.llm.word_bpe import WordBpe
from cellcast.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``sf_dir``. If there are no labels, all rows are kept.

    Null and empty texts are scored as a single empty passage. Duplicate rows are kept or dropped together.
    """
    train_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return QualityClassifier.fit(train_docs, labels).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Null and empty texts are treated as duplicates of each other. Rows with a null ID are kept.
    """
    return jaccard_join(docs).deduplicate(docs, "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for modified texts. No rows are dropped."""
    return SecretScanner.fit(docs).redact(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each chunk with its token IDs and position.

    A null or empty text produces only the separator token.
    """
    chunks = pack_documents(docs, WordBpe.load(WORD_TOKENIZER_FILE), SEPARATOR_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
