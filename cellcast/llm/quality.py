"""Document quality classification using multiple-instance learning with gated attention (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded independently, pooled with
attention weights learned from the bag labels, and the pooled encoding is scored. A single low-quality passage can
therefore determine the score of a long document, and the attention weights identify that passage.
"""

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from cellcast.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    raw_bytes,
)
from cellcast.llm.execution import sample_by_hash, map_texts, quoted_col, sanitised_text
from cellcast.llm.learning import (
    Weights,
    optimise_adam,
    minibatches,
    init_layer_weights,
    sigmoid,
)
from cellcast.runtime import materialize

logger = logging.getLogger(__name__)

PASSAGE_WORDS = 64

# Byte classes whose relative frequencies are used as passage features. Class 0 covers all remaining bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64
NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 4

_ENCODING_UNITS, _ATTENTION_UNITS = 32, 16
_TRAINING_STEPS, _BATCH_BAGS = 1000, 64


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and the number of passages per text. An empty text has one passage.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. The features are the relative
    frequencies of byte classes, word lengths and hashed words, two repetition rates, passage length and a bias term.
    """
    words = Words.split(texts)
    bag_sizes = np.maximum(-(-words.lengths // PASSAGE_WORDS), 1)
    bag_ids = segment_ids(words.lengths)
    n_passages = bag_sizes.sum()
    passage_ids = (
        lengths_to_offsets(bag_sizes)[bag_ids]
        + segment_positions(words.lengths)
        * bag_sizes[bag_ids]
        // words.lengths[bag_ids]
    )

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + bins, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, offsets = raw_bytes(words.vocabulary.take(words.codes))
    word_keys = passage_ids * len(words.vocabulary) + words.codes
    features = [
        np.sqrt(
            compute_frequencies(
                np.repeat(passage_ids, np.diff(offsets)),
                _BYTE_TO_CLASS[data],
                len(_BYTE_CLASSES) + 1,
            )
        ),
        compute_frequencies(
            passage_ids,
            np.minimum(np.diff(offsets), _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        compute_frequencies(
            passage_ids,
            (words.hashes() % np.uint64(_WORD_BUCKETS)).view(np.int64)[words.codes],
            _WORD_BUCKETS,
        ),
        *(
            compute_frequencies(passage_ids, np.diff(keys, prepend=-1) == 0, 2)[:, 1]
            for keys in (word_keys, np.sort(word_keys))
        ),
        np.bincount(passage_ids, minlength=n_passages) / PASSAGE_WORDS,
        np.ones(n_passages),
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier consisting of a passage encoder, gated attention pooling and an output layer."""

    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityClassifier":
        """Initialise a model that scores every document 0.5."""
        return cls(
            {
                "encoder": init_layer_weights(NUM_FEATURES, _ENCODING_UNITS, rng),
                "content": init_layer_weights(_ENCODING_UNITS, _ATTENTION_UNITS, rng),
                "gate": init_layer_weights(_ENCODING_UNITS, _ATTENTION_UNITS, rng),
                "attention": np.zeros(_ATTENTION_UNITS, np.float32),
                "score": np.zeros(_ENCODING_UNITS, np.float32),
                "bias": np.zeros(1, np.float32),
            }
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_docs: int = 20_000,
        sample_passages: int = 150_000,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        seed: int = 42,
    ) -> "QualityClassifier":
        """Train on whole documents sampled by id hash, up to ``sample_docs`` documents and ``sample_passages`` passages.

        Null labels and labels with no matching document are ignored, and multiple labels for an id are averaged. If
        there are no labels, the model scores every document 0.5.
        """
        texts = docs.select(
            quoted_col(id_col).alias("id"), sanitised_text(text_col).alias("text")
        )
        doc_labels = labels.groupBy(quoted_col(id_col).alias("id")).agg(
            avg(quoted_col(label_col).cast("double")).alias("label")
        )
        doc_labels = materialize(
            doc_labels.where("label BETWEEN 0 AND 1").join(
                texts.select("id").distinct(), "id"
            )
        )
        sampled_docs = texts.join(
            broadcast(
                sample_by_hash(doc_labels, "id", sample_docs, doc_labels.count())
            ),
            "id",
        )
        bags = _collect_bags(sampled_docs, sample_passages)

        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        if bags.num_rows == 0:
            logger.warning(
                "There are no labelled documents to learn quality from; every score will be 0.5."
            )
            return model
        features = [
            np.frombuffer(bag.as_buffer(), np.float16).reshape(-1, NUM_FEATURES)
            for bag in bags["features"]
        ]
        bag_sizes = bags["passages"].to_numpy()
        targets = bags["label"].to_numpy()

        def compute_gradient(batch: np.ndarray) -> Weights:
            passages = np.vstack(
                [features[bag_id] for bag_id in batch], dtype=np.float32
            )
            return model.gradient(passages, bag_sizes[batch], targets[batch])

        batches = minibatches(len(bag_sizes), _BATCH_BAGS, _TRAINING_STEPS, rng)
        optimise_adam(model.weights, compute_gradient, batches, rate=0.01, decay=0.1)
        return model

    def forward(self, passages: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        """Run the forward pass. ``bag_sizes`` gives the number of consecutive passages in each bag."""
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        bag_ids = segment_ids(bag_sizes)
        encoded = np.tanh(passages @ weights["encoder"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        exp_logits = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
        )
        attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return _ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ weights["score"] + weights["bias"]),
        )

    def gradient(
        self, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        weights = self.weights
        bag_ids = segment_ids(bag_sizes)
        encoded, content, gate, attention, pooled, scores = self.forward(
            passages, bag_sizes
        )
        error = (scores - labels) / len(bag_sizes)
        weighted_error = attention * error[bag_ids]
        d_attention_logits = weighted_error * (
            (encoded - pooled[bag_ids]) @ weights["score"]
        )
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_error, weights["score"])
            + d_content @ weights["content"].T
        )
        d_encoded += d_gate @ weights["gate"].T
        return {
            "encoder": passages.T @ (d_encoded * (1 - encoded**2)),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attention_logits @ (content * gate),
            "score": error @ pooled,
            "bias": error.sum(keepdims=True),
        }

    def _score_batch(self, texts: pa.Array) -> list:
        passages, bag_sizes = extract_passage_features(texts)
        result = self.forward(passages.astype(np.float64), bag_sizes)
        return [
            result.scores,
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(bag_sizes), result.attention
            ),
        ]

    def score(
        self, docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, a ``score`` from 0 to 1 and per-passage ``attention``, without a shuffle.

        The full text is the only model input. Null or empty text is scored as one empty passage. Each input row yields
        one output row, including duplicates and rows with a null id, so empty input yields no rows. Output columns
        replace ``keep`` columns of the same name.
        """
        return map_texts(
            docs,
            sanitised_text(text_col),
            keep,
            self._score_batch,
            "score double, attention array<double>",
        )

    def accepted(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all input columns."""
        wrapped = docs.select(
            quoted_col(text_col).alias("text"), struct("*").alias("row")
        )
        return (
            self.score(wrapped, keep=["row"])
            .where(col("score") >= threshold)
            .select("row.*")
        )


def _encode_bags(texts: pa.Array) -> list:
    passages, sizes = extract_passage_features(texts)
    return [
        sizes,
        to_binary_array(
            passages.astype(np.float16).ravel(),
            lengths_to_offsets(sizes) * NUM_FEATURES,
        ),
    ]


def _collect_bags(sampled_docs: DataFrame, max_passages: int) -> pa.Table:
    """Collect each document's passage features to the driver in id hash order, up to ``max_passages`` in total."""
    features = map_texts(
        sampled_docs,
        col("text"),
        ["id", "label"],
        _encode_bags,
        "passages long, features binary",
    )
    deduplicated = features.groupBy(xxhash64("id").alias("turn")).agg(
        F.min(struct("passages", "features", "label"))
    )
    bags = materialize(
        deduplicated.toDF("turn", "bag")
        .select("turn", "bag.*")
        .where(f"passages <= {max_passages}")
    )
    bag_sizes = bags.select("turn", "passages").toArrow().sort_by("turn")
    selected_hashes = bag_sizes["turn"].to_numpy()[
        np.cumsum(bag_sizes["passages"].to_numpy()) <= max_passages
    ]
    return (
        bags.where(col("turn") <= int(selected_hashes.max(initial=-(2**63))))
        .toArrow()
        .sort_by("turn")
    )
