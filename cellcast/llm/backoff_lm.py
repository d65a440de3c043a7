"""Score texts with an n-gram model trained on the same corpus and compiled to a weighted automaton with failure arcs.

The model is the hierarchical Dirichlet model of MacKay and Peto (1995), with an add-one smoothed unigram base model:

    P(w | h) = (c(h w) + prior * P(w | h without its first token)) / (c(h) + prior)

Each observed context h is a state and each observed n-gram is an arc. The failure arc of h backs off to the shorter
context with weight prior / (c(h) + prior), exactly the factor the formula applies to tokens never observed after h.

The automaton for a large corpus does not fit on one machine. Instead of pruning it, the corpus is split into blocks,
and each block builds only the part reachable from its own texts, using corpus-wide counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from cellcast.llm.arrays import Words, lengths_to_offsets, segment_positions, splitmix64
from cellcast.llm.count_exchange import (
    FAN_IN,
    COUNT_LIST_SCHEMA,
    partition_counts,
    exchange_counts,
    decode_remote_counts,
    span_bits,
)
from cellcast.llm.execution import (
    map_batches,
    map_cogroups,
    quoted_col,
    sanitised_text,
    slice_batch,
)
from cellcast.runtime import materialize

BLOCK_BYTES = 10 * 2**20

SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Words are keyed by a 64-bit hash, and longer n-grams by a 56-bit hash. The end token has the lowest hash.
_NGRAM_MASK = np.uint64(2**64 - 2**8)
_END_HASH = 0
_END, _ROOT = 0, 0

# Tokens per lane. The automaton advances all lanes together in vectorized steps.
_LANE_TOKENS = 128
_CHUNK_SIZE = 2**16


class Ngrams(NamedTuple):
    """The distinct n-grams of one length in a block, sorted by key, with their ``counts`` in the training texts.

    ``ending_at`` maps each token position to the index of the n-gram that ends there, or -1. ``example`` maps each
    n-gram to the end position of one of its occurrences.
    """

    counts: np.ndarray
    ending_at: np.ndarray
    example: np.ndarray


@dataclass(frozen=True)
class Block:
    """Documents concatenated into one token stream. The end token after each text is also the next one's start."""

    docs: pa.Table
    lengths: np.ndarray
    token_keys: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, payload: pa.BinaryScalar) -> "Block":
        """Deserialize a block from Arrow IPC and tokenize its texts."""
        docs = pa.ipc.open_stream(payload.as_buffer()).read_all()
        words = Words.split(docs["text"].chunk(0))
        keys, codes = np.unique(
            np.append(words.hashes(), np.uint64(_END_HASH)), return_inverse=True
        )
        tokens = np.insert(
            codes.astype(np.int32)[words.codes], np.cumsum(words.lengths), _END
        )
        return cls(docs.drop_columns("text"), words.lengths + 1, keys, tokens)

    def ngrams(self, length: int) -> tuple[np.ndarray, Ngrams]:
        """Return the sorted keys and the n-grams of the given length. N-grams never span documents."""
        keys, ending_at = (
            (self.token_keys, self.tokens)
            if length == 1
            else self._number_ngrams(length)
        )
        train_mask = np.repeat(~self.docs["held_out"].to_numpy(), self.lengths) & (
            ending_at >= 0
        )
        end_positions = np.empty(len(keys) + 1, np.int32)
        end_positions[ending_at] = np.arange(len(ending_at), dtype=np.int32)
        return keys, Ngrams(
            np.bincount(ending_at[train_mask], minlength=len(keys)),
            ending_at,
            end_positions[:-1],
        )

    def _number_ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = self.token_keys[self.tokens]
        for _ in range(1, length):
            hashes = splitmix64(np.roll(hashes, 1)) + self.token_keys[self.tokens]
        end_positions = np.argsort(hashes)
        end_positions = end_positions[
            (segment_positions(self.lengths) >= length - 2)[end_positions]
        ]
        hashes = hashes[end_positions] & _NGRAM_MASK
        is_new = np.ones(len(end_positions), bool)
        ending_at = np.full(len(self.tokens), -1, np.int32)
        is_new[1:] = hashes[1:] != hashes[:-1]
        ending_at[end_positions] = np.cumsum(is_new, dtype=np.int32) - 1
        return hashes[is_new], ending_at


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with arcs keyed by ``state * vocabulary + token``, one failure arc per state, and log10 weights."""

    order: int
    vocabulary: int
    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls, ngrams: list[Ngrams], unigram_probs: np.ndarray, prior: float
    ) -> "BackoffAutomaton":
        """Build the automaton. State 0 is the empty context, followed by the n-gram states in order of length."""
        order = len(ngrams)
        tokens = ngrams[0].ending_at
        vocab_size = len(unigram_probs)
        state_offsets = 1 + lengths_to_offsets([len(level.counts) for level in ngrams])
        start_state = state_offsets[0] + _END if order > 1 else _ROOT
        arc_count = vocab_size + sum(
            np.count_nonzero(level.counts) for level in ngrams[1:]
        )
        keys = np.empty(arc_count, np.int64)
        targets = np.empty(arc_count, np.int32)
        weights = np.empty(arc_count)
        failure_targets = np.zeros(state_offsets[-2], np.int32)
        failure_weights = np.zeros(state_offsets[-2])
        state_probs = np.zeros(state_offsets[-2])
        arc_offset = 0

        # Process in chunks to keep temporary arrays small relative to the automaton.
        chunks = (
            (depth, start)
            for depth, level in enumerate(ngrams)
            for start in range(0, len(level.counts), _CHUNK_SIZE)
        )
        for depth, start in chunks:
            counts, end_positions = (
                ngrams[depth].counts[start : start + _CHUNK_SIZE],
                ngrams[depth].example[start : start + _CHUNK_SIZE],
            )
            states = state_offsets[depth] + start + np.arange(len(counts))
            labels = tokens[end_positions]
            if depth == 0:
                sources = backoff_states = np.full(len(counts), _ROOT)
                probs = unigram_probs[labels]
                has_arc = np.ones(len(counts), bool)
            else:
                context, suffix = (
                    ngrams[depth - 1].ending_at[end]
                    for end in (end_positions - 1, end_positions)
                )
                sources = state_offsets[depth - 1] + context
                backoff_states = state_offsets[depth - 1] + suffix
                has_arc = counts > 0
                probs = (counts + prior * state_probs[backoff_states]) / (
                    ngrams[depth - 1].counts[context] + prior
                )
            next_states = backoff_states
            if depth + 1 < order:
                state_probs[states], next_states = probs, np.where(
                    counts > 0, states, _ROOT
                )
                failure_targets[states], failure_weights[states] = (
                    backoff_states,
                    np.log10(prior / (counts + prior)),
                )
            arc_slice = slice(
                arc_offset, arc_offset := arc_offset + np.count_nonzero(has_arc)
            )
            keys[arc_slice], weights[arc_slice] = (sources * vocab_size + labels)[
                has_arc
            ], np.log10(probs[has_arc])
            targets[arc_slice] = np.where(labels == _END, start_state, next_states)[
                has_arc
            ]
        return cls(
            order,
            vocab_size,
            pd.Index(keys, copy=False),
            targets,
            weights,
            failure_targets,
            failure_weights,
        )

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until its token matches, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.vocabulary + tokens[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self.weights[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[matched], states[pending] = (
                self.targets[arcs],
                self.failure_targets[states[pending]],
            )
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a stream, in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so each lane starts that many tokens early to reach the
        correct state.
        """
        warmup = self.order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (warmup, num_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=_END,
        )
        states = np.full(num_lanes, _ROOT)
        weights = [
            self._step(states, padded[step::_LANE_TOKENS][:num_lanes])
            for step in range(warmup + _LANE_TOKENS)
        ]
        return np.column_stack(weights[warmup:]).ravel()[: len(tokens)]


def _pack_blocks(batch: pa.RecordBatch, block_bytes: int) -> Iterator[list]:
    for docs in slice_batch(batch, "text", block_bytes):
        docs = docs.set_column(2, "text", pc.ascii_lower(docs["text"]))
        train_texts = docs["text"].filter(pc.invert(docs["held_out"]))
        word_count = np.count_nonzero(
            pc.binary_length(pc.ascii_split_whitespace(train_texts).flatten())
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write(docs)
        yield [[word_count + len(train_texts)], [sink.getvalue().to_pybytes()]]


def _emit_ngram_counts(
    blocks: pa.RecordBatch, lengths: range, bits: int
) -> Iterator[list]:
    for sender, payload in zip(
        blocks["sender"].to_pylist(), blocks["packed"], strict=True
    ):
        block = Block.read(payload)
        for length in lengths:
            keys, ngrams = block.ngrams(length)
            yield partition_counts(sender, length, keys, ngrams.counts, bits)


def _score_block(
    stored: pa.Table,
    answers: pa.Table,
    order: int,
    prior: float,
    total: int,
    distinct: int,
) -> list:
    block = Block.read(stored["packed"][0])
    pa.default_memory_pool().release_unused()  # NumPy cannot reuse memory that tokenization left in Arrow's pool.
    ngrams = [block.ngrams(length)[1] for length in range(1, order + 1)]
    for length, level in enumerate(ngrams, start=1):
        level.counts[:] += decode_remote_counts(
            answers.filter(pc.equal(answers["kind"], length))
        ).view(np.int64)
    tokens, counts = block.tokens, ngrams[0].counts
    unigram_probs = (counts + 1) / (total + distinct + 1)
    weights = BackoffAutomaton.compile(ngrams, unigram_probs, prior).traverse(tokens)
    token_metrics = (
        (counts > 0).astype(np.int64)[tokens],
        np.log10(unigram_probs)[tokens],
        weights,
    )
    n_known, base_scores, scores = (
        np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])
        for values in token_metrics
    )
    doc_ids, held_out = (column.combine_chunks() for column in block.docs.columns)
    return [
        doc_ids,
        held_out,
        block.lengths,
        n_known,
        np.full(len(n_known), total),
        base_scores,
        scores,
    ]


def score_texts(
    docs_df: DataFrame,
    held_out: Column,
    order: int = 3,
    prior: float = 2000.0,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, and score every row with the log10 probability of its text.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null or empty text
    contains only the end token. ``score`` comes from the full model and ``base_score`` from the add-one unigram model.
    ``n_known`` is how many of a text's ``n_tokens`` occur in the training data, which has ``train_tokens`` tokens.

    Every input row is counted and produces one output row, including duplicates and rows with a null ID. Other columns
    are not read, and empty input returns no rows. A text larger than ``block_bytes`` is scored without splitting, in a
    correspondingly larger block.
    """
    texts_df = docs_df.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitised_text(text_col).alias("text"),
    )
    # Each block emits each of its distinct n-grams once, so smaller blocks would increase shuffle volume.
    pack_fn = partial(_pack_blocks, block_bytes=block_bytes)
    packed_df = map_batches(
        texts_df, pack_fn, "tokens long, packed binary", joined_bytes=block_bytes
    )
    # Materialize to pin block contents and IDs, so that a retried task emits the same count lists.
    blocks_df = materialize(
        packed_df.withColumn("sender", monotonically_increasing_id())
    )
    num_blocks, total_tokens = blocks_df.selectExpr("count(*)", "sum(tokens)").first()

    def get_remote_counts(lengths: range) -> DataFrame:
        emit_fn = partial(
            _emit_ngram_counts, lengths=lengths, bits=span_bits(num_blocks, fan_in)
        )
        return exchange_counts(
            map_batches(blocks_df, emit_fn, COUNT_LIST_SCHEMA), num_blocks, fan_in
        )

    remote_counts_df = materialize(get_remote_counts(range(1, 2)))
    vocab_size = remote_counts_df.agg(F.sum("seen")).first()[0]
    if order > 1:
        remote_counts_df = remote_counts_df.union(
            get_remote_counts(range(2, order + 1))
        )
    score_fn = partial(
        _score_block, order=order, prior=prior, total=total_tokens, distinct=vocab_size
    )
    return map_cogroups(
        blocks_df, remote_counts_df, ["sender"], score_fn, SCORES_SCHEMA
    )
