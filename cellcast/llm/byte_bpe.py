"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding with a UTF-8 state machine.

The merges define a nondeterministic transducer: it reads a token's bytes, hypothesizes a token boundary, and continues
if that token may follow the previous one. After determinization, each state is a set of active hypotheses, each with
its pending tokens. A token is emitted as soon as all hypotheses agree on it. No hypothesis lasts longer than the
longest token, so lookahead is bounded by the vocabulary rather than the text. Once an arc has been built, consuming a
byte takes a single transition.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from cellcast.llm.arrays import (
    to_binary_array,
    to_int_list_array,
    map_chunks,
    map_pieces,
    lengths_to_offsets,
    raw_bytes,
    replace_lists,
)
from cellcast.llm.execution import map_texts, quoted_col, sanitised_text, slice_batch
from cellcast.llm.machines import LazyTransducer
from cellcast.llm.merges import NO_TOKEN, Merges, read_vocabulary_file

# Pre-tokenization pattern published with the rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path: most chunks are a single Latin word, which a vectorized check can detect without the split pattern.
LATIN_WORD = "[A-Za-zÀ-ÖØ-öø-ÿ]+"

# Sentinel input symbol that marks the end of a piece or stream.
END = 2**31 - 1

# Each distinct word is encoded once per slice and words repeat, so tokenizers use larger slices than other operators.
ENCODER_SLICE_BYTES = 4 * 2**20
_DECODER_SLICE_BYTES = 2**20

# Well-formed UTF-8 sequences per the Unicode standard, as (first bytes, allowed second bytes, sequence length).
_UTF8_FORMS = (
    (range(0xC2, 0xE0), range(0x80, 0xC0), 2),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), 3),
    (range(0xE1, 0xED), range(0x80, 0xC0), 3),
    (range(0xED, 0xEE), range(0x80, 0xA0), 3),
    (range(0xEE, 0xF0), range(0x80, 0xC0), 3),
    (range(0xF0, 0xF1), range(0x90, 0xC0), 4),
    (range(0xF1, 0xF4), range(0x80, 0xC0), 4),
    (range(0xF4, 0xF5), range(0x80, 0x90), 4),
)
_FORM_BY_FIRST_BYTE = {
    byte: (second_bytes, length)
    for first_bytes, second_bytes, length in _UTF8_FORMS
    for byte in first_bytes
}
_CONTINUATION_BYTES = range(0x80, 0xC0)
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

_split = regex.compile(SPLIT_PATTERN).findall

# Each hypothesis is a pair of (pending tokens, byte prefix of the current token).
_Hypotheses = tuple[tuple[tuple[int, ...], bytes], ...]
_INITIAL_HYPOTHESES: _Hypotheses = (((), b""),)


class PieceEncoder:
    """BPE transducer for a set of merges. A piece found in ``whole`` maps directly to its token, bypassing merges."""

    def __init__(self, merges: Merges, whole: Mapping[bytes, int]):
        self.machine = LazyTransducer(
            _INITIAL_HYPOTHESES, partial(_advance_hypotheses, merges)
        )
        self._whole = pa.array(whole, pa.large_binary())
        self._whole_ids = np.fromiter(whole.values(), np.int32)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each piece."""
        ids = self.machine.run(*_append_end_markers(*raw_bytes(pieces)))
        match_indices = (
            pc.index_in(pieces.cast(pa.large_binary()), self._whole)
            .fill_null(-1)
            .to_numpy()
        )
        matched_ids = self._whole_ids[match_indices[match_indices >= 0]]
        return replace_lists(
            ids,
            match_indices >= 0,
            to_int_list_array(matched_ids, np.arange(len(matched_ids) + 1)),
        )


def _append_end_markers(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols.astype(np.int32), offsets[1:], END), offsets + np.arange(
        len(offsets)
    )


def _advance_hypotheses(
    merges: Merges, guesses: _Hypotheses, byte: int
) -> tuple[_Hypotheses, tuple[int, ...]]:
    if byte == END:
        return _INITIAL_HYPOTHESES, _finalise_token(
            merges, guesses, merges.final_tokens
        )
    next_byte = bytes([byte])
    lookup_prefix = merges.beginnings.get
    active = [
        (pending, extended)
        for pending, prefix in guesses
        if (extended := lookup_prefix(prefix + next_byte))
    ]
    completed = _finalise_token(merges, active, merges.tokens)
    common_len = len(completed) - 1
    for pending, _ in active:
        while pending[:common_len] != completed[:common_len]:
            common_len -= 1
    return (
        tuple(
            [
                (pending[common_len:], prefix)
                for pending, prefix in (*active, (completed, b""))
            ]
        ),
        completed[:common_len],
    )


def _finalise_token(
    merges: Merges, guesses: Iterable, vocabulary: Mapping[bytes, int]
) -> tuple[int, ...]:
    """Return the tokens of the unique hypothesis whose prefix is a complete token that may follow its previous one."""
    for pending, prefix in guesses:
        token = vocabulary.get(prefix)
        if token is not None and merges.may_follow(
            pending[-1] if pending else NO_TOKEN, token
        ):
            return (*pending, token)
    return ()


def _decode_utf8_step(pending: bytes, data: bytes) -> tuple[bytes, bytes]:
    """Return the trailing incomplete character and the decoded text. Each maximal invalid subpart becomes U+FFFD."""
    text = b""
    for byte in data:
        if pending:
            second_bytes, length = _FORM_BY_FIRST_BYTE[pending[0]]
            if byte in (second_bytes if len(pending) == 1 else _CONTINUATION_BYTES):
                pending += bytes([byte])
                if len(pending) == length:
                    pending, text = b"", text + pending
                continue
            pending, text = b"", text + _REPLACEMENT
        if byte in _FORM_BY_FIRST_BYTE:
            pending = bytes([byte])
        else:
            text += bytes([byte]) if byte < 0x80 else _REPLACEMENT
    return pending, text


class StreamDecoder:
    """Incremental decoder from token IDs to text. Incomplete characters are buffered until the next token."""

    def __init__(self, token_bytes: Mapping[int, bytes]):
        self._spellings = token_bytes
        self._unknown = max(token_bytes) + 1

    @cached_property
    def _machine(self) -> LazyTransducer:
        return LazyTransducer(b"", self._read_token)

    @cached_property
    def _leaves_nothing(self) -> np.ndarray:
        """Mask of tokens that end on a character boundary regardless of the preceding input."""
        token_bytes = (
            self._spellings.get(token, b"\xff") for token in range(self._unknown + 1)
        )
        return np.array(
            [
                data[0] not in _CONTINUATION_BYTES
                and not _decode_utf8_step(b"", data)[0]
                for data in token_bytes
            ]
        )

    def _read_token(self, pending: bytes, token: int) -> tuple[bytes, bytes]:
        if token == END:
            return b"", _REPLACEMENT if pending else b""
        return _decode_utf8_step(pending, self._spellings.get(token, b"\xff"))

    def stream(self, id_batches: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the characters completed by each batch of token IDs, then flush any incomplete character as U+FFFD."""
        state = self._machine.start
        for ids in chain(id_batches, [[END]]):
            state, text = self._machine.feed(state, ids)
            yield bytes(text).decode()

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to UTF-8 text."""
        batches = slice_batch(
            pa.record_batch({"ids": id_lists}), "ids", _DECODER_SLICE_BYTES
        )
        return pa.chunked_array(
            [self._decode_lanes(batch["ids"]) for batch in batches], pa.large_binary()
        ).combine_chunks()

    def _decode_lanes(self, id_lists: pa.Array) -> pa.Array:
        """Decode in independent lanes, starting a new lane wherever the state is guaranteed to be empty."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        symbols, offsets = _append_end_markers(
            ids, lengths_to_offsets(id_lists.value_lengths().to_numpy())
        )
        lane_offsets = np.flatnonzero(
            np.append(True, self._leaves_nothing[np.minimum(symbols, self._unknown)])
        )
        emitted = self._machine.run(symbols, lane_offsets)
        text_offsets = emitted.offsets.to_numpy()[
            np.searchsorted(lane_offsets, offsets)
        ]
        return to_binary_array(emitted.values.to_numpy().astype(np.uint8), text_offsets)


class ByteBpe:
    """Byte-level BPE encoder and decoder for one vocabulary. Each Python worker lazily builds its own transducers."""

    def __init__(self, merges: Merges):
        self.merges = merges

    @classmethod
    def load(cls, ranks_file: str) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which only needs to exist on the driver."""
        return cls(Merges.from_ranks(read_vocabulary_file(ranks_file)))

    def __reduce__(self):
        return ByteBpe, (self.merges,)

    @cached_property
    def _encoder(self) -> PieceEncoder:
        return PieceEncoder(self.merges, whole=self.merges.tokens)

    @cached_property
    def _decoder(self) -> StreamDecoder:
        return StreamDecoder(self.merges.spellings)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words = pc.if_else(
            pc.match_substring_regex(chunks, f"^ ?{LATIN_WORD}$"), chunks, None
        )
        return map_pieces(chunks, words, _split, self._encoder)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text in a batch."""
        return map_chunks(texts, self._encode_chunks)

    def encode(
        self,
        docs_df: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Tokenize each full text without a shuffle, returning the ``keep`` columns and the token ``ids``.

        Null and empty texts produce no IDs, and special-token strings are treated as ordinary text. Every input row
        produces one output row, including duplicates and rows with a null ID. ``ids`` replaces a ``keep`` column of
        the same name, and empty input returns no rows.
        """
        tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs_df,
            sanitised_text(text_col),
            keep,
            lambda texts: [tokenizer_bc.value.encode_texts(texts)],
            "ids array<int>",
            ENCODER_SLICE_BYTES,
        )

    def round_trip(
        self,
        docs_df: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``ids`` from :meth:`encode` and their ``text`` from :meth:`decode` in a single Python pass."""
        tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(self)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = tokenizer_bc.value.encode_texts(texts)
            return [ids, tokenizer_bc.value._decoder.decode_all(ids)]

        return map_texts(
            docs_df,
            sanitised_text(text_col),
            keep,
            encode_and_decode,
            "ids array<int>, text string",
            ENCODER_SLICE_BYTES,
        )

    def decode(
        self,
        encoded_df: DataFrame,
        ids_col: str = "ids",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Decode arrays of token IDs, returning the ``keep`` columns and ``text`` for each input row.

        A null or empty array decodes to an empty string. Null or unknown IDs and invalid UTF-8 become U+FFFD.
        """
        decoder_bc = encoded_df.sparkSession.sparkContext.broadcast(
            StreamDecoder(self.merges.spellings)
        )
        ids = coalesce(
            quoted_col(ids_col).cast("array<int>"), array().cast("array<int>")
        )
        return map_texts(
            encoded_df,
            ids,
            keep,
            lambda id_lists: [decoder_bc.value.decode_all(id_lists)],
            "text string",
        )
