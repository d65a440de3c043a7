"""Exact token counts for every prefix of a text, computed by dynamic programming.

Removing the last token of a BPE encoding leaves the encoding of the preceding bytes. So within a word,

    count[i] = count[j] + 1,

where bytes j to i form the unique token that may follow ``last[j]``, the last token at j. The state only needs a small
window of cells: the positions j from which a token can still be completed. The same windows recur throughout a corpus,
so transitions between them are memoised.

Truncating a text can change its final tokens, so prefix counts cannot be read off the encoding of the full text, and a
longer prefix may have fewer tokens than a shorter one.
"""

import unicodedata
from collections.abc import Sequence
from functools import cached_property, lru_cache, partial
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from cellcast.llm.arrays import (
    INT_LISTS,
    to_int_list_array,
    map_chunks,
    lengths_to_offsets,
    replace_lists,
)
from cellcast.llm.byte_bpe import ENCODER_SLICE_BYTES
from cellcast.llm.execution import map_texts, sanitised_text
from cellcast.llm.machines import LazyTransducer
from cellcast.llm.merges import NO_TOKEN
from cellcast.llm.word_bpe import (
    CONTRACTIONS,
    WordBpe,
    normalise_nfc,
    lower,
    split_words,
)

TABLE = "prefix_tokens"

# Each cell is (bytes since its position, last token at that position, token count relative to the current prefix).
_Window = tuple[tuple[bytes, int, int], ...]
_INITIAL_WINDOW: _Window = ((b"", NO_TOKEN, 0),)


class _PrefixState(NamedTuple):
    """Transducer state: the current word's ``window`` and the character class that ``extends`` the word.

    ``quoted`` is a partially matched contraction, from its apostrophe on. ``quoted_tokens`` counts the tokens it added.
    """

    window: _Window = _INITIAL_WINDOW
    extends: str | None = None
    quoted: str = ""
    quoted_tokens: int = 0


@lru_cache(2**16)
def _normalise_code_point(code_point: int) -> list[tuple[str, str]]:
    return [(char, _classify_char(char)) for char in lower(chr(code_point))]


def _classify_char(char: str) -> str:
    if not split_words(char):
        return "space"
    if len(split_words(f"!{char}")) == 1:
        return "other"
    return "letter" if len(split_words(f"q{char}")) == 1 else "digit"


class PrefixCounter:
    """Computes prefix token counts for a tokenizer."""

    def __init__(self, tokenizer: WordBpe):
        self.tokenizer = tokenizer

    def __reduce__(self):
        return PrefixCounter, (self.tokenizer,)

    @cached_property
    def _steps(self) -> LazyTransducer:
        return LazyTransducer(tuple(_PrefixState()), self._read_character)

    def _last_token(self, window: Sequence, vocab: dict[bytes, int]) -> tuple[int, int]:
        """Evaluate the recurrence, returning the token that ends at the current position and the count including it."""
        for suffix, previous, count in window:
            token = vocab.get(suffix)
            if token is not None and self.tokenizer.merges.may_follow(previous, token):
                return token, count + 1
        raise ValueError("The merges of this vocabulary do not produce its tokens.")

    def _extend(self, window: _Window, text: str) -> tuple[_Window, int]:
        """Append ``text`` to the current word. Return the new window and the count delta if the word ends there."""
        merges = self.tokenizer.merges
        for byte in text.encode():
            next_byte, get_prefix = bytes([byte]), merges.beginnings.get
            window = [
                (extended, last, n)
                for suffix, last, n in window
                if (extended := get_prefix(suffix + next_byte))
            ]
            window.append((b"", *self._last_token(window, merges.tokens)))
        _, delta = self._last_token(window, merges.final_tokens)
        return (
            tuple([(suffix, last, count - delta) for suffix, last, count in window]),
            delta,
        )

    def _read_character(
        self, raw_state: tuple, code_point: int
    ) -> tuple[tuple, tuple[int]]:
        state, total_delta = _PrefixState(*raw_state), 0
        for char, char_class in _normalise_code_point(code_point):
            candidate = state.quoted + char
            if char_class == "space":
                state, delta = _PrefixState(), 0
            elif candidate in CONTRACTIONS:
                state, delta = (
                    _PrefixState(),
                    self._extend(_INITIAL_WINDOW, candidate)[1] - state.quoted_tokens,
                )
            else:
                continues_word = char_class == state.extends
                window, delta = self._extend(
                    state.window if continues_word else _INITIAL_WINDOW, char
                )
                if state.quoted and any(
                    contraction.startswith(candidate) for contraction in CONTRACTIONS
                ):
                    state = _PrefixState(
                        window, char_class, candidate, state.quoted_tokens + delta
                    )
                elif char == "'" and not continues_word:
                    state = _PrefixState(window, char_class, char, delta)
                else:
                    state = (
                        _PrefixState()
                        if char_class == "digit"
                        else _PrefixState(window, char_class)
                    )
            total_delta += delta
        return tuple(state), (total_delta,)

    def _changes(self, chunks: pa.Array) -> pa.Array:
        """Return the token count delta for each character of each chunk."""
        texts = chunks.to_numpy(zero_copy_only=False)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        deltas = self._steps.run(
            code_points, lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        )
        slow_path = ~np.fromiter(
            map(partial(unicodedata.is_normalized, "NFC"), texts), bool
        )
        for special in self.tokenizer.specials:
            slow_path |= pc.match_substring(chunks, special).to_numpy(
                zero_copy_only=False
            )
        return replace_lists(
            deltas,
            slow_path,
            pa.array(map(self._rewritten_changes, texts[slow_path]), INT_LISTS),
        )

    def _rewritten_changes(self, text: str) -> list[int]:
        """Return the deltas for a chunk where NFC normalisation or a special token can alter earlier characters."""
        parts = self.tokenizer.split_specials(text)
        deltas = []
        for ordinary, special in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            # A special token counts as ordinary text until its last character collapses it into a single token.
            part_deltas = self._ordinary_changes(ordinary + special[:-1])
            deltas += (
                [*part_deltas, 1 - sum(part_deltas[len(ordinary) :])]
                if special
                else part_deltas
            )
        return deltas

    def _ordinary_changes(self, text: str) -> list[int]:
        # A combining mark can alter everything since the last base character, so recount that cluster at each step.
        checkpoint = state = self._steps.start
        deltas, cluster, cluster_tokens = [], "", 0
        for char in text:
            is_base = unicodedata.combining(unicodedata.normalize("NFD", char)[0]) == 0
            if is_base and normalise_nfc(cluster + char) == cluster + normalise_nfc(
                char
            ):
                checkpoint, cluster, cluster_tokens = state, "", 0
            cluster = normalise_nfc(cluster + char)
            state, cluster_deltas = self._steps.feed(checkpoint, map(ord, cluster))
            deltas.append(sum(cluster_deltas) - cluster_tokens)
            cluster_tokens += deltas[-1]
        return deltas

    def tables(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the token counts of its prefixes of 1, 2, 3... code points."""
        delta_lists = map_chunks(
            texts, lambda chunks: self._changes(chunks).cast(pa.large_list(pa.int16()))
        )
        deltas = delta_lists.values.to_numpy()
        offsets = delta_lists.offsets.to_numpy()
        counts = np.empty(len(deltas), np.int32)
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            np.cumsum(deltas[start:stop], dtype=np.int32, out=counts[start:stop])
        return to_int_list_array(counts, offsets)


def count_prefixes(
    docs: DataFrame,
    tokenizer: WordBpe,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``prefix_tokens``, where element n is the token count of the first n code points.

    No shuffle is required. Each input row yields one output row, including duplicates and rows with a null id, so empty
    input yields no rows. Null or empty text yields an empty array, and long texts are never truncated. The array
    replaces any ``keep`` column of the same name. The column helpers below use it without tokenizing again.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(PrefixCounter(tokenizer))
    ddl = f"{TABLE} array<int>"
    return map_texts(
        docs,
        sanitised_text(text_col),
        keep,
        lambda t: [counter_bc.value.tables(t)],
        ddl,
        ENCODER_SLICE_BYTES,
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(size(TABLE))


def tokens_in_prefix(prefix_length: Column | int) -> Column:
    """Return the token count of the first ``prefix_length`` code points, or of the full text if it is shorter."""
    return coalesce(
        get(TABLE, least(lit(prefix_length), size(TABLE)).cast("int") - 1), lit(0)
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        TABLE, lambda count, position: when(count <= budget, position + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def truncated(budget: Column | int, text_col: str = "text") -> Column:
    """Return the longest prefix with at most ``budget`` tokens. ``text_col`` must be one of the ``keep`` columns."""
    return left(sanitised_text(text_col), longest_prefix_within(budget))
