"""BPE merge rules, exposed as a compatibility check between adjacent tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
This allows a text to be encoded or counted from left to right without applying merges to the text itself.
"""

import base64
import os
from collections.abc import Mapping, Sequence
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

# Sentinel for the position before the first token.
NO_TOKEN = -1

_NO_MERGE = (2**29, NO_TOKEN)
_PAIR_CACHE_SIZE = 2**17


def read_vocabulary_file(name: str) -> bytes:
    """Read a vocabulary file from an absolute path, or relative to the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


class Merges:
    """A BPE vocabulary and its merge rules.

    ``tokens`` and ``final_tokens`` map byte strings to token ids for non-final and final positions in a pre-token.
    ``rules`` maps a pair of adjacent ids to ``(rank, merged id)``. Lower ranks are merged first.
    """

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        final_tokens: Mapping[bytes, int],
        rules: Mapping[tuple[int, int], tuple[int, int]],
    ):
        if any(
            bytes([byte]) not in vocab
            for vocab in (tokens, final_tokens)
            for byte in range(256)
        ):
            raise ValueError(
                "The vocabulary must have a token for each of the 256 bytes."
            )
        self.tokens = tokens
        self.final_tokens = final_tokens
        self.rules = rules

    @classmethod
    def from_ranks(cls, contents: bytes) -> "Merges":
        """Parse lines of a base64-encoded token and its rank. Two tokens merge at the rank of their concatenation."""
        ranks = {
            base64.b64decode(line[0]): int(line[1])
            for line in map(bytes.split, contents.splitlines())
            if line
        }
        rules = {
            (ranks[token_bytes[:split]], ranks[token_bytes[split:]]): (rank, rank)
            for token_bytes, rank in ranks.items()
            for split in range(1, len(token_bytes))
            if token_bytes[:split] in ranks and token_bytes[split:] in ranks
        }
        return cls(ranks, ranks, rules)

    @classmethod
    def from_word_model(cls, model: Mapping) -> "Merges":
        """Parse the model section of a ``tokenizers`` file: byte-level BPE with an end-of-word suffix."""
        # This format stores printable Latin-1 bytes as is and maps all other bytes to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), start=0x100))
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        tokens, final_tokens = {}, {}
        for token_text, token in vocab.items():
            token_bytes = (
                token_text.removesuffix(suffix).translate(to_byte).encode("latin-1")
            )
            (final_tokens if token_text.endswith(suffix) else tokens)[
                token_bytes
            ] = token
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        return cls(tokens, final_tokens, rules)

    def __reduce__(self):
        return Merges, (self.tokens, self.final_tokens, self.rules)

    @cached_property
    def spellings(self) -> dict[int, bytes]:
        """Mapping from each token id to its bytes."""
        return {
            token: data
            for vocab in (self.tokens, self.final_tokens)
            for data, token in vocab.items()
        }

    @cached_property
    def beginnings(self) -> dict[bytes, bytes]:
        """Mapping from every non-empty token prefix to an interned copy of itself."""
        prefixes = (
            data[:end]
            for data in self.spellings.values()
            for end in range(1, len(data) + 1)
        )
        return {prefix: prefix for prefix in set(prefixes)}

    @cached_property
    def may_follow(self):
        """A cached predicate that checks whether re-encoding the bytes of two tokens yields the same two tokens."""
        # Use a shallow copy to avoid a reference cycle, so the tables are freed as soon as a worker drops this object.
        clone = Merges(self.tokens, self.final_tokens, self.rules)
        to_byte_tokens = cache(clone._single_bytes)

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(previous: int, token: int) -> bool:
            if previous == NO_TOKEN:
                return clone.merge(to_byte_tokens(token)) == [token]
            return clone.merge(to_byte_tokens(previous) + to_byte_tokens(token)) == [
                previous,
                token,
            ]

        return is_valid_pair

    def _single_bytes(self, token: int) -> list[int]:
        token_bytes = self.spellings[token]
        vocab = (
            self.tokens if self.tokens.get(token_bytes) == token else self.final_tokens
        )
        return [
            *(self.tokens[token_bytes[i : i + 1]] for i in range(len(token_bytes) - 1)),
            vocab[token_bytes[-1:]],
        ]

    def merge(self, tokens: Sequence[int]) -> list[int]:
        """Apply the merge rules to a short token sequence in rank order, breaking ties from left to right."""
        tokens, get_rule = [NO_TOKEN, *tokens, NO_TOKEN], self.rules.get
        candidates = [get_rule(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while (best := min(candidates)) is not _NO_MERGE:
            pos, merged = candidates.index(best), best[1]
            tokens[pos : pos + 2] = [merged]
            candidates[pos - 1 : pos + 2] = [
                get_rule(pair, _NO_MERGE)
                for pair in pairwise(tokens[pos - 1 : pos + 2])
            ]
        return tokens[1:-1]
