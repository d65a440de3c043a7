"""Lowercasing BPE tokenizer with end-of-word suffixes, loaded from a ``tokenizers`` file."""

import json
import re
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from cellcast.llm.arrays import map_chunks, map_pieces
from cellcast.llm.byte_bpe import LATIN_WORD, PieceEncoder
from cellcast.llm.merges import Merges, read_vocabulary_file

# The tokenizer file must specify this preprocessing: NFC normalisation and lowercasing, then splitting into
# contractions, runs of letters, single digits and runs of other non-whitespace characters.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

# Use the tokenizers library for these three steps, because Unicode versions differ between libraries.
normalise_nfc = normalizers.NFC().normalize_str
lower = normalizers.Lowercase().normalize_str
_find_words = pre_tokenizers.Split(
    Regex(WORD_PATTERN), "removed", invert=True
).pre_tokenize_str

# Fast path: for code points below the combining marks, all Unicode versions agree and NFC is a no-op, so the faster
# Python functions are safe to use.
_search_non_latin = re.compile(f"[^\\x00-{chr(0x24F)}]").search
_find_latin_words = regex.compile(WORD_PATTERN).findall


def split_words(text: str) -> list[str]:
    """Normalise the text and split it into words."""
    if _search_non_latin(text):
        return [word for word, _ in _find_words(lower(normalise_nfc(text)))]
    return _find_latin_words(text.lower())


class WordBpe:
    """A BPE tokenizer defined by its ``merges`` and ``specials``, a mapping from special token to id.

    Special tokens are matched against the raw text, before normalisation.
    """

    def __init__(self, merges: Merges, special_tokens: dict[str, int]):
        self.merges = merges
        self.specials = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.split_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    @classmethod
    def load(cls, tokenizer_file: str) -> "WordBpe":
        """Load a tokenizer from a ``.json`` file, raising ``ValueError`` if its configuration is unsupported."""
        spec = json.loads(read_vocabulary_file(tokenizer_file))
        normalizer_types = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        pre_tokenizer = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        end_of_word_suffix = spec["model"].get("end_of_word_suffix")
        if (
            normalizer_types != _NORMALIZERS
            or pre_tokenizer.get("pattern") != {"Regex": WORD_PATTERN}
            or not end_of_word_suffix
        ):
            raise ValueError(
                f"{tokenizer_file} is not a lower-casing BPE tokenizer with word ends."
            )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        if re.search(r"[\s,.]", "".join(special_tokens)):
            raise ValueError(
                f"The special tokens of {tokenizer_file} must not hold white space, commas or full stops."
            )
        return cls(Merges.from_word_model(spec["model"]), special_tokens)

    def __reduce__(self):
        return WordBpe, (self.merges, self.specials)

    @cached_property
    def _encoder(self) -> PieceEncoder:
        return PieceEncoder(
            self.merges,
            whole={
                token.encode(): token_id for token, token_id in self.specials.items()
            },
        )

    def _split(self, text: str) -> list[str]:
        parts = self.split_specials(text)
        if len(parts) == 1:
            return split_words(text)
        return [
            piece
            for part in parts
            for piece in ([part] if part in self.specials else split_words(part))
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        trimmed = pc.ascii_trim_whitespace(chunks)
        words = pc.utf8_lower(
            pc.if_else(
                pc.match_substring_regex(trimmed, f"^{LATIN_WORD}$"), trimmed, None
            )
        )
        return map_pieces(chunks, words, self._split, self._encoder)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, matching the ``tokenizers`` library with ``add_special_tokens=False``."""
        return map_chunks(texts, self._encode_chunks)
