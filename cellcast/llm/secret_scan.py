"""Secret detection using three regex patterns, plus a conditional random field (CRF) for secrets they cannot match.

The CRF assigns a BIO (begin, inside, outside) tag to every token. Its features are the token's shape, the
surrounding words and punctuation, and the inferred file type.
"""

import math
import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from cellcast.llm.arrays import lengths_to_offsets, segment_ids, raw_bytes
from cellcast.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from cellcast.llm.execution import map_texts, sanitised_text
from cellcast.llm.secret_examples import inject_synthetic_secrets

TAGGED = "tagged"

# Maps each kind of secret to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
_KINDS = [*PATTERNS, TAGGED]

# Each byte class gets one bit. Tokens are runs of the first six classes, and gaps are runs of the rest.
_TOKEN_CLASSES = (
    "abcdef",
    string.ascii_lowercase,
    "ABCDEF",
    string.ascii_uppercase,
    string.digits,
)
_TOKEN_CLASSES += ("".join(map(chr, range(128, 256))),)
_GAP_CLASSES = (
    "_-+",
    "./",
    "=:",
    " \t",
    "\r\n",
    "\"'`",
    "@",
    "".join(map(chr, range(128))),
)
_CHAR_CLASSES = _TOKEN_CLASSES + _GAP_CLASSES
_BYTE_TO_CLASS_BIT = np.array(
    [
        next(1 << i for i, c in enumerate(_CHAR_CLASSES) if chr(b) in c)
        for b in range(256)
    ],
    np.uint16,
)
_JOINING_GAPS = 0b11
_ASSIGNING_GAP = 0b100
_LINE_GAP = 0b10000

# Coarser classes that merge hex and non-hex letters: lowercase, uppercase, digits and non-ASCII.
_BROAD_CLASSES = np.array(
    [bool(m & 3) | bool(m & 12) << 1 | (m >> 4) << 2 for m in range(64)], np.uint8
)
_BYTE_TO_BROAD_CLASS = _BROAD_CLASSES[_BYTE_TO_CLASS_BIT % 64]

_LENGTH_TO_BUCKET = np.searchsorted(
    [2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48], np.arange(49), side="right"
)
_VOCABULARY_WORDS = 1000
_TEMPLATES, _TEMPLATE_SIZE = 14, 2048
_EXCERPT_CHARS = 200
_SLICE_BYTES = 2**20


class Span(NamedTuple):
    """The kind and code point offsets of a detected secret. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern, skipping secrets below the minimum length.

    A span covers only the secret. With ``whole_matches``, it also covers the key that the secret is assigned to.
    """
    return [
        Span(kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


class Tokens:
    """The tokens of a batch of texts, stored as byte ranges into the newline-joined texts."""

    def __init__(self, texts: pa.Array):
        data, offsets = raw_bytes(texts)
        self.data = np.insert(data, offsets, ord("\n"))
        self.text_starts = offsets + np.arange(1, len(offsets) + 1)
        class_bits = _BYTE_TO_CLASS_BIT[self.data]
        in_token = class_bits < 1 << len(_TOKEN_CLASSES)
        boundaries = np.flatnonzero(np.append(True, in_token[1:] != in_token[:-1]))
        self.starts = boundaries[1::2]
        self.ends = boundaries[2::2]
        self.lengths = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = segment_ids(self.lengths)

        class_masks = np.bitwise_or.reduceat(class_bits, boundaries).astype(np.int32)
        self.classes = class_masks[1::2]
        gaps = class_masks[::2] >> len(_TOKEN_CLASSES)
        self.gaps_before = self._beside(gaps[1:], -1, _LINE_GAP)
        self.gaps_after = self._beside(gaps[:-1], 1, _LINE_GAP)

    def _beside(
        self, values: np.ndarray, distance: int, fill_value: int = 0
    ) -> np.ndarray:
        """Return the value ``distance`` tokens ahead (behind if negative), or ``fill_value`` past a text boundary."""
        shifted = np.roll(values, -distance)
        offsets = lengths_to_offsets(self.lengths)
        for step in range(abs(distance)):
            shifted[
                (offsets[1:] - 1 - step if distance > 0 else offsets[:-1] + step)[
                    self.lengths > step
                ]
            ] = fill_value
        return shifted

    def words(self) -> np.ndarray:
        """Pack each token's last eight bytes, lowercased, into an integer, so ``dbPassword`` matches ``password``."""
        padded = np.append(np.zeros(8, np.uint8), self.data | 0x20)
        suffixes = np.ndarray(len(self.data), "<u8", padded, strides=1)[self.ends]
        return suffixes >> (8 * np.maximum(8 - (self.ends - self.starts), 0)).view(
            np.uint64
        )

    def _file_kinds(self, has_digit: np.ndarray) -> np.ndarray:
        """Return a file type code per token, based on the density of assignments, newlines and digits in its text.

        These densities distinguish config files, code, tables and prose.
        """
        kinds = 0
        for flags in (
            self.gaps_before & _ASSIGNING_GAP,
            self.gaps_before & _LINE_GAP,
            has_digit,
        ):
            densities = np.bincount(
                self.owners[flags > 0], minlength=len(self.lengths)
            ) / np.maximum(self.lengths, 1)
            kinds = 3 * kinds + np.searchsorted([0.08, 0.25], densities)
        return kinds[self.owners]

    def features(self, vocabulary: pd.Index) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature indices for each feature template."""
        sizes = self.ends - self.starts
        byte_classes = _BYTE_TO_BROAD_CLASS[self.data]
        transitions = np.flatnonzero(
            (byte_classes[1:] != byte_classes[:-1])
            & (byte_classes[1:] * byte_classes[:-1] > 0)
        )
        transition_rate = np.minimum(
            6
            * np.bincount(np.searchsorted(self.ends, transitions), minlength=len(sizes))
            // sizes,
            3,
        )
        length_bucket = _LENGTH_TO_BUCKET[np.minimum(sizes, len(_LENGTH_TO_BUCKET) - 1)]
        broad_classes = _BROAD_CLASSES[self.classes]
        shape = 1 + ((length_bucket // 2) * 4 + transition_rate) * 16 + broad_classes
        word_ids = 1 + vocabulary.get_indexer(self.words())
        joined_before = self.gaps_before <= _JOINING_GAPS
        joined_after = self.gaps_after <= _JOINING_GAPS
        templates = (
            length_bucket * 64 + self.classes,
            shape,
            2 * self._beside(shape, -1) + joined_before,
            2 * self._beside(shape, 1) + joined_after,
            2 * self._beside(shape, 2) + (joined_after & self._beside(joined_after, 1)),
            2 * word_ids + joined_after,
            2 * self._beside(word_ids, -1) + (self.gaps_before & _ASSIGNING_GAP > 0),
            self._beside(word_ids, -2),
            self._beside(word_ids, -3),
            self._beside(word_ids, 1),
            self.gaps_before,
            self.gaps_after,
            self._beside(self.gaps_before, -1),
            16 * self._file_kinds(broad_classes & 0b100) + broad_classes,
        )
        for template_idx, values in zip(range(_TEMPLATES), templates, strict=True):
            yield values + template_idx * _TEMPLATE_SIZE

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets within the batch to code point offsets within each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

    def tags(self, spans: Sequence[Sequence[tuple[int, int]]]) -> np.ndarray:
        """Encode each text's spans as BIO tags. Later spans override earlier ones."""
        starts, ends = (
            self.code_points(self.owners, positions)
            for positions in (self.starts, self.ends)
        )
        tags = np.full(len(starts), OUTSIDE)
        offsets = lengths_to_offsets(self.lengths)
        for first, stop, text_spans in zip(offsets, offsets[1:], spans, strict=False):
            for start, end in text_spans:
                covered = first + np.flatnonzero(
                    (starts[first:stop] < end) & (ends[first:stop] > start)
                )
                tags[covered], tags[covered[:1]] = INSIDE, BEGIN
        return tags

    def spans(self, tags: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Decode BIO tags into (text index, span) pairs."""
        tagged = np.flatnonzero(tags != OUTSIDE)
        is_span_start = (tags[tagged] == BEGIN) | (
            np.diff(tagged + self.owners[tagged], prepend=-2) > 1
        )
        first_tokens = tagged[is_span_start]
        last_tokens = tagged[np.roll(is_span_start, -1)]
        text_indices = self.owners[first_tokens]
        starts, ends = self.code_points(
            text_indices, np.array([self.starts[first_tokens], self.ends[last_tokens]])
        ).tolist()
        return zip(
            text_indices, map(Span, [TAGGED] * len(starts), starts, ends), strict=True
        )


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets using the regex patterns, a fitted CRF (``field``) and its ``vocabulary``."""

    field: ChainCrf
    vocabulary: pd.Index

    @classmethod
    def from_examples(
        cls, examples: Sequence[tuple[str, Sequence[tuple[int, int]]]], seed: int = 42
    ):
        """Fit on texts labelled with each secret's start and end. Regex matches are also labelled as secrets."""
        tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
        tags = tokens.tags(
            [
                [*(span[1:] for span in find_pattern_spans(text)), *spans]
                for text, spans in examples
            ]
        )
        words, counts = np.unique(tokens.words(), return_counts=True)
        vocabulary = pd.Index(
            words[
                np.argsort(-counts, kind="stable")[
                    : min(_VOCABULARY_WORDS, sum(counts > 4))
                ]
            ]
        )
        features = np.array(list(tokens.features(vocabulary)))
        num_features = _TEMPLATES * _TEMPLATE_SIZE
        return cls(
            ChainCrf.fit(
                features,
                tags,
                tokens.lengths,
                num_features,
                np.random.default_rng(seed),
            ),
            vocabulary,
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_texts: int = 5000,
        text_col: str = "text",
        seed: int = 42,
    ) -> "SecretScanner":
        """Fit on ``sample_texts`` hash-sampled corpus excerpts injected with synthetic secrets.

        The excerpts provide corpus-specific negative examples. If ``docs`` is empty, only synthetic text is used.
        """
        text = sanitised_text(text_col)
        doc_count = max(docs.count(), 1)
        excerpts_per_doc = math.ceil(sample_texts / doc_count)
        max_start = greatest(length(text) - _EXCERPT_CHARS, lit(1))

        def sample_excerpt(excerpt_idx: Column) -> Column:
            sample_hash = xxhash64(text, excerpt_idx)
            start = 1 + pmod(sample_hash, max_start).cast("int")
            return struct(
                sample_hash.alias("draw"),
                substring(text, start, _EXCERPT_CHARS).alias("excerpt"),
            )

        sampled_df = docs.where(
            xxhash64(text) / 2.0**64 + 0.5 < 2 * sample_texts / doc_count
        )
        excerpts_df = sampled_df.select(
            inline(transform(sequence(lit(1), lit(excerpts_per_doc)), sample_excerpt))
        ).distinct()
        excerpts = [
            row.excerpt
            for row in excerpts_df.orderBy("draw").limit(sample_texts).collect()
        ] or [""]
        rng = random.Random(seed)
        return cls.from_examples(
            [
                inject_synthetic_secrets(excerpts[i % len(excerpts)], rng)
                for i in range(sample_texts)
            ],
            seed,
        )

    def find(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Return each text's spans, sorted by start then kind. See :func:`find_pattern_spans` for ``whole_matches``."""
        spans_by_text = [[] for _ in range(len(texts))]
        combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, combined_pattern)
        ):
            spans_by_text[text_idx] += find_pattern_spans(
                texts[text_idx].as_py(), whole_matches
            )
        tokens = Tokens(texts)
        tags = self.field.decode(
            self.field.scores(tokens.features(self.vocabulary)), tokens.lengths
        )
        for text_idx, span in tokens.spans(tags):
            spans_by_text[text_idx].append(span)
        return [
            sorted(spans, key=lambda span: (span.start, _KINDS.index(span.kind)))
            for spans in spans_by_text
        ]

    def scan(
        self,
        docs: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
        whole_matches: bool = False,
    ) -> DataFrame:
        """Scan each full text and return the ``keep`` columns plus ``spans``, without a shuffle.

        Spans of different kinds may overlap. Null and empty texts have no spans. Each input row produces one output
        row, including duplicates and rows with a null id, so empty input gives an empty result. If ``keep`` includes
        a ``spans`` column, it is overwritten.
        """
        schema = "spans array<struct<kind string, start long, end long>>"
        text = sanitised_text(text_col)
        return map_texts(
            docs,
            text,
            keep,
            lambda texts: [self.find(texts, whole_matches)],
            schema,
            _SLICE_BYTES,
        )

    def redact(
        self,
        docs: DataFrame,
        placeholder: str = "[SECRET]",
        text_col: str = "text",
        length_col: str | None = None,
    ) -> DataFrame:
        """Replace each secret with ``placeholder`` and update ``length_col``, if present, with the new text length.

        All rows and columns are preserved. Rows without secrets, including those with null text, are unchanged.
        """

        def redact_batch(texts: pa.Array) -> list[list[str | None]]:
            texts_with_spans = zip(texts, self.find(texts), strict=True)
            return [
                [
                    _mask_spans(text.as_py(), spans, placeholder) if spans else None
                    for text, spans in texts_with_spans
                ]
            ]

        wrapped_df = docs.select(
            sanitised_text(text_col).alias("text"), struct("*").alias("row")
        )
        redacted_df = map_texts(
            wrapped_df,
            col("text"),
            ["row"],
            redact_batch,
            "masked string",
            _SLICE_BYTES,
        )
        columns = {name: col("row")[name] for name in docs.columns}
        columns[text_col] = coalesce("masked", columns[text_col])
        if length_col in columns:
            columns[length_col] = coalesce(length("masked"), columns[length_col])
        return redacted_df.select(
            *(column.alias(name) for name, column in columns.items())
        )


def _mask_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
