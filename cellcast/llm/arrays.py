"""Vectorized operations on strings and ragged arrays that avoid per-word Python overhead in the operators."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

INT_LISTS = pa.large_list(pa.int32())


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators, and workers outlive an operator."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: ``codes`` index ``vocabulary``, and ``lengths`` count the words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        flat_parts = parts.flatten()
        is_word = pc.binary_length(flat_parts).to_numpy() > 0
        encoded = flat_parts.filter(is_word).dictionary_encode()
        lengths = np.diff(lengths_to_offsets(is_word)[parts.offsets.to_numpy()])
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def to_int_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an array of int32 lists by splitting ``values`` at ``offsets``."""
    return pa.LargeListArray.from_arrays(offsets, pa.array(values, pa.int32()))


def concat_list_groups(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of lists delimited by ``offsets`` into a single list."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def map_chunks(texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Split texts into chunks, encode each distinct chunk as a list, and concatenate the lists for each text.

    A chunk is usually a word with its leading whitespace. Texts are split only where no supported tokenizer merges:
    before whitespace that follows a visible character, before a space that precedes one, and before a comma or period
    that follows a lowercase letter.
    """
    chunks, offsets = _split_into_chunks(texts)
    release_memory()
    return concat_list_groups(
        encode_fn(chunks.dictionary.cast(pa.large_string())).take(chunks.indices),
        offsets,
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = raw_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == 0x0A))[1:]
    is_boundary[1:-1] |= ((data >= ord("a")) & (data <= ord("z")))[:-1] & (
        (data == ord(",")) | (data == ord("."))
    )[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def map_pieces(
    texts: pa.Array,
    single_pieces: pa.Array,
    split_fn: Callable[[str], list[str]],
    encode_fn: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Like :func:`map_chunks`, but use each text's ``single_pieces`` entry, falling back to ``split_fn`` if null."""
    needs_split = single_pieces.is_null().to_numpy(zero_copy_only=False)
    pieces = []
    split_offsets = [0]
    for text in texts.filter(needs_split).to_numpy(zero_copy_only=False):
        pieces += split_fn(text)
        split_offsets.append(len(pieces))
    encoded = pa.concat_arrays(
        [pa.array(pieces, texts.type), single_pieces.drop_null()]
    ).dictionary_encode()
    offsets = np.append(
        split_offsets[:-1], np.arange(len(pieces), len(encoded) + 1)
    ).astype(np.int64)
    indices = (
        np.where(
            needs_split,
            np.cumsum(needs_split),
            needs_split.sum() + np.cumsum(~needs_split),
        )
        - 1
    )
    return concat_list_groups(
        encode_fn(encoded.dictionary).take(encoded.indices), offsets
    ).take(indices)


def replace_lists(
    lists: pa.Array, mask: np.ndarray, replacements: pa.Array
) -> pa.Array:
    """Replace the lists selected by ``mask`` with ``replacements``."""
    indices = np.arange(len(lists))
    indices[mask] = len(lists) + np.arange(len(replacements))
    return pa.concat_arrays([lists, replacements]).take(indices)
