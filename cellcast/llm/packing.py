"""Bin packing of documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are split only when they exceed the sequence length. The pieces are hash-partitioned into shards of bounded
size, and each shard is packed independently. Each piece stores its token ids as a single binary value of little-endian
unsigned 32-bit integers.
"""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from cellcast.llm.arrays import to_binary_array, lengths_to_offsets, segment_positions
from cellcast.llm.byte_bpe import ENCODER_SLICE_BYTES
from cellcast.llm.execution import map_groups, map_texts, quoted_col, sanitised_text
from cellcast.llm.word_bpe import WordBpe
from cellcast.operators.lookups import Lookup, join_lookups

CAPACITY = 2048
SHARD_PIECES = 8192

_ID_BYTES = 4
_PIECE_FIELDS = "start long, length long, doc_tokens long, ids binary"
PIECE_SCHEMA = f"doc_id long, {_PIECE_FIELDS}, sequence_id long, offset long"

# Initial fraction of spare windows, and the rate at which the window count grows after an overflow.
_WINDOW_GROWTH_RATE = 0.004

# One bin (context window), stored as (total token load, piece indices).
Window = tuple[int, list[int]]


def partition_by_differencing(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition pieces of the given lengths into ``num_windows`` windows of near-equal load.

    Each piece starts in its own partition, with all other windows empty. The two partitions with the largest load
    spread are merged, pairing the fullest windows of one with the emptiest of the other, until one partition remains.
    Empty windows are not stored.
    """
    partitions = [
        (-length, piece, length, [(length, [piece])])
        for piece, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, first), (_, _, other_max_load, second) = heappop(
            partitions
        ), heappop(partitions)
        smaller, larger = sorted((first, second), key=len)
        overlap = max(0, len(smaller) + len(larger) - num_windows)
        asc, desc = [heappop(smaller) for _ in range(overlap)], [
            heappop(larger) for _ in range(overlap)
        ][::-1]
        merged = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(asc, desc, strict=True)]
        for window in smaller + merged:
            heappush(larger, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, larger))
    return partitions[0][3]


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign a window id to each piece, keeping the window count low without exceeding ``capacity``.

    Differencing starts near the lower bound on the window count. If a window overflows and rebalancing cannot fix it,
    differencing is retried with more windows.
    """
    order = np.argsort(lengths, kind="stable")
    partial_indices = order[lengths[order] < capacity]
    sorted_lengths = lengths[partial_indices]
    assignments = np.empty(len(partial_indices), np.int64)
    num_windows = math.floor(
        math.ceil(sorted_lengths.sum() / capacity) * (1 + _WINDOW_GROWTH_RATE)
    )
    while num_windows:
        for window_id, (_, members) in enumerate(
            partition_by_differencing(sorted_lengths.tolist(), num_windows)
        ):
            assignments[members] = window_id
        if _rebalance_windows(sorted_lengths, assignments, capacity):
            break
        num_windows += math.ceil(_WINDOW_GROWTH_RATE * num_windows)
    window_ids = num_windows + np.cumsum(lengths >= capacity) - 1
    window_ids[partial_indices] = assignments
    return window_ids


def _rebalance_windows(
    sorted_lengths: np.ndarray, assignments: np.ndarray, capacity: int
) -> bool:
    """Swap pieces in overfull windows for shorter ones while balance improves. Return whether all windows now fit."""
    loads = np.bincount(assignments, sorted_lengths).astype(np.int64)
    swapped = True
    while swapped:
        swapped, spread = False, np.ptp(loads)
        for window in np.flatnonzero(loads > capacity):
            members = np.flatnonzero(assignments == window)
            start, stop = np.searchsorted(
                sorted_lengths,
                [sorted_lengths[members] - spread, sorted_lengths[members]],
            )
            outgoing = np.repeat(members, stop - start)
            incoming = np.concatenate(list(map(np.arange, start, stop)))
            deltas = sorted_lengths[outgoing] - sorted_lengths[incoming]
            gains = deltas * (loads[window] - loads[assignments[incoming]] - deltas)
            if gains.max(initial=0) > 0:
                best, swapped = gains.argmax(), True
                other_window = assignments[incoming[best]]
                assignments[outgoing[best]], assignments[incoming[best]] = (
                    other_window,
                    window,
                )
                loads[window] -= deltas[best]
                loads[other_window] += deltas[best]
    return loads.max() <= capacity


def _split_into_pieces(ids: pa.Array, separator: int, capacity: int) -> pa.Array:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy().astype("<u4"), offsets[1:], separator)
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // capacity)
    starts = segment_positions(piece_counts) * capacity
    totals = np.repeat(doc_tokens, piece_counts)
    lengths = np.minimum(totals - starts, capacity)
    fields = [
        starts,
        lengths,
        totals,
        to_binary_array(tokens, lengths_to_offsets(lengths)),
    ]
    pieces = pa.StructArray.from_arrays(
        fields, ["start", "length", "doc_tokens", "ids"]
    )
    return pa.LargeListArray.from_arrays(lengths_to_offsets(piece_counts), pieces)


def _pack_shard(shard: pa.Table, num_shards: int, capacity: int) -> list:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "length")]
    )
    lengths = shard["length"].to_numpy()
    window_ids = assign_windows(lengths, capacity)
    offsets = pd.Series(lengths).groupby(window_ids).cumsum().to_numpy() - lengths
    piece_columns = [
        column.combine_chunks() for column in shard.drop_columns("shard").columns
    ]
    return [
        *piece_columns,
        window_ids * num_shards + shard["shard"].to_numpy(),
        offsets,
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer: WordBpe,
    separator: int,
    capacity: int = CAPACITY,
    shard_pieces: int = SHARD_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Each row holds the piece's ``ids``, its ``start`` within the document's ``doc_tokens`` tokens, and its ``offset``
    in the assigned sequence. Sequence ids are unique but not consecutive.

    The ``separator`` id is appended to every document, so null or empty text yields just that token. Long documents
    are split every ``capacity`` tokens, without truncation. Duplicate rows and rows with a null id are packed like any
    other, and pieces of equal length are ordered by id. Other columns are not read, and empty input yields no rows.
    """
    texts = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        sanitised_text(text_col).alias("text"),
    )
    # Texts rarely have more tokens than bytes, so byte length bounds the piece count without tokenizing twice.
    max_pieces = texts.agg(F.sum(octet_length("text") / capacity + 1)).first()[0] or 1
    num_shards = math.ceil(max_pieces / shard_pieces)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_split(batch: pa.Array) -> list[pa.Array]:
        return [
            _split_into_pieces(
                tokenizer_bc.value.encode_texts(batch), separator, capacity
            )
        ]

    encoded = map_texts(
        texts,
        col("text"),
        ["doc_id"],
        encode_and_split,
        f"pieces array<struct<{_PIECE_FIELDS}>>",
        ENCODER_SLICE_BYTES,
    )
    # Rows with the same id would hash to the same shard, so salt skewed ids with their input partition id.
    skewed_ids = Lookup.compute(
        texts.groupBy("doc_id").count().where(f"count > {shard_pieces // 8}"),
        ["doc_id"],
    )
    salt = when(col("count").isNotNull(), spark_partition_id())
    pieces = (
        join_lookups(encoded.select("doc_id", inline("pieces")), skewed_ids)
        .withColumn("shard", pmod(xxhash64("doc_id", "start", salt), lit(num_shards)))
        .drop("count")
    )
    return map_groups(
        pieces,
        ["shard"],
        lambda shard: _pack_shard(shard, num_shards, capacity),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, padding: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity``, ``n_tokens`` and ``pieces`` metadata."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    tokens = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn(
            "ids",
            rpad(
                tokens, capacity * _ID_BYTES, lit(padding.to_bytes(_ID_BYTES, "little"))
            ),
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )
