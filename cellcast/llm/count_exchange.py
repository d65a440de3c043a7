"""Aggregate counts of hashed keys across all blocks of a corpus, and send each block the totals for its own keys.

Keys are shuffled as compressed sorted lists rather than as individual rows. Each block range-partitions its list, and
each range is aggregated over a bounded number of blocks at a time. With more blocks this becomes a tree aggregation:
the partial sums form new lists, which are split into finer ranges and aggregated in the same way. Responses propagate
back down the same tree. Every task therefore holds about one block's worth of keys regardless of corpus size, and a
key that appears in every block causes no skew.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from cellcast.llm.execution import map_cogroups, map_groups

FAN_IN = 256

# ``kind`` identifies the key space, and ``span`` is the bit prefix shared by all keys in the list.
COUNT_LIST_SCHEMA = "sender long, kind int, span long, keys binary, counts binary"

# ``elsewhere`` holds each key's count from all other senders. Summing ``seen`` over all responses gives the number of
# distinct keys with a positive total.
RESPONSE_SCHEMA = "sender long, kind int, span long, elsewhere binary, seen long"


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers one byte plane at a time, so that unused bytes take almost no space."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack`."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<u8")
    )


def span_bits(num_senders: int, fan_in: int) -> int:
    """Return the number of prefix bits needed to split a list into one key range per sender in an aggregation."""
    return max(1, math.ceil(math.log2(min(max(num_senders, 1), fan_in))))


def partition_counts(
    sender: int, kind: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> list:
    """Partition sorted distinct keys and their counts into ``COUNT_LIST_SCHEMA`` rows, one per ``bits``-bit prefix."""
    spans = (keys >> np.uint64(64 - bits)).view(np.int64)
    starts = np.flatnonzero(np.diff(spans, prepend=-1))
    packed_deltas = [
        pack(np.diff(part, prepend=np.uint64(0))) for part in np.split(keys, starts)[1:]
    ]
    packed_counts = [pack(part) for part in np.split(counts, starts)[1:]]
    return [
        [sender] * len(starts),
        [kind] * len(starts),
        spans[starts],
        packed_deltas,
        packed_counts,
    ]


def decode_remote_counts(answers: pa.Table) -> np.ndarray:
    """Decode the responses for one list's key ranges into each key's count from all other senders."""
    return np.concatenate(
        [np.empty(0, np.uint64), *_unpack_column(answers.sort_by("span"), "elsewhere")]
    )


def _unpack_column(table: pa.Table, column: str) -> Iterator[np.ndarray]:
    return map(unpack, table[column].to_pylist())


class _MergedCounts:
    """Several count lists merged into distinct ``keys`` and their ``totals``."""

    def __init__(self, lists: pa.Table):
        self.lists = lists
        self.counts = list(_unpack_column(lists, "counts"))
        all_keys = np.concatenate(
            [np.cumsum(deltas) for deltas in _unpack_column(lists, "keys")]
        )
        self.keys, self.which = np.unique(all_keys, return_inverse=True)
        self.totals = np.bincount(self.which, np.concatenate(self.counts)).astype(
            np.uint64
        )

    def answer(self, totals: np.ndarray, num_distinct: int) -> list:
        """Build ``RESPONSE_SCHEMA`` rows from each key's total across all senders."""
        totals_by_list = np.split(
            totals[self.which],
            np.cumsum([len(local_counts) for local_counts in self.counts])[:-1],
        )
        remote_counts = [
            pack(list_totals - local_counts)
            for list_totals, local_counts in zip(
                totals_by_list, self.counts, strict=True
            )
        ]
        routing_columns = [
            self.lists[name].to_numpy() for name in ("sender", "kind", "span")
        ]
        return [
            *routing_columns,
            remote_counts,
            [num_distinct] + [0] * (len(remote_counts) - 1),
        ]


def _aggregate_and_respond(lists: pa.Table) -> list:
    merged = _MergedCounts(lists)
    return merged.answer(merged.totals, np.count_nonzero(merged.totals))


def _aggregate_partial_counts(lists: pa.Table, bits: int) -> list:
    merged = _MergedCounts(lists)
    return partition_counts(
        lists["hub"][0].as_py(),
        lists["kind"][0].as_py(),
        merged.keys,
        merged.totals,
        bits,
    )


def _propagate_responses(lists: pa.Table, answers: pa.Table) -> list:
    merged = _MergedCounts(lists)
    return merged.answer(
        merged.totals + decode_remote_counts(answers), answers["seen"].to_numpy().sum()
    )


def exchange_counts(
    lists: DataFrame, num_senders: int, fan_in: int = FAN_IN, used_bits: int = 0
) -> DataFrame:
    """Aggregate counts across ``num_senders`` senders and return one response per list.

    ``lists`` must already be partitioned on a key prefix of ``used_bits`` plus :func:`span_bits` bits.
    """
    if num_senders <= fan_in:
        return map_groups(
            lists, ["kind", "span"], _aggregate_and_respond, RESPONSE_SCHEMA
        )
    num_hubs = math.ceil(num_senders / fan_in)
    group_keys = ["hub", "kind", "hub_span"]
    used_bits = used_bits + span_bits(num_senders, fan_in)
    extra_bits = span_bits(num_hubs, fan_in)
    lists = lists.withColumns(
        {"hub": pmod(xxhash64("sender"), lit(num_hubs)), "hub_span": col("span")}
    )
    partial_counts = map_groups(
        lists,
        group_keys,
        partial(_aggregate_partial_counts, bits=used_bits + extra_bits),
        COUNT_LIST_SCHEMA,
    )
    responses = exchange_counts(partial_counts, num_hubs, fan_in, used_bits)
    responses = responses.withColumns(
        {"hub": col("sender"), "hub_span": shiftright("span", extra_bits)}
    )
    return map_cogroups(
        lists, responses, group_keys, _propagate_responses, RESPONSE_SCHEMA
    )
