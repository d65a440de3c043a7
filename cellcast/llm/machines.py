"""Deterministic finite-state transducers whose states and arcs are built lazily, on first use."""

import marshal
from array import array
from collections.abc import Callable, Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from cellcast.llm.arrays import (
    INT_LISTS,
    to_int_list_array,
    lengths_to_offsets,
    concat_list_groups,
)

# Inputs up to this length are vectorised, one chunk of symbols at a time. Longer inputs are processed sequentially.
_MAX_LANE_LENGTH = 256
_CHUNK_SYMBOLS = 2**18

_HASH_MULTIPLIER = 0x9E3779B1
_SLOTS_PER_ENTRY = 2


class _StateTable:
    """Assigns ids to at most ``capacity`` states, serialised into one buffer to avoid an object per state."""

    def __init__(self, capacity: int):
        self._packed = bytearray()
        self._offsets = array("q", [0])
        self._slots = array("i", [-1]) * (_SLOTS_PER_ENTRY * capacity)

    def __getitem__(self, number: int) -> Hashable:
        return marshal.loads(
            self._packed[self._offsets[number] : self._offsets[number + 1]]
        )

    def number(self, state: Hashable) -> int:
        """Return the id of a state, inserting the state if it is new."""
        packed, slots = (
            marshal.dumps(state, 2),
            self._slots,
        )  # Later versions may serialise equal values differently.
        slot = hash(packed) % len(slots)
        # Serialised states are prefix-free, so a prefix match implies equality.
        while (state_id := slots[slot]) >= 0 and not self._packed.startswith(
            packed, self._offsets[state_id]
        ):
            slot -= 1
        if state_id < 0:
            state_id = slots[slot] = len(self._offsets) - 1
            self._packed += packed
            self._offsets.append(len(self._packed))
        return state_id


class LazyTransducer:
    """A transducer defined by ``transition``, which maps a state and a symbol to the next state and its outputs.

    Symbols are integers from 0 to 2**31, and outputs are also integers. States are plain tuples, strings and numbers,
    stored serialised. At ``max_arcs`` arcs the cache is cleared and rebuilt, which does not affect results.

    An arc's key packs the state id into its high 32 bits and the symbol into its low 32 bits. Arcs are stored in an
    open-addressing hash table with downward linear probing.
    """

    def __init__(
        self,
        start: Hashable,
        transition: Callable[[Hashable, int], tuple[Hashable, Sequence[int]]],
        max_arcs: int = 500_000,
    ):
        self.start = start
        self._step = transition
        self._max_arcs = max_arcs
        self._forget()

    def _forget(self) -> None:
        # The arc limit is checked between chunks, so reserve capacity for one extra chunk.
        capacity = self._max_arcs + _CHUNK_SYMBOLS + _MAX_LANE_LENGTH
        self._states = _StateTable(capacity)
        self._states.number(self.start)
        # Arc 0 is a sentinel that marks empty slots and matches no key.
        self._keys, self._targets = array("q", [-1]), array("q", [0])
        self._outputs, self._output_offsets = array("i"), array("q", [0, 0])
        self._slots = array("i", [0]) * (_SLOTS_PER_ENTRY * capacity + 1)

    @property
    def arc_count(self) -> int:
        """The number of arcs built so far."""
        return len(self._keys) - 1

    def _slot(self, key: int | np.ndarray) -> int | np.ndarray:
        return (
            (key >> 32 ^ (key & 0xFFFFFFFF) * _HASH_MULTIPLIER)
            % 2**31
            * _HASH_MULTIPLIER
            // 2**16
            % len(self._slots)
        )

    def _arc(self, key: int, slot: int) -> int:
        """Return the arc for a key, probing from ``slot`` and building the arc if it is missing."""
        while (arc := self._slots[slot]) and self._keys[arc] != key:
            slot -= 1
        if not arc:
            target, output = self._step(self._states[key >> 32], key & 0xFFFFFFFF)
            arc = self._slots[slot] = len(self._keys)
            self._keys.append(key)
            self._targets.append(self._states.number(target))
            self._outputs.extend(output)
            self._output_offsets.append(len(self._outputs))
        return arc

    def _arcs(self, keys: np.ndarray) -> np.ndarray:
        """Return the arcs for a batch of keys. Probing is vectorised, and only missing arcs are built individually."""
        slots = self._slot(keys)
        table = np.asarray(self._slots)
        arcs = table[slots]
        probing = np.flatnonzero(np.asarray(self._keys)[arcs] != keys)
        while len(probing := probing[arcs[probing] > 0]):
            slots[probing] -= 1
            arcs[probing] = table[slots[probing]]
            probing = probing[np.asarray(self._keys)[arcs[probing]] != keys[probing]]
        misses = np.flatnonzero(arcs == 0)
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        arcs[misses] = np.fromiter(
            map(self._arc, new_keys.tolist(), slots[misses[first_idx]].tolist()),
            np.int32,
        )[inverse]
        return arcs

    def feed(
        self, state: Hashable, symbols: Iterable[int]
    ) -> tuple[Hashable, list[int]]:
        """Consume ``symbols`` starting from ``state``, and return the final state and all outputs."""
        state_id, outputs = self._states.number(state), []
        for symbol in symbols:
            if self.arc_count >= self._max_arcs:
                state = self._states[state_id]
                self._forget()
                state_id = self._states.number(state)
            key = state_id << 32 | symbol
            arc = self._arc(key, self._slot(key))
            state_id = self._targets[arc]
            outputs += self._outputs[
                self._output_offsets[arc] : self._output_offsets[arc + 1]
            ]
        return self._states[state_id], outputs

    def run(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Run each sequence of ``symbols`` delimited by ``offsets`` from the start state, and return its outputs."""
        lengths = np.diff(offsets)
        short_lanes = np.flatnonzero(lengths <= _MAX_LANE_LENGTH)
        long_lanes = np.flatnonzero(lengths > _MAX_LANE_LENGTH)
        chunks = np.split(
            short_lanes,
            np.flatnonzero(np.diff(offsets[short_lanes] // _CHUNK_SYMBOLS)) + 1,
        )
        short_outputs = [
            self._run_side_by_side(symbols, offsets[lanes], lengths[lanes])
            for lanes in chunks
        ]
        if len(long_lanes) == 0:
            return pa.concat_arrays(short_outputs)
        long_outputs = [
            self.feed(self.start, symbols[offsets[lane] : offsets[lane + 1]].tolist())[
                1
            ]
            for lane in long_lanes
        ]
        return pa.concat_arrays(
            [*short_outputs, pa.array(long_outputs, INT_LISTS)]
        ).take(np.argsort(np.concatenate([short_lanes, long_lanes])))

    def _run_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        if self.arc_count >= self._max_arcs:
            self._forget()
        offsets = lengths_to_offsets(lengths)
        path_arcs = np.empty(offsets[-1], np.int32)
        lanes = np.arange(len(lengths))
        states = np.zeros_like(lengths)
        for position in range(lengths.max(initial=0)):
            is_active = lengths[lanes] > position
            lanes = lanes[is_active]
            arcs = self._arcs(
                states[is_active] << 32 | symbols[starts[lanes] + position]
            )
            path_arcs[offsets[lanes] + position], states = (
                arcs,
                np.asarray(self._targets)[arcs],
            )
        return concat_list_groups(
            to_int_list_array(
                np.array(self._outputs), np.array(self._output_offsets)
            ).take(path_arcs),
            offsets,
        )
