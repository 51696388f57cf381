"""Parallel prefix scan of a counting transducer over a long input (Ladner and Fischer, 1980).

The input is split into equal-length chunks regardless of content, and all chunks are processed in lockstep. The runs of
a chunk form its state map, which maps a start state to an end state and an emitted count. A map only needs entries for
the states in which the previous chunk can end. A prefix scan composes the maps to find each chunk's actual start state
and the cumulative count before it.
"""

from __future__ import annotations

from collections.abc import Hashable
from typing import NamedTuple, Protocol

import numpy as np

from ridecast.operators.matrices import gather

_SYMBOL_BITS = 21
_LOW_BITS = (1 << _SYMBOL_BITS) - 1
_CHUNK_SHIFT = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of preceding symbols used to predict a chunk's start state. The prediction is almost always correct.
_LOOK_BACK = 12


class Transducer(Protocol):
    """A deterministic state machine over characters whose transitions emit a count."""

    start: Hashable

    def step(self, state: Hashable, symbol: str) -> tuple[Hashable, int]: ...

    def forget(self) -> None: ...


class TransitionTable:
    """A lazily compiled transition table for a transducer, using integer state ids.

    The full table would not fit in memory, but a corpus uses only a small part of it. Transitions are cached in
    ``2**slot_bits`` slots and recompiled if evicted by a hash collision.
    """

    def __init__(self, transducer: Transducer, slot_bits: int = 22):
        self.transducer = transducer
        self._slot_bits = slot_bits
        self.states: list[Hashable] = []
        self._numbers: dict[Hashable, int] = {}
        # Each slot packs (state, symbol) into a key and (next state, count) into a value, with states in the high bits.
        self._slots = np.full((1 << slot_bits, 2), -1, np.int64)

    def number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its start state and return the end states and per-symbol counts."""
        current = states << _SYMBOL_BITS
        emitted = np.empty(chunks.shape[::-1], np.uint16)
        for symbols, counts in zip(np.ascontiguousarray(chunks.T), emitted):
            keys = current | symbols
            cached_keys, current = self._slots.take(
                self._slot_of(keys), axis=0, mode="wrap"
            ).T
            misses = np.flatnonzero(cached_keys != keys)
            if len(misses):
                current[misses] = self._compile(keys[misses])
            counts[:] = current & _LOW_BITS
            current = current & ~_LOW_BITS
        return current >> _SYMBOL_BITS, emitted.T

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - self._slot_bits).view(
            np.int64
        )

    def _compile(self, keys: np.ndarray) -> list[int]:
        compiled = dict.fromkeys(keys.tolist())
        for key in compiled:
            state, count = self.transducer.step(
                self.states[key >> _SYMBOL_BITS], chr(key & _LOW_BITS)
            )
            compiled[key] = self.number(state) << _SYMBOL_BITS | count
        entries = np.array(list(compiled.items()))
        slots, first_indices = np.unique(
            self._slot_of(entries[:, 0]), return_index=True
        )
        self._slots[slots] = entries[first_indices]
        return [compiled[key] for key in keys.tolist()]


class _Runs(NamedTuple):
    """The entries of all state maps. ``entry`` and ``exit`` each pack a chunk index (high bits) and its start state."""

    entry: np.ndarray
    exit: np.ndarray
    emitted: np.ndarray


def scan(
    table: TransitionTable, state: int, chunks: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Scan ``chunks`` as one sequence and return the cumulative counts at ``positions`` and the final state."""
    runs = _state_maps(table, state, chunks)
    next_run = runs.entry.searchsorted(runs.exit).clip(max=len(runs.entry) - 1)
    counts = runs.emitted.sum(axis=1, dtype=np.int64)
    # Pointer doubling: each round applies the composed maps to the resolved runs, then composes them with themselves.
    resolved_runs, prefix_sums = np.zeros((2, 1), np.int64)
    while len(resolved_runs) < len(chunks):
        prefix_sums = np.append(
            prefix_sums, prefix_sums + gather(counts, resolved_runs)
        )
        resolved_runs = np.append(resolved_runs, gather(next_run, resolved_runs))
        counts = counts + gather(counts, next_run)
        next_run = gather(next_run, next_run)
    chunk_ids, offsets = np.divmod(positions, chunks.shape[1])
    queried_chunks, rows = np.unique(chunk_ids, return_inverse=True)
    partial = runs.emitted[resolved_runs[queried_chunks]].cumsum(
        axis=1, dtype=np.int64
    )[rows, offsets]
    return (
        prefix_sums[chunk_ids] + partial,
        int(runs.exit[resolved_runs[len(chunks) - 1]]) & (1 << _CHUNK_SHIFT) - 1,
    )


def _state_maps(table: TransitionTable, state: int, chunks: np.ndarray) -> _Runs:
    """Compute runs until every end state has a matching run in the next chunk, and return them sorted by entry."""
    initial_states = np.full(len(chunks) - 1, table.number(table.transducer.start))
    predicted_states = np.append(
        state, table.run(initial_states, chunks[:-1, -_LOOK_BACK:])[0]
    )
    entries = np.arange(len(chunks)) << _CHUNK_SHIFT | predicted_states
    completed = []
    block_size = 1
    while len(entries):
        chunk_ids, states = np.divmod(entries, 1 << _CHUNK_SHIFT)
        end_states, emitted = table.run(states, chunks[chunk_ids])
        completed.append(
            _Runs(entries, chunk_ids + 1 << _CHUNK_SHIFT | end_states, emitted)
        )
        visited = np.concatenate([runs.entry for runs in completed])
        # Periodic input propagates an unpredicted state across chunks, so try it on a larger block of them each round.
        unpredicted = np.unique(
            np.setdiff1d(completed[-1].exit, visited)
            & ~(block_size - 1 << _CHUNK_SHIFT)
        )
        entries = np.setdiff1d(
            unpredicted[:, None] + (np.arange(block_size) << _CHUNK_SHIFT), visited
        )
        entries = entries[
            (entries >> _CHUNK_SHIFT > 0) & (entries >> _CHUNK_SHIFT < len(chunks))
        ]
        block_size *= 2 if block_size < len(chunks) else 1
    order = np.argsort(visited)
    return _Runs(*(np.concatenate(column)[order] for column in zip(*completed)))
