"""Count the frequent prefixes of many suffixes with multikey three-way quicksort (Bentley and Sedgewick, 1997).

A partition holds pointers to suffixes with a common prefix and is split around a randomly chosen pivot symbol.
Suffixes equal to the pivot share one more symbol, so the size of their partition is the count of that prefix, and
their pointers advance to the next symbol. Partitions too small to contain a frequent prefix are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ridecast.llm.batches import lengths_to_offsets
from ridecast.operators.matrices import gather

END = -1


class Prefixes(NamedTuple):
    """Distinct prefixes, each identified by the first ``length`` symbols of a representative ``suffix``."""

    suffix: np.ndarray
    length: np.ndarray
    count: np.ndarray


def frequent_prefixes(
    symbols: np.ndarray, counts: np.ndarray, exempt_lengths: np.ndarray, min_count: int
) -> Prefixes:
    """Return the prefixes that occur at least ``min_count`` times in the ``END``-padded rows of ``symbols``.

    Each row represents ``counts`` suffixes. Its first ``exempt_lengths`` prefixes are returned regardless of frequency.
    """
    symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=END)
    width = symbols.shape[1]
    support = np.where(
        np.arange(width) < exempt_lengths[:, None],
        min_count,
        np.minimum(counts, min_count)[:, None],
    )
    support = (support * (symbols != END)).astype(np.min_scalar_type(min_count))
    results = [np.empty((3, 0), np.int64)]
    for pointers, sizes in _iter_equal_partitions(symbols, support, min_count):
        starts = lengths_to_offsets(sizes)[:-1]
        suffix, depth = np.divmod(pointers[starts], width)
        results.append(
            [
                suffix,
                depth + 1,
                np.add.reduceat(
                    gather(counts, pointers // width), starts, dtype=np.int64
                ),
            ]
        )
    return Prefixes(*np.hstack(results))


def _iter_equal_partitions(
    symbols: np.ndarray, support: np.ndarray, min_support: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split all partitions each round, yielding the flattened pointers and sizes of frequent equal-to-pivot ones."""
    rng = np.random.default_rng(0)
    pointers = np.arange(0, symbols.size, symbols.shape[1])
    sizes = np.array([len(symbols)])
    while len(pointers):
        starts = lengths_to_offsets(sizes)[:-1]
        keys = gather(symbols, pointers)
        weights = gather(support, pointers)
        pivots = keys[starts + rng.integers(sizes)].repeat(sizes)
        partitions = []
        for mask in (keys < pivots, keys > pivots, keys == pivots):
            is_frequent = (
                np.add.reduceat(weights * mask, starts, dtype=np.int64) >= min_support
            )
            members = np.flatnonzero(mask & is_frequent.repeat(sizes))
            new_starts = members.searchsorted(starts[is_frequent])
            partitions.append(
                (gather(pointers, members), np.diff(new_starts, append=len(members)))
            )
        yield partitions[-1]
        partitions[-1] = partitions[-1][0] + 1, partitions[-1][1]
        pointers, sizes = map(np.concatenate, zip(*partitions))
