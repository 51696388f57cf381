"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins").

Sets are banded by size so that similar sets fall in the same or adjacent bands, where their Hamming distance is
bounded. For each band, the feature domain is split into partitions, and each partition into ``SUBPARTS`` subparts.
A signature hashes a set's features in all but one subpart of a partition. It takes two differing features to change
every signature of a partition, and there are too many partitions for a similar pair to differ that much in all of
them, so every similar pair shares a signature.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from ridecast.llm.batches import lengths_to_offsets, owners, concat_ranges
from ridecast.operators.matrices import splitmix64_mix

SUBPARTS = 3

# Half as many partitions as differences would suffice. The extra partitions let a set skip its empty and most frequent
# signatures, which would generate many false-positive candidate pairs.
_PARTITIONS_PER_DIFFERENCE = 0.75
_SPARE_PARTITIONS = 4
_MAX_SET_SIZE = 1 << 31


def band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band. A band covers at least sizes from its minimum to minimum / threshold."""
    bounds = [int(1 / threshold)]
    while bounds[-1] < _MAX_SET_SIZE:
        bounds.append(max(int((bounds[-1] + 1) / threshold), bounds[-1] * 9 // 8))
    return np.array(bounds)


class Signatures:
    """Signatures for a flattened batch of sets. Each set gets signatures for its own size band and the one below."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        bounds = band_upper_bounds(threshold)
        sizes = np.diff(offsets)
        primary_bands = np.searchsorted(bounds, sizes)
        set_idx = np.concatenate(
            [np.arange(len(sizes)), np.flatnonzero(primary_bands > 0)]
        )
        bands = np.concatenate([primary_bands, primary_bands[primary_bands > 0] - 1])
        sizes, bounds = sizes[set_idx], bounds[bands]

        # The size of the smaller set bounds the Hamming distance of a similar pair.
        ratio = (1 - threshold) / threshold
        self._differences = (
            np.minimum(sizes, bounds) * ratio.numerator // ratio.denominator
        )
        num_partitions = (
            np.ceil(bounds * float(ratio) * _PARTITIONS_PER_DIFFERENCE).astype(np.int64)
            + _SPARE_PARTITIONS
        )
        self._first = lengths_to_offsets(num_partitions)
        self._entry = owners(self._first)
        self._set = set_idx[self._entry]

        members = features[concat_ranges(offsets[set_idx], sizes)]
        subpart_idx = (members >> 33).astype(np.int64) * np.repeat(
            num_partitions * SUBPARTS, sizes
        ) >> 31
        subpart_sums = np.zeros((self._first[-1], SUBPARTS), np.uint64)
        np.add.at(
            subpart_sums.ravel(),
            np.repeat(self._first[:-1] * SUBPARTS, sizes) + subpart_idx,
            members,
        )
        subset_sums = subpart_sums.sum(axis=1, keepdims=True) - subpart_sums

        salts = (
            concat_ranges(bands << 32, num_partitions)[:, None] * SUBPARTS
            + np.arange(SUBPARTS)
        ).astype(np.uint64)
        self._values = splitmix64_mix(subset_sums + splitmix64_mix(salts)).view(
            np.int64
        )
        non_empty = subset_sums != 0
        mismatch_cost = np.add.reduceat(
            non_empty.any(axis=1).astype(np.int64) + non_empty.all(axis=1),
            self._first[:-1],
        )
        self._needs_empty = (mismatch_cost <= self._differences)[self._entry, None]
        self._used = non_empty | self._needs_empty

    def listed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each signature's set index and value. Empty ones are included only if a set has too few others."""
        return self._select(self._used)

    def rarest(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prefix-filter the listed signatures, keeping just enough of the rarest to cover the maximum Hamming distance.

        All sets use the same signature ordering, so the first signature a similar pair shares is in both prefixes.
        """
        frequency_matrix = np.full(self._used.shape, np.iinfo(np.int64).max)
        frequency_matrix[self._used] = frequencies
        order = np.lexsort(
            (
                self._values.ravel(),
                frequency_matrix.ravel(),
                np.repeat(self._entry, SUBPARTS),
            )
        )
        ranks = np.empty(self._used.shape, np.int64)
        ranks.ravel()[order] = np.arange(len(order))

        # It takes one differing feature to change a partition's first signature, and a second to change all of them.
        cost = np.zeros(len(order), np.int64)
        cost[ranks.min(axis=1)] = cost[ranks.max(axis=1)] = 1
        cumulative_cost = lengths_to_offsets(cost)
        prefix_cost = (
            cumulative_cost[ranks]
            - cumulative_cost[self._first[self._entry, None] * SUBPARTS]
        )
        return self._select(
            self._used
            & (
                (prefix_cost <= self._differences[self._entry, None])
                | self._needs_empty
            )
        )

    def _select(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._set[np.nonzero(mask)[0]], self._values[mask]
