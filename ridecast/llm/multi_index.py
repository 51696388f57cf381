"""Inverted multi-index (Babenko and Lempitsky): a grid of cells defined by one codebook per vector half."""

from __future__ import annotations

import numpy as np

from ridecast.llm.vectors import l2_normalize

_LLOYD_ITERATIONS = 10
_ROWS_PER_BATCH = 128


class MultiIndex:
    """Two codebooks of ``size`` centroids each. Cell ``i * size + j`` corresponds to the centroid pair ``(i, j)``."""

    def __init__(self, sample: np.ndarray, size: int):
        """Fit both codebooks with k-means. ``sample`` must contain unit vectors in random order."""
        self.size = min(size, len(sample))
        self._codebooks = [
            _k_means(half, self.size) for half in np.array_split(sample, 2, axis=1)
        ]

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells for each vector, nearest first, using multi-sequence traversal.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, and the next cell is
        the lowest-cost one on the frontier. Each step is vectorized over all inputs.
        """
        first, second = self._distances(vectors)
        rows, columns = (
            np.argsort(distances, axis=1, kind="stable")[:, :count]
            for distances in (first, second)
        )
        row_costs = np.take_along_axis(first, rows, axis=1)
        column_costs = np.pad(
            np.take_along_axis(second, columns, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )

        vector_idx = np.arange(len(vectors))
        next_column = np.zeros(rows.shape, np.int64)
        frontier = row_costs + column_costs[:, :1]
        cells = np.empty((len(vectors), count), np.int32)
        for step in range(count):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * self.size + columns[vector_idx, column]
            )
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_costs[vector_idx, row] + column_costs[vector_idx, column + 1]
            )
        return cells

    def visits_needed(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the number of cells to probe per vector to reach ``recall`` on the given pairs.

        A pair is found when either vector probes the other's nearest cell.
        """
        num_probes = 1
        while True:
            num_probes = min(2 * num_probes, self.size**2)
            left_cells = self.nearest_cells(left, num_probes)
            right_cells = self.nearest_cells(right, num_probes)
            found = np.logical_or.accumulate(
                (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]),
                axis=1,
            )
            meets_recall = found.sum(axis=0) >= recall * len(left)
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(*pair)
            for pair in zip(np.array_split(vectors, 2, axis=1), self._codebooks)
        ]


def generate_borderline_pairs(
    sample: np.ndarray, cosine: float, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a rotated copy whose similarity is exactly the ``cosine`` threshold."""
    rng = np.random.default_rng(seed)
    vectors, others = sample[rng.integers(len(sample), size=(2, count))]
    directions = others + 1e-3 * rng.standard_normal(others.shape)
    directions = l2_normalize(
        directions - vectors * np.einsum("ij,ij->i", directions, vectors)[:, None]
    )
    return vectors, cosine * vectors + np.sqrt(1 - cosine**2) * directions


def find_linked_pairs(
    sample: np.ndarray, cosine: float, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of the first ``count`` vectors with its least similar match in the sample, by brute force.

    A match has a similarity of at least ``cosine``. Vectors without a match are omitted.
    """
    left, right = [], []
    for start in range(0, min(count, len(sample)), _ROWS_PER_BATCH):
        cosines = sample[start : start + _ROWS_PER_BATCH] @ sample.T
        cosines[cosines < cosine] = np.inf
        np.fill_diagonal(cosines[:, start:], np.inf)
        matched = np.flatnonzero(cosines.min(axis=1) < np.inf)
        left.append(start + matched)
        right.append(cosines[matched].argmin(axis=1))
    return sample[np.concatenate(left)], sample[np.concatenate(right)]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, size: int) -> np.ndarray:
    centroids = points[:size].copy()
    blocks = np.array_split(points, -(-len(points) // (16 * _ROWS_PER_BATCH)))
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        counts = np.bincount(labels, minlength=size)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
