"""A random-projection forest for maximum inner product search, traversed with a single priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from ridecast.llm.batches import run_bounds
from ridecast.llm.vectors import l2_normalize


class ProjectionForest:
    """Complete binary trees of splitting hyperplanes. Node 1 is the root; node ``n`` has children ``2n``, ``2n + 1``.

    Vectors are divided by the maximum norm, ``radius``, and augmented with one coordinate that puts them on the unit
    sphere. The augmented vector nearest to the normalized query is then the one with the largest inner product.
    """

    def __init__(
        self, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ):
        """Fit the trees to ``sample``, splitting each node at the median along the line through two random members."""
        self.radius = radius
        self.trees = trees
        self.depth = depth
        self.leaves = 1 << depth
        rng = np.random.default_rng(seed)
        points = np.unique(self._lift(sample), axis=0)
        self._normals = np.empty((trees, self.leaves, points.shape[1]), np.float32)
        self._cuts = np.zeros((trees, self.leaves), np.float32)
        for normals, thresholds in zip(self._normals, self._cuts):
            normals[:] = l2_normalize(rng.standard_normal(normals.shape))
            nodes = np.ones(len(points), np.int64)
            for _ in range(depth):
                order = np.argsort(nodes, kind="stable")
                for start, stop in run_bounds(nodes[order]):
                    node = nodes[order[start]]
                    members = points[order[start:stop]]
                    if len(members) > 1:
                        normals[node] = l2_normalize(
                            np.diff(rng.choice(members, 2, replace=False), axis=0)
                        )
                        middle = len(members) // 2
                        thresholds[node] = np.sort(members @ normals[node])[
                            middle - 1 : middle + 1
                        ].mean()
                nodes = _descend(points, nodes, normals, thresholds)
        self._sampled = np.bincount(
            self.leaves_of(sample).ravel(), minlength=trees * self.leaves
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree. Leaf ids are unique across the forest."""
        points = self._lift(vectors)
        leaf_ids = np.empty((len(points), self.trees), np.int32)
        for tree in range(self.trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                nodes = _descend(points, nodes, self._normals[tree], self._cuts[tree])
            leaf_ids[:, tree] = nodes + (tree - 1) * self.leaves
        return leaf_ids

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the query's total squared distance to the hyperplanes separating it from each."""
        point = np.append(l2_normalize(query[None]), 0).astype(np.float32)
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self.leaves:
                margin = float(
                    self._normals[tree, node] @ point - self._cuts[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * self.leaves

    def probe(
        self, query: np.ndarray, min_probes: int, min_candidates: int
    ) -> list[int]:
        """Select the leaves to probe, in :meth:`walk` order.

        Takes ``min_probes`` leaves, then continues until those from one tree hold ``min_candidates`` sampled vectors.
        """
        selected = []
        candidates_per_tree = [0] * self.trees
        for leaf in self.walk(query):
            selected.append(leaf)
            candidates_per_tree[leaf // self.leaves] += self._sampled[leaf]
            if (
                len(selected) >= min_probes
                and max(candidates_per_tree) >= min_candidates
            ):
                break
        return selected

    def probes_needed(self, query: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the number of probes needed to reach each target, given as its row from :meth:`leaves_of`."""
        probe_counts = np.zeros(len(targets), np.int64)
        for step, leaf in enumerate(self.walk(query), 1):
            probe_counts[
                (probe_counts == 0) & (targets[:, leaf // self.leaves] == leaf)
            ] = step
            if probe_counts.all():
                break
        return probe_counts

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _descend(
    points: np.ndarray, nodes: np.ndarray, normals: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        np.einsum("ij,ij->i", points, normals[nodes]) > thresholds[nodes]
    )
