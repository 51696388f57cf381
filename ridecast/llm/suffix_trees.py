"""Word-level suffix subtrees, built from sorted suffixes and their longest common prefix (LCP) array."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ridecast.llm.batches import run_starts

_END_SENTINEL = -1


class SuffixTree(NamedTuple):
    """A compacted trie. Node ids less than ``leaves`` are suffixes, and ``edges`` lists children before parents."""

    leaves: int
    depths: list[int]
    edges: list[tuple[int, int]]

    def earlier_matches(self, leaf_ranks: np.ndarray) -> np.ndarray:
        """Return, for each leaf, the depth of the deepest ancestor it shares with a leaf of lower rank.

        Each node tracks its earliest leaf. When two subtrees merge, the later of their earliest leaves gets the
        parent's depth as its match length.
        """
        ranks = leaf_ranks.tolist()
        match_lengths = [0] * self.leaves
        earliest: list[int | None] = [
            *range(self.leaves),
            *[None] * (len(self.depths) - self.leaves),
        ]
        for child, parent in self.edges:
            child_leaf = earliest[child]
            parent_leaf = earliest[parent]
            if parent_leaf is None:
                earliest[parent] = child_leaf
            elif ranks[child_leaf] < ranks[parent_leaf]:
                earliest[parent], match_lengths[parent_leaf] = (
                    child_leaf,
                    self.depths[parent],
                )
            elif ranks[child_leaf] > ranks[parent_leaf]:
                match_lengths[child_leaf] = self.depths[parent]
        return np.array(match_lengths)


def split_by_prefix(
    symbols: np.ndarray, starts: np.ndarray, limit: int, max_depth: int, depth: int = 0
) -> Iterator[np.ndarray]:
    """Partition the suffixes at ``starts``, which share ``depth`` symbols, into groups of complete subtrees.

    A prefix shared by more than ``limit`` suffixes is extended, up to ``max_depth`` symbols. Less frequent prefixes
    are combined into groups of about ``limit`` suffixes.
    """
    if len(starts) <= limit or depth == max_depth:
        yield starts
        return
    starts = starts[np.argsort(symbols[starts + depth])]
    prefix_offsets = np.flatnonzero(run_starts(symbols[starts + depth]))
    is_skewed = np.diff(prefix_offsets, append=len(starts)) > limit
    is_group_start = run_starts(prefix_offsets // limit) | is_skewed
    for group, needs_split in zip(
        np.split(starts, prefix_offsets[is_group_start][1:]), is_skewed[is_group_start]
    ):
        yield from (
            split_by_prefix(symbols, group, limit, max_depth, depth + 1)
            if needs_split
            else [group]
        )


def sort_suffixes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that makes suffixes with a common prefix adjacent, and each one's LCP with the next."""
    columns = np.arange(lengths.max() + 1)
    padded = np.where(
        columns < lengths[:, None],
        symbols.take(starts[:, None] + columns, mode="clip"),
        _END_SENTINEL,
    )
    order = np.argsort(padded.view(f"S{padded[0].nbytes}").ravel())
    padded = padded[order]
    return order, ((padded[1:] != padded[:-1]) | (padded[1:] == _END_SENTINEL)).argmax(
        axis=1
    )


def build_tree(lcp: np.ndarray) -> SuffixTree:
    """Build a suffix tree from the LCP length of each sorted suffix with the next."""
    n_leaves = len(lcp) + 1
    depths = [0] * (n_leaves + 1)
    edges = []
    stack = [n_leaves]
    for leaf, prefix_len in enumerate([*lcp.tolist(), 0]):
        child = leaf
        while depths[stack[-1]] > prefix_len:
            edges.append((child, stack[-1]))
            child = stack.pop()
        if depths[stack[-1]] < prefix_len:
            stack.append(len(depths))
            depths.append(prefix_len)
        edges.append((child, stack[-1]))
    return SuffixTree(n_leaves, depths, edges)
