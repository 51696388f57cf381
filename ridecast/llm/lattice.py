"""Subword segmentation lattices for summing over all segmentations of a word in log space."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ridecast.llm.batches import owners, raw_bytes

# End-of-document token. It is whitespace, so it cannot collide with a word.
END = "\n"

# Zipf-Mandelbrot offset for vocabularies whose scores are ranks.
_RANK_OFFSET = 10


class PieceVocabulary:
    """Subword pieces (byte strings) and their probabilities, indexed by a trie with vectorized edge lookups."""

    def __init__(self, weights: Mapping[bytes, float]):
        """``weights`` need not sum to 1. Missing single-byte pieces are added with the minimum weight."""
        all_weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        self.pieces = sorted(all_weights)
        self.prior = np.array([all_weights[piece] for piece in self.pieces]) / sum(
            all_weights.values()
        )

        prefixes = sorted(
            {piece[:stop] for piece in self.pieces for stop in range(1, len(piece) + 1)}
        )
        node_ids = {b"": -1} | {prefix: index for index, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load pieces and scores from a SentencePiece model file.

        Unigram models score pieces by log probability. BPE models score them by rank, which is converted to a
        probability using Zipf's law. The end-of-document token gets the mean piece weight.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        if np.array_equal(scores, scores.round()):
            piece_weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET
            )
        else:
            piece_weights = np.exp(scores)
        weights = defaultdict(float, {END.encode(): piece_weights.mean()})
        for piece, weight in zip(model.id_to_piece(piece_ids), piece_weights):
            weights[piece.replace("\u2581", " ").encode()] += weight
        return cls(weights)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and piece ids for matches of length 1, 2, ..., each within ``[start, limits[start])``."""
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            yield starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """Segmentation lattices for a batch of words. Nodes are byte boundaries and arcs are pieces.

    Each word is prefixed with a space, which can only occur at the start of a piece. A document's lattice is therefore
    the concatenation of its word lattices, and its probability is the product of the word probabilities.
    """

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        prefixed = pc.if_else(
            pc.equal(words, END), words, pc.binary_join_element_wise("", words, " ")
        )
        data, offsets = raw_bytes(prefixed)
        word_indices = owners(offsets)
        matches = list(vocabulary.matches(data, offsets[1:][word_indices]))
        starts, self._pieces = (np.concatenate(parts) for parts in zip(*matches))
        lengths = np.repeat(
            np.arange(1, len(matches) + 1), [len(piece_ids) for _, piece_ids in matches]
        )

        self._words = word_indices[starts]
        self._tails = starts + self._words
        self._heads = self._tails + lengths
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + np.diff(offsets)

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all segmentations."""
        return self._sweep(self._first, self._tails, self._heads, log_weights)[
            self._last
        ]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by ``word_counts``."""
        forward = self._sweep(self._first, self._tails, self._heads, log_weights)
        backward = self._sweep(self._last, self._heads, self._tails, log_weights)
        arc_log_probs = (
            forward[self._tails] + log_weights[self._pieces] + backward[self._heads]
        )
        posteriors = np.exp(arc_log_probs - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_weights)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over paths from its word's origin, advancing all words one byte per step."""
        totals = np.full(self._last[-1] + 1, -np.inf)
        totals[origins] = 0.0
        distance = np.abs(targets - origins[self._words])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = log_weights[self._pieces[order]]
        bounds = np.cumsum(np.bincount(distance))
        for step in map(slice, bounds[:-1], bounds[1:]):
            np.logaddexp.at(
                totals, targets[step], totals[sources[step]] + weights[step]
            )
        return totals
