"""Incremental byte-pair encoding (BPE) of a partially read word, using bounded state.

Only the suffix after the word's last finalized token boundary is retained. The token containing the newest symbol must
start where the remaining suffix is a prefix of a vocabulary entry, and the symbols before that position merge as they
would in isolation. A boundary shared by all such candidates is final regardless of later input, so the tokens before
it are counted and discarded (Berglund and van der Merwe, "Formalizing BPE Tokenization").
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping


class Merges:
    """BPE merge rules, defined by the merge ``ranks`` of token pairs and the ``vocabulary`` that they produce."""

    def __init__(
        self, ranks: Mapping[tuple[str, str], float], vocabulary: Iterable[str]
    ):
        self._ranks = ranks
        self._prefixes = {
            token[:stop] for token in vocabulary for stop in range(1, len(token) + 1)
        }
        self.forget()

    def forget(self) -> None:
        """Clear the token boundary cache."""
        self._boundaries: dict[str, int] = {"": 1}

    def tokens(self, word: str, end_suffix: str = "") -> list[str]:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies, and return the tokens."""
        tokens = [*word[:-1], word[-1] + end_suffix] if word else []
        get_rank = self._ranks.get
        ranks = [get_rank(pair, math.inf) for pair in itertools.pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(
                    (tokens[index - 1], tokens[index]), math.inf
                )
            if index < len(ranks):
                ranks[index] = get_rank((tokens[index], tokens[index + 1]), math.inf)
        return tokens

    def settle(self, pending: str) -> tuple[int, str]:
        """Return the number of finalized tokens at the start of a partial word, and the remaining suffix."""
        common_mask = -1 if pending else 1
        for start in range(len(pending)):
            if pending[start:] in self._prefixes:
                common_mask &= self._boundaries.get(
                    pending[:start]
                ) or self._find_boundaries(pending[:start])
                if common_mask == 1:
                    break
        return common_mask.bit_count() - 1, pending[common_mask.bit_length() - 1 :]

    def _find_boundaries(self, prefix: str) -> int:
        """Compute and cache a bitmask of the token boundaries in a word prefix, including both ends."""
        offsets = itertools.accumulate(map(len, self.tokens(prefix)), initial=0)
        return self._boundaries.setdefault(
            prefix, sum(1 << offset for offset in offsets)
        )
