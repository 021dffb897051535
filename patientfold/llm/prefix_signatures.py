"""Prefix-filter signatures for set similarity joins, built from token combinations in extended prefixes.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured Text"
(SIGMOD 2016). Tokens are sorted by ascending frequency and assigned to frequency classes. A rare token is
a signature on its own. Each class of frequent tokens is partitioned into groups, and its signatures are
the k-token combinations within a group, which are far more selective than the individual tokens.

A candidate that matches none of the signatures generated so far can share at most k - 1 prefix tokens per
group. The prefix is extended until such a candidate can no longer meet the similarity threshold, which
guarantees that any two similar sets share a signature.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme defined by a minimum Jaccard similarity (`percent`) and token frequency classes.

    Tokens that occur in at most `class_limits[0]` sets are used individually, tokens within the next limit
    are combined in pairs, and so on. Above the last limit, combinations grow by one more token. The class
    limits affect performance only, never the join result.
    """

    percent: int = 80
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    def signatures(
        self, size: int, tokens: Sequence[int], frequencies: Sequence[int]
    ) -> dict[int, int]:
        """Map each signature to its reach: the maximum size of a similar set that shares no earlier signature.

        `tokens` lists the tokens that also occur in other sets, in global order; `size` also counts tokens
        unique to this set. The group count must suit the smaller set of a pair, so sizes are rounded down to
        a power of two and signatures are generated for every power that a smaller candidate could have.
        """
        min_candidate_size = -(-self.percent * size // 100)
        reach_by_signature: dict[int, int] = {}
        for exponent in range(min_candidate_size.bit_length() - 1, size.bit_length()):
            n_groups = self._n_groups(1 << exponent)
            for signature, max_overlap in self._combinations(
                tokens, frequencies, n_groups, min_candidate_size
            ):
                reach = max_overlap * (100 + self.percent) // self.percent - size
                reach_by_signature[signature] = max(
                    reach, reach_by_signature.get(signature, 0)
                )
        return reach_by_signature

    def _n_groups(self, size: int) -> int:
        """Return a group count low enough that sets cannot reach the required overlap without sharing a signature."""
        max_undetected_per_group = sum(range(len(self.class_limits) + 1))
        return self.percent * size // 100 // (max_undetected_per_group + 1)

    def _combinations(
        self,
        tokens: Sequence[int],
        frequencies: Sequence[int],
        n_groups: int,
        min_overlap: int,
    ) -> Iterator[tuple[int, int]]:
        """Yield each signature with the maximum overlap of a candidate that shares no earlier signature."""
        groups: dict[tuple[int, int], list[int]] = defaultdict(list)
        max_overlap = len(tokens)
        for token, frequency in zip(tokens, frequencies, strict=True):
            if max_overlap < min_overlap:
                return
            n_other_tokens = (
                bisect_left(self.class_limits, frequency) if n_groups else 0
            )
            group_tokens = (
                groups[n_other_tokens, token % n_groups] if n_other_tokens else []
            )
            for other_tokens in combinations(group_tokens, n_other_tokens):
                yield reduce(xor, other_tokens, token), max_overlap
            max_overlap -= len(group_tokens) >= n_other_tokens
            group_tokens.append(token)
