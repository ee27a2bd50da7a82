"""Prefix filtering with token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

Each set's tokens are sorted in one global order, rarest first. If a similar set may be missing up to
``max_missing`` of them, it must share one of the first ``max_missing + 1``. This filter is not selective when those
tokens are frequent, so tokens of a frequent class are indexed only in combinations of ``k``, which far fewer sets
share.

Each class is hash-partitioned into groups, and only tokens in the same group are combined. A set that shares no
combination from a group has at most ``k - 1`` of that group's tokens. The prefix is therefore extended until its
*coverage*, the number of tokens that such a set must be missing, exceeds ``max_missing``.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

_SIGNATURE_RANGE = 1 << 63


def max_missing_tokens(size: int, threshold_percent: int) -> int:
    """Return how many of a set's tokens another set can be missing and still meet the Jaccard threshold."""
    return size * (100 - threshold_percent) // 100


def signatures(
    tokens: Sequence[int],
    arities: Sequence[int],
    n_unshared: int,
    threshold_percent: int,
) -> dict[int, int]:
    """Compute a set's signatures. Sets with a Jaccard similarity of at least ``threshold_percent`` share one.

    ``tokens`` are in the global order and follow ``n_unshared`` tokens that are unique to this set. ``arities``
    holds the ``k`` of each token's class. Each signature maps to an overlap upper bound: the largest possible
    overlap with another set, given that this is the first signature they share.
    """
    size = n_unshared + len(tokens)
    max_missing = max_missing_tokens(size, threshold_percent)
    # Larger sets need more groups to limit the number of combinations. A pair matches at the larger set's scale.
    min_scale, max_scale = (
        max(max_missing_tokens(n, threshold_percent), 1).bit_length() - 1
        for n in (size, size * 100 // threshold_percent)
    )
    max_overlaps: dict[int, int] = {}
    for scale in range(min_scale, max_scale + 1):
        for signature, coverage in _extended_prefix(
            tokens, arities, n_unshared, max_missing, 1 << scale
        ):
            signature %= _SIGNATURE_RANGE
            max_overlaps[signature] = max(
                max_overlaps.get(signature, 0), size - coverage
            )
    return max_overlaps


def signature_arrays(
    tokens: np.ndarray, arities: np.ndarray, n_unshared: int, threshold_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``signatures`` and their overlap bounds as arrays, with a fast path for the usual rare-token-only prefix."""
    size = n_unshared + len(tokens)
    coverage = np.arange(n_unshared, max_missing_tokens(size, threshold_percent) + 1)
    if (arities[: len(coverage)] == 1).all():
        return (tokens[: len(coverage)] % _SIGNATURE_RANGE).view(
            np.int64
        ), size - coverage
    max_overlaps = signatures(
        tokens.tolist(), arities.tolist(), n_unshared, threshold_percent
    )
    return np.fromiter(max_overlaps, np.int64), np.fromiter(
        max_overlaps.values(), np.int64
    )


def _extended_prefix(
    tokens: Sequence[int],
    arities: Sequence[int],
    n_unshared: int,
    max_missing: int,
    n_groups: int,
) -> Iterator[tuple[int, int]]:
    """Yield each combination in the prefix, as the sum of its tokens, with the coverage before its last token."""
    groups, coverage = defaultdict(list), n_unshared
    for token, arity in zip(tokens, arities):
        if coverage > max_missing:
            return
        group = groups[arity, token % n_groups]
        for other_tokens in combinations(group, arity - 1):
            yield token + sum(other_tokens), coverage
        coverage += len(group) >= arity - 1
        group.append(token)
    if coverage <= max_missing:
        # The tokens are exhausted. Combinations still match longer prefixes, but two exhausted sets need single tokens.
        yield from zip(tokens, range(n_unshared, max_missing + 1))
