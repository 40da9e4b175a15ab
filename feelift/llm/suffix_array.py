"""Enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004): the suffix array, its inverse and the LCP array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feelift.llm.arrays import find_first_leaf, build_segment_tree

_COMPARISONS_PER_BATCH = 1 << 21


class LCPIntervals(NamedTuple):
    """LCP intervals: the suffixes with ranks in ``[low, high)`` have a longest common prefix of length ``depth``.

    The next symbol splits each interval into children, the largest of which is ``[large_low, large_high)``.
    """

    depth: np.ndarray
    low: np.ndarray
    high: np.ndarray
    large_low: np.ndarray
    large_high: np.ndarray

    def take(self, indices: np.ndarray | slice) -> LCPIntervals:
        return LCPIntervals(*(column[indices] for column in self))


class SuffixArray:
    """Suffix array over non-negative ``symbols``, which must end with a unique sentinel.

    ``order`` holds the suffix start positions in sorted order, and ``place`` is its inverse (the rank array).
    ``shared`` is the LCP array: ``shared[k]`` is the length of the longest common prefix of the suffixes
    with ranks ``k - 1`` and ``k``, and is 0 at both ends.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order, self.place = _sort_suffixes(symbols)
        self.shared = np.append(self._shared_with_predecessor()[self.order], 0)

    def _shared_with_predecessor(self) -> np.ndarray:
        """Compute the permuted LCP array, i.e. the LCP values in text order.

        If a suffix and its predecessor are preceded by the same symbol, the LCP is the previous value minus one.
        Only the other pairs are compared, n log n symbols at most (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        starts = np.arange(len(self.order))
        predecessor = self.order[self.place - 1]
        irreducible = np.flatnonzero(
            (np.roll(self.symbols, 1) != self.symbols[predecessor - 1])
            & (self.place > 0)
        )
        match_ends = starts.copy()
        match_ends[irreducible] += match_lengths(
            self.symbols, irreducible, predecessor[irreducible], 1
        )
        return np.maximum.accumulate(match_ends) - starts

    def intervals(self) -> LCPIntervals:
        """Return all LCP intervals of positive depth.

        Each positive LCP entry is a split point between two child intervals, which extend to the nearest
        smaller-or-equal entry on either side. Sorting by depth and rank makes an interval's split points adjacent.
        """
        lcp, last = self.shared, len(self.shared) - 1
        splits = np.flatnonzero(lcp)
        depth, splits = np.divmod(np.sort(lcp[splits] * len(lcp) + splits), len(lcp))
        left = last - _find_next_smaller_or_equal(lcp[::-1], last - splits)
        right = _find_next_smaller_or_equal(lcp, splits)
        first_splits = np.flatnonzero(lcp[left] < depth)
        larger_child = np.maximum(
            (splits - left) * len(lcp) + left, (right - splits) * len(lcp) + splits
        )
        size, large_low = np.divmod(
            np.maximum.reduceat(larger_child, first_splits), len(lcp)
        )
        high = right[lcp[right] < depth]
        return LCPIntervals(
            depth[first_splits], left[first_splits], high, large_low, large_low + size
        )


def match_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, scanning forwards (``step`` 1) or backwards (-1).

    The unique trailing sentinel terminates every match, including backward scans, where it acts as position -1.
    """
    lengths, active, width = (
        np.zeros(len(first), np.int64),
        np.flatnonzero(symbols[first] == symbols[second]),
        1,
    )
    lengths[active] = 1
    while len(active):
        offsets = step * (lengths[active, None] + np.arange(width))
        left, right = (
            symbols.take(starts[active, None] + offsets, mode="wrap")
            for starts in (first, second)
        )
        mismatches = left != right
        finished = mismatches.any(axis=1)
        lengths[active] += np.where(finished, mismatches.argmax(axis=1), width)
        active = active[~finished]
        width = min(2 * width, _COMPARISONS_PER_BATCH // (len(active) + 1) + 1)
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_boundary[:-1]
        )
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order, rank


def _find_next_smaller_or_equal(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    min_tree = build_segment_tree(values, np.minimum)
    thresholds = values[indices]
    return find_first_leaf(
        len(min_tree) // 2,
        indices + 1,
        lambda nodes, queries: min_tree[nodes] <= thresholds[queries],
    )
