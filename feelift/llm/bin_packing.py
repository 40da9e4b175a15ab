"""Bin packing on a histogram of lengths. Running time depends on the bin capacity, not on the number of items."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import accumulate, chain, islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of identical bins: ``bins`` is their count and ``contents`` holds ``(length, items per bin)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign the provably optimal bins by dominance reduction, then pack the rest with best-fit decreasing."""
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction, returning bins of an optimal packing and the remaining item counts.

    A set of up to three items is fixed as a bin if it dominates every other feasible set containing its first item.
    It stays dominant as items are removed, so the pattern is repeated as many times as the counts allow.
    """
    counts = {
        length: histogram[length] for length in sorted(histogram) if histogram[length]
    }
    fixed_patterns, changed = [], True
    while changed:
        changed = False
        for length in reversed(list(counts)):
            while (
                length in counts
                and (partners := _find_dominant_partners(length, counts, capacity))
                is not None
            ):
                contents = Counter((length, *partners))
                num_bins = min(
                    counts[item_length] // items_per_bin
                    for item_length, items_per_bin in contents.items()
                )
                for item_length, items_per_bin in contents.items():
                    counts[item_length] -= num_bins * items_per_bin
                    if not counts[item_length]:
                        del counts[item_length]
                fixed_patterns.append(BinPattern(tuple(contents.items()), num_bins))
                changed = True
    return fixed_patterns, counts


def _find_dominant_partners(
    length: int, counts: dict[int, int], capacity: int
) -> tuple[int, ...] | None:
    """Return the dominant lengths to pack with an item, or None if no rule applies. ``counts`` must be in ascending key order."""
    free_space = capacity - length
    lengths = list(counts)

    def iter_candidates():
        """Iterate over the other items that fit, shortest first. No rule needs more than three of the same length."""
        candidate_lengths = lengths[: bisect_right(lengths, free_space)]
        return chain.from_iterable(
            repeat(other, min(counts[other] - (other == length), 3))
            for other in candidate_lengths
        )

    if counts.get(free_space, 0) > (free_space == length):
        return (free_space,)
    max_partners = sum(
        total <= free_space for total in accumulate(islice(iter_candidates(), 3))
    )
    if max_partners == 3:
        return None
    items = list(iter_candidates())
    if max_partners < 2:
        return tuple(items[-1:])
    lo, hi = _find_best_fit_pair(items, free_space)
    if items[-1] >= items[lo] + items[hi]:
        return (items[-1],)
    no_pair_between = hi - lo <= 2 or items[lo + 1] + items[lo + 2] > free_space
    return (
        (items[hi], items[lo]) if items[hi] == items[-1] and no_pair_between else None
    )


def _find_best_fit_pair(items: list[int], free_space: int) -> tuple[int, int]:
    """Return the indices of the pair in sorted ``items`` with the largest sum that fits in ``free_space``."""
    lo, hi, pairs = 0, len(items) - 1, []
    while lo < hi:
        if items[lo] + items[hi] > free_space:
            hi -= 1
        else:
            pairs.append((items[lo] + items[hi], hi, lo))
            lo += 1
    _, hi, lo = max(pairs)
    return lo, hi


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin with enough space. Identical bins are filled as a batch."""
    patterns_by_space: dict[int, list[BinPattern]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            free_space = min(
                (
                    space
                    for space in patterns_by_space
                    if space >= length and patterns_by_space[space]
                ),
                default=capacity,
            )
            contents, num_bins = (
                patterns_by_space[free_space].pop()
                if free_space < capacity
                else BinPattern((), remaining)
            )
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            patterns_by_space[free_space - items_per_bin * length].append(
                BinPattern((*contents, (length, items_per_bin)), bins_used)
            )
            if bins_used < num_bins and contents:
                patterns_by_space[free_space].append(
                    BinPattern(contents, num_bins - bins_used)
                )
            remaining -= bins_used * items_per_bin
    return [
        pattern
        for space in sorted(patterns_by_space)
        for pattern in patterns_by_space[space]
    ]
