"""Vectorised search and range utilities for NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers of the half-open ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.append(0, np.cumsum(values, dtype=np.int64))


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the half-open ranges, which may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def mask_to_ranges(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, splitting runs at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list of ``values`` per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_segment_tree(values: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Build an array-backed min or max segment tree. Node ``n`` combines ``2n`` and ``2n + 1``; the leaves come last."""
    level_size = 1 << (len(values) - 1).bit_length()
    tree = np.pad(values, (level_size, level_size - len(values)), "edge")
    while level_size > 1:
        tree[level_size // 2 : level_size] = combine(
            tree[level_size : 2 * level_size : 2],
            tree[level_size + 1 : 2 * level_size : 2],
        )
        level_size //= 2
    return tree


def find_first_leaf(
    num_leaves: int,
    starts: np.ndarray,
    has_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """For each query, find the first matching leaf at or after its start in a tree from ``build_segment_tree``.

    ``has_match(nodes, query_ids)`` returns whether each node's subtree contains a match. Every query must have a match.
    """
    nodes = starts.astype(np.int64) + num_leaves
    query_ids = np.arange(len(starts))
    while len(query_ids := query_ids[~has_match(nodes[query_ids], query_ids)]):
        next_nodes = nodes[query_ids] + 1
        nodes[query_ids] = next_nodes // (next_nodes & -next_nodes)
    query_ids = np.arange(len(starts))
    while len(query_ids := query_ids[nodes[query_ids] < num_leaves]):
        left_children = 2 * nodes[query_ids]
        nodes[query_ids] = left_children + ~has_match(left_children, query_ids)
    return nodes - num_leaves
