"""Array-based LSH forest (Bawa, Condie and Ganesan, 2005) and top-k search within one key range of a tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HASH_BITS = 40
SALT_BITS = 16  # low-order bits, so that entries with identical hashes can still be range-partitioned
TREE_SHIFT = HASH_BITS + SALT_BITS
MAX_TREES = 127

_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LSHForest:
    """LSH forest in which each tree is a sorted array of keys.

    A key is the tree index followed by the vector's hash, which has one bit per random hyperplane. Vectors are
    augmented with an extra coordinate so that they all have norm ``scale``, the maximum input norm (Neyshabur and
    Srebro, 2015). This reduces maximum inner product search to finding the smallest angle.
    """

    trees: int
    scale: float
    seed: int

    def vector_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's unsalted key in every tree."""
        extra_coordinate = np.sqrt(
            np.maximum(1 - (stable_norms(vectors) / self.scale) ** 2, 0)
        )
        return self._keys(np.column_stack([vectors / self.scale, extra_coordinate]))

    def query_keys(self, queries: np.ndarray) -> np.ndarray:
        return self._keys(
            np.column_stack(
                [queries / stable_norms(queries)[:, None], np.zeros(len(queries))]
            )
        )

    def ascent(
        self, queries: np.ndarray, min_scores: np.ndarray, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive key bounds of the prefix to search for each query and tree.

        Trees are ascended synchronously, level by level and one tree at a time within a level, until a vector with
        the query's minimum score would be found with probability ``recall``. The root of any one tree covers all
        vectors.
        """
        collision_prob = (
            1
            - np.arccos(
                np.clip(min_scores / stable_norms(queries) / self.scale - 1e-9, -1, 1)
            )
            / np.pi
        )
        prefix_lengths = np.arange(HASH_BITS + 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            log_miss = np.log1p(
                -(np.nan_to_num(collision_prob)[:, None] ** prefix_lengths)
            )
            max_log_miss = np.log1p(-recall)
            level = (self.trees * log_miss[:, :-1] <= max_log_miss).sum(
                axis=1, keepdims=True
            ) - 1
            level_log_miss, child_log_miss = (
                np.take_along_axis(log_miss, length, axis=1)
                for length in (level, level + 1)
            )
            trees_to_ascend = np.where(
                level > 0,
                (max_log_miss - self.trees * child_log_miss)
                / (level_log_miss - child_log_miss),
                1,
            )
        prefix_lengths = np.minimum(
            level + (np.arange(self.trees) >= trees_to_ascend), HASH_BITS
        )
        return prefix_bounds(self.query_keys(queries), prefix_lengths)

    def _keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        hyperplanes = np.random.default_rng(self.seed).standard_normal(
            (unit_vectors.shape[1], self.trees * HASH_BITS)
        )
        hashes = np.zeros((len(unit_vectors), self.trees, 8), np.uint8)
        bits = np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
        hashes[:, :, -HASH_BITS // 8 :] = bits.reshape(len(hashes), self.trees, -1)
        return (
            hashes.view(">i8")[:, :, 0] << SALT_BITS
            | np.arange(self.trees) << TREE_SHIFT
        )


def prefix_bounds(
    keys: np.ndarray, prefix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest and highest keys that share each key's tree and first ``prefix_lengths`` hash bits."""
    suffix_mask = (1 << (TREE_SHIFT - prefix_lengths)) - 1
    return keys & ~suffix_mask, keys | suffix_mask


class TreeRange:
    """A contiguous range of entries from one tree, with their vectors."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._rounding = (
            4 * vectors.shape[1] * np.finfo(np.float64).eps * np.abs(vectors).max()
        )

    def descend(
        self, keys: np.ndarray, min_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of each key's longest prefix that matches at least ``min_entries`` entries in this range.

        Falls back to the bounds of the whole tree if no prefix does.
        """
        lows, highs = prefix_bounds(keys[:, None], np.arange(HASH_BITS + 1))
        has_enough = (
            np.searchsorted(self._keys, highs, "right")
            - np.searchsorted(self._keys, lows)
            >= min_entries
        )
        return prefix_bounds(keys, np.maximum(has_enough.sum(axis=1) - 1, 0))

    def best(
        self,
        queries: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, ids and scores of each query's top ``k`` entries within its key bounds.

        Entries below the query's minimum score are excluded. Queries that share a prefix are scored against its
        entries with one matrix multiplication per batch.
        """
        spans = np.searchsorted(self._keys, lows) * (
            len(self._keys) + 1
        ) + np.searchsorted(self._keys, highs, "right")
        order = np.argsort(spans)
        for group in np.split(order, np.flatnonzero(np.diff(spans[order])) + 1):
            start, end = divmod(int(spans[group[0]]), len(self._keys) + 1)
            batch_size = _SCORES_PER_BATCH // (end - start + 1) + 1
            for offset in range(0, len(group) if end > start else 0, batch_size):
                batch = group[offset : offset + batch_size]
                query_idx, ids, scores = self._best_between(
                    queries[batch], min_scores[batch], start, end, k
                )
                yield batch[query_idx], ids, scores

    def _best_between(
        self, queries: np.ndarray, min_scores: np.ndarray, start: int, end: int, k: int
    ) -> tuple:
        """Return each query's top ``k`` entries between positions ``start`` and ``end``.

        Rounding in a matrix product varies with position, so all candidates within the error tolerance are rescored.
        """
        approx_scores = queries @ self._vectors[start:end].T
        tolerance = self._rounding * np.abs(queries).sum(axis=1)
        is_candidate = ~(approx_scores < (min_scores - tolerance)[:, None])
        if len(prune_idx := np.flatnonzero(is_candidate.sum(axis=1) > k)):
            is_candidate[prune_idx] &= ~(
                approx_scores[prune_idx]
                < (
                    np.partition(approx_scores[prune_idx], -k)[:, -k]
                    - tolerance[prune_idx]
                )[:, None]
            )
        query_idx, entry_idx = np.nonzero(is_candidate)
        batch_size = _SCORES_PER_BATCH // queries.shape[1] + 1
        batches = [
            slice(offset, offset + batch_size)
            for offset in range(0, len(query_idx) + 1, batch_size)
        ]
        products = (
            queries[query_idx[batch]] * self._vectors[start + entry_idx[batch]]
            for batch in batches
        )
        scores = np.concatenate([terms.sum(axis=1) for terms in products])
        ids = self._ids[start + entry_idx]
        top_k = np.lexsort((ids, -scores, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        top_k = top_k[~(scores[top_k] < min_scores[query_idx[top_k]])]
        return query_idx[top_k], ids[top_k], scores[top_k]


def stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling to avoid overflow and underflow on extreme components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
