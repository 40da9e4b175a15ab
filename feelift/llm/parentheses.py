"""Succinct tree encoded as balanced parentheses with a range min-max tree (Navarro and Sadakane, 2014)."""

from __future__ import annotations

import numpy as np

from feelift.llm.arrays import find_first_leaf, build_segment_tree, prefix_sums

BLOCK_BITS = 64


class BitVector:
    """Bit vector stored in 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.pad(bits, (0, BLOCK_BITS - len(bits) % BLOCK_BITS))
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = prefix_sums(np.bitwise_count(self.blocks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        low_mask = (np.uint64(1) << offset.astype(np.uint64)) - np.uint64(1)
        return self._ones_before[block] + np.bitwise_count(
            self.blocks[block] & low_mask
        )


class BalancedParentheses:
    """Tree in which each node is encoded as an opening parenthesis (True), its children and a closing parenthesis.

    The excess at a position is the number of parentheses still open after it. It changes by one per position, so a
    range of blocks contains a value if and only if that value lies between the range's minimum and maximum excess.
    """

    def __init__(self, is_open: np.ndarray) -> None:
        self._opens = BitVector(is_open)
        self._leaves = BitVector(is_open & ~np.roll(is_open, -1))
        blocks = np.arange(len(self._opens.blocks))
        base_excess = self.excess_before(blocks * BLOCK_BITS)
        deltas = self._changes(blocks)
        self._least = build_segment_tree(base_excess + deltas.min(axis=1), np.minimum)
        self._greatest = build_segment_tree(
            base_excess + deltas.max(axis=1), np.maximum
        )

    def nodes_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes opened before each position. At a node's opening position, this is its preorder index."""
        return self._opens.rank(positions)

    def leaves_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, i.e. ``()`` pairs, that start before each position."""
        return self._leaves.rank(positions)

    def excess_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the unclosed parentheses before each position. At a node's opening position, this is its depth."""
        return 2 * self._opens.rank(positions) - positions

    def find_close(self, positions: np.ndarray, levels_up: int = 0) -> np.ndarray:
        """Return the closing position of the node opened at each position, or of its ancestor ``levels_up`` above."""
        targets = self.excess_before(positions) - levels_up
        blocks = positions // BLOCK_BITS
        closes = self._scan(blocks, targets, after=positions)
        pending = np.flatnonzero(closes < 0)
        pending_targets = targets[pending]

        def contains_target(segments: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
            return (self._least[segments] <= pending_targets[query_idx]) & (
                pending_targets[query_idx] <= self._greatest[segments]
            )

        closes[pending] = self._scan(
            find_first_leaf(
                len(self._least) // 2, blocks[pending] + 1, contains_target
            ),
            pending_targets,
            after=positions[pending],
        )
        return closes

    def _changes(self, blocks: np.ndarray) -> np.ndarray:
        """Return the excess at each bit of the given blocks, relative to the start of its block."""
        bits = np.unpackbits(
            self._opens.blocks[blocks].view(np.uint8), bitorder="little"
        ).view(np.int8)
        return np.cumsum(2 * bits.reshape(-1, BLOCK_BITS) - 1, axis=1, dtype=np.int8)

    def _scan(
        self, blocks: np.ndarray, targets: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Return the first position past ``after`` with the target excess in each block, or -1 if there is none."""
        starts = blocks * BLOCK_BITS
        matches = (
            self._changes(blocks) == (targets - self.excess_before(starts))[:, None]
        )
        matches &= np.arange(BLOCK_BITS) > (after - starts)[:, None]
        return np.where(matches.any(axis=1), starts + matches.argmax(axis=1), -1)
