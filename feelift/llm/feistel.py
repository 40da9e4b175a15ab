"""A keyed pseudorandom permutation of 0 to n - 1 that any task can evaluate at any index without a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np

_ROUNDS = 6


class FeistelPermutation:
    """A Feistel network over the next power of four, restricted to ``size`` by cycle-walking.

    Out-of-range values are passed through the network again until they are in range (Black and Rogaway, 2002).
    """

    def __init__(self, size: int, key: int | str) -> None:
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(str(key).encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise IndexError(f"indices must lie between 0 and {self._size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (
                _splitmix64_finalize(right + round_key) & self._mask
            )
        return right << self._half_bits | left


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
