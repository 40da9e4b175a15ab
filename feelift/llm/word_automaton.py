"""An Aho-Corasick automaton (Aho and Corasick, 1975) over word IDs, stored in flat arrays."""

from __future__ import annotations

import numpy as np

ROOT, NO_WORD = 0, -1

_LANE_LENGTH_IN_DEPTHS = (
    12  # Scan lane length, as a multiple of the longest pattern's length
)


class WordAutomaton:
    """Multi-pattern matcher for the patterns ``words[start : start + length]``, with IDs below ``alphabet_size``.

    States are numbered by depth, parent and word, so their incoming edges form one sorted array and each state
    takes 17 bytes regardless of word length. ``ends`` holds each pattern's terminal state and ``depth`` holds each
    state's depth in words. ``match`` maps each state to the longest pattern ending there, or to the root if none does.
    """

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        alphabet_size: int,
    ) -> None:
        self._alphabet = alphabet_size
        self._longest = int(lengths.max(initial=1))
        self.ends = np.zeros(len(starts), np.int64)
        levels = [np.array([-1])]
        num_states = 1
        for depth in range(self._longest):
            active_patterns = np.flatnonzero(lengths > depth)
            edge_keys = (
                self.ends[active_patterns] * alphabet_size
                + words[starts[active_patterns] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.ends[active_patterns] = num_states + edge_indices
            levels.append(edges)
            num_states += len(edges)
        self._edges = np.concatenate(levels)
        self._from_root = np.zeros(alphabet_size + 1, np.int32)
        self._from_root[levels[1]] = 1 + np.arange(len(levels[1]))
        self.depth = np.repeat(
            np.arange(len(levels), dtype=np.min_scalar_type(len(levels))),
            list(map(len, levels)),
        )

        self._failure, self.match = np.zeros((2, num_states), np.int32)
        self.match[self.ends] = self.ends
        for depth in range(2, len(levels)):
            level = slice(*np.searchsorted(self.depth, [depth, depth + 1]))
            parents, last_words = np.divmod(self._edges[level], alphabet_size)
            self._failure[level] = self._step(self._failure[parents], last_words)
            self.match[level] = np.where(
                self.match[level], self.match[level], self.match[self._failure[level]]
            )

    def scan(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word of a text. ``NO_WORD`` represents any word that is in no pattern.

        A state depends on at most as many words as the longest pattern has. The text is therefore split into
        lanes that overlap by that much, and each vectorized step advances all lanes at once.
        """
        lane_length = _LANE_LENGTH_IN_DEPTHS * self._longest
        overlap = self._longest - 1
        padded = np.pad(
            words,
            (overlap, lane_length - len(words) % lane_length),
            constant_values=NO_WORD,
        )
        columns = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + lane_length
        )[::lane_length].T.copy()
        states = np.zeros((len(columns) + 1, columns.shape[1]), np.int32)
        for i, column in enumerate(columns):
            states[i + 1] = self._step(states[i], column)
        return states[overlap + 1 :].T.ravel()[: len(words)]

    def shorter_match(self, matches: np.ndarray) -> np.ndarray:
        """Return the next shorter pattern ending at the same position as each match, or the root if there is none."""
        return self.match[self._failure[matches]]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links until a matching edge is found."""
        next_states = self._from_root[words]
        pending = np.flatnonzero((states != ROOT) & (words != NO_WORD))
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * self._alphabet + words[pending]
            targets = np.searchsorted(self._edges, edge_keys)
            found = self._edges.take(targets, mode="clip") == edge_keys
            next_states[pending[found]] = targets[found]
            states = self._failure[states]
            unresolved = ~found & (states != ROOT)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states
