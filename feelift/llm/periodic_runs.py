"""Detect and collapse periodic runs of repeated words, such as those in looping model output.

A square (tandem repeat) is a word sequence that occurs twice in a row. It is branching if the next word does not
continue the repetition, so every run ends in a branching square. Its two halves start in different children of the
LCP interval whose depth equals its period, so scanning all children except the largest finds every branching
square in O(n log n) time (Stoye and Gusfield, 2002). Left-rotating a branching square as far as possible yields
its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct, when

from feelift.llm.arrays import ranges_to_mask, lists, ranges, records, prefix_sums
from feelift.llm.suffix_array import LCPIntervals, SuffixArray, match_lengths
from feelift.llm.text import TokenizedTexts, from_bytes, get_row_slices, whole_text
from feelift.sources.shipping import ship_library

_SLICE_BYTES = 256 * 1024  # small enough for a slice's arrays to stay in the CPU cache
_SUFFIXES_AT_ONCE = 1 << 20
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RUNS_SCHEMA = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum size of a run: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def shortest(self, period: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


def mark_runs(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Annotate each document with its periodic runs and its text with the repeats removed.

    Words are split on ASCII whitespace and compared exactly. Runs are maximal in both directions and reported
    with their smallest period. They may overlap or be nested. The following columns are added, overwriting any
    with the same names:

    - ``n_words``: the word count;
    - ``runs``: each run's ``start`` (0-based word index), ``length`` and ``period``, sorted by start, then period;
    - ``collapsed``: the text with every word after the first period of any run removed, along with its preceding
      whitespace. The rest of the text is unchanged.

    Null or blank text has no words and no runs, and null collapses to an empty string. Rows are processed
    independently, regardless of ``doc_id``, and empty input yields empty output. No shuffle is required. Texts
    are searched in full at any length, using about 200 bytes of memory per word.
    """
    ship_library(documents.sparkSession)

    @arrow_udf(_RUNS_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_runs_in_texts(texts[row_slice], thresholds)
                for row_slice in get_row_slices(texts, _SLICE_BYTES)
            ]
        )

    marked = documents.withColumn("runs", find_runs_udf(whole_text()))
    return marked.withColumns(
        {name: col(f"runs.{name}") for name in ("n_words", "runs", "collapsed")}
    )


def collapse_runs(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Replace ``text`` with the ``collapsed`` text from ``mark_runs``, leaving documents without runs unchanged."""
    marked = mark_runs(documents.select(struct("*").alias("row"), "text"), thresholds)
    text = when(size("runs") > 0, col("collapsed")).otherwise(col("text"))
    return marked.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_runs(
    symbols: np.ndarray, thresholds: RepetitionThresholds
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and periods of all runs, sorted by start, then period.

    The last symbol must be a unique sentinel.
    """
    suffix_array = SuffixArray(symbols)
    intervals = suffix_array.intervals()
    # Each full period of a run adds one suffix to the interval of its last square, so smaller intervals can be pruned.
    has_enough_suffixes = (
        intervals.high - intervals.low
        >= thresholds.shortest(intervals.depth) // intervals.depth
    )
    squares = [
        _find_branching_squares(suffix_array, batch)
        for batch in _batch_intervals(intervals.take(has_enough_suffixes))
    ]
    start, length, period = _rotate_into_runs(symbols, *np.hstack(squares))
    valid_idx = np.flatnonzero(length >= thresholds.shortest(period))
    valid_idx = valid_idx[np.lexsort((period[valid_idx], start[valid_idx]))]
    return start[valid_idx], length[valid_idx], period[valid_idx]


def _batch_intervals(intervals: LCPIntervals) -> Iterator[LCPIntervals]:
    """Split the intervals into batches whose suffixes, excluding each largest child, fit in memory."""
    cumulative_sizes = np.cumsum(
        intervals.high - intervals.low - (intervals.large_high - intervals.large_low)
    )
    split_points = np.flatnonzero(np.diff(cumulative_sizes // _SUFFIXES_AT_ONCE)) + 1
    return map(intervals.take, np.split(np.arange(len(cumulative_sizes)), split_points))


def _find_branching_squares(
    suffix_array: SuffixArray, intervals: LCPIntervals
) -> np.ndarray:
    """Return the ends and periods of the branching squares whose halves diverge in one of the given intervals."""
    starts = np.append(intervals.low, intervals.large_high)
    ends = np.append(intervals.large_low, intervals.high)
    enclosing = intervals.take(
        np.repeat(np.tile(np.arange(len(intervals.low)), 2), ends - starts)
    )
    suffix = suffix_array.order[ranges(starts, ends)]
    rank_ahead = suffix_array.place[suffix + enclosing.depth]
    rank_behind = suffix_array.place[suffix - enclosing.depth]

    first_half = np.flatnonzero(
        (enclosing.low <= rank_ahead) & (rank_ahead < enclosing.high)
    )
    period = enclosing.depth[first_half]
    end = suffix[first_half] + 2 * period
    is_branching = suffix_array.symbols[end] != suffix_array.symbols[end - period]
    # The largest child is not scanned, so a square starting there is found by looking back from its second half.
    second_half = (
        (suffix >= enclosing.depth)
        & (enclosing.large_low <= rank_behind)
        & (rank_behind < enclosing.large_high)
    )
    return np.hstack(
        [
            [end[is_branching], period[is_branching]],
            [(suffix + enclosing.depth)[second_half], enclosing.depth[second_half]],
        ]
    )


def _rotate_into_runs(
    symbols: np.ndarray, end: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs that end in the given squares.

    Among squares with the same end, the shortest is rotated first. Squares contained in its run have a multiple
    of its period and are merged into it. This takes at most log n iterations, regardless of the repeat count.
    """
    order = np.lexsort((period, end))
    end = end[order]
    period = period[order]
    runs = [np.empty((3, 0), np.int64)]
    while len(end):
        run_end, shortest_idx, run_idx = np.unique(
            end, return_index=True, return_inverse=True
        )
        min_period = period[shortest_idx]
        length = 2 * min_period + match_lengths(
            symbols, run_end - 2 * min_period - 1, run_end - min_period - 1, -1
        )
        runs.append(np.stack([run_end - length, length, min_period]))
        exceeds_run = 2 * period > length[run_idx]
        end = end[exceeds_run]
        period = period[exceeds_run]
    return np.hstack(runs)


def _find_runs_in_texts(texts: pa.Array, thresholds: RepetitionThresholds) -> pa.Array:
    """Find runs in a batch of texts with one suffix array. Disjoint alphabets prevent matches across texts."""
    words = TokenizedTexts(texts, _WHITESPACE_TABLE)
    encoded = words.values.dictionary_encode()
    alphabet_offsets = np.repeat(
        np.arange(len(texts)) * len(encoded.dictionary), np.diff(words.bounds)
    )
    start, length, period = find_runs(
        np.append(1 + alphabet_offsets + encoded.indices.to_numpy(), 0), thresholds
    )
    runs = records(
        start=start - words.bounds[words.text_of(start)], length=length, period=period
    )
    return records(
        n_words=np.diff(words.bounds),
        runs=lists(runs, np.searchsorted(start, words.bounds)),
        collapsed=_remove_words(
            words,
            np.flatnonzero(
                ranges_to_mask(start + period, start + length, len(words.starts))
            ),
        ),
    )


def _remove_words(words: TokenizedTexts, drop_idx: np.ndarray) -> pa.Array:
    """Remove the given words and their preceding whitespace. ``drop_idx`` must not include a text's first word."""
    starts = words.ends[drop_idx - 1]
    ends = words.ends[drop_idx]
    bounds = (
        words.text_bounds
        - prefix_sums(ends - starts)[np.searchsorted(drop_idx, words.bounds)]
    )
    return from_bytes(np.delete(words.data, ranges(starts, ends)), bounds).cast(
        pa.string()
    )
