"""Tests for periodic run detection and collapsing. All texts are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feelift.llm import periodic_runs
from feelift.llm.periodic_runs import (
    RepetitionThresholds,
    collapse_runs,
    find_runs,
    mark_runs,
)
from feelift.llm.suffix_array import SuffixArray
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, to_sorted_tuples, prose

REPEATED_SEGMENT_STRATEGY = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 7)
)
REPETITIVE_SEQUENCE_STRATEGY = st.tuples(
    st.lists(REPEATED_SEGMENT_STRATEGY, max_size=5), st.integers(1, 4)
).map(
    lambda spec: [
        symbol for segment, repeats in spec[0] for symbol in segment * repeats
    ]
    * spec[1]
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by brute force, keeping the smallest period for each span."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if (length := i + period - start) >= max(
                    min_words, min_repeats * period
                ):
                    periods.setdefault((start, length), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_retained_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def find_run_tuples(symbols: list[int], *thresholds: int) -> list[tuple]:
    return list(
        zip(
            *(
                column.tolist()
                for column in find_runs(
                    np.array([*symbols, 0]), RepetitionThresholds(*thresholds)
                )
            )
        )
    )


@given(REPETITIVE_SEQUENCE_STRATEGY)
@settings(deadline=None)
def test_suffix_array_lcp_and_intervals_match_brute_force(symbols):
    text = [*symbols, 0]
    order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        next(n for n in range(len(text)) if text[a + n] != text[b + n])
        for a, b in zip(order, order[1:])
    ]
    suffix_array = SuffixArray(np.array(text))
    assert (suffix_array.order.tolist(), suffix_array.shared.tolist()) == (
        order,
        [0, *lcp, 0],
    )

    prefixes = {
        tuple(text[start : start + length])
        for start, length in zip(order, lcp)
        if length
    }
    for depth, low, high, largest_child_low, largest_child_high in zip(
        *suffix_array.intervals()
    ):
        prefix = text[order[low] : order[low] + depth]
        prefixes.remove(tuple(prefix))
        assert [
            start for start in order if text[start : start + depth] == prefix
        ] == order[low:high]
        next_symbols = [text[start + depth] for start in order[low:high]]
        assert largest_child_high - largest_child_low == max(
            map(next_symbols.count, next_symbols)
        )
    assert not prefixes


@given(REPETITIVE_SEQUENCE_STRATEGY, st.sampled_from([(2, 2), (6, 4), (9, 3)]))
@settings(max_examples=400, deadline=None)
def test_runs_match_brute_force(symbols, thresholds):
    assert find_run_tuples(symbols, *thresholds) == reference_runs(symbols, *thresholds)


def test_finds_dense_runs_in_fibonacci_word_with_small_batches(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_SUFFIXES_AT_ONCE", 50)
    previous, word = [1], [1, 2]
    while len(word) < 900:
        previous, word = word, word + previous
    assert find_run_tuples(word, 2, 2) == reference_runs(word, 2, 2)


def test_marks_and_collapses_nested_and_overlapping_runs(spark):
    texts = {
        1: "  Intro:\n\nno no\tno no no no,\nend ",
        2: "Intro:\n\nno no\tno no no no\nend ",
        3: "a a a a a a b " * 4 + "a c",
        4: "x y x y x y x y x y y y y y y",
        5: "No no no no no no",
    }
    marked_rows = mark_runs(
        documents(spark, list(texts.items()), partitions=1)
    ).collect()
    assert {
        row.doc_id: (list(map(tuple, row.runs)), row.collapsed) for row in marked_rows
    } == {
        1: ([], texts[1]),
        2: ([(1, 6, 1)], "Intro:\n\nno\nend "),
        3: ([(0, 6, 1), (0, 29, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b c"),
        4: ([(0, 10, 2), (9, 6, 1)], "x y"),
        5: ([], texts[5]),
    }


def test_runs_do_not_cross_document_boundaries(spark):
    rows = (
        [(doc_id, prose(doc_id, doc_id, 3)) for doc_id in range(80)]
        + [(99, "w1 w1 w1")] * 9
        + EDGE_CASE_DOCUMENTS
    )
    marked_rows = mark_runs(
        documents(spark, rows, extra=("runs", "collapsed", "n_words"))
    ).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), split(row.collapsed))
        for row in marked_rows
    ]
    reference = [
        (doc_id, split(text), reference_runs(split(text))) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(words), runs, reference_retained_words(words, runs))
        for doc_id, words, runs in reference
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_handles_long_texts_and_long_periods(spark):
    segment = " ".join(f"v{i}" for i in range(30_000))
    rows = [
        (1, "ha " * 300_000),
        (2, f"first {segment} {segment} {segment} {segment} v0 last"),
    ]
    marked_rows = sorted(
        mark_runs(documents(spark, rows))
        .select("doc_id", "runs", "collapsed")
        .collect()
    )
    assert marked_rows == [
        (1, [(0, 300_000, 1)], "ha "),
        (2, [(1, 120_001, 30_000)], f"first {segment} last"),
    ]


def test_collapse_runs_preserves_other_rows_and_columns(spark):
    df = documents(
        spark, [(1, "go " * 6 + "on"), *EDGE_CASE_DOCUMENTS], extra=("row", "runs")
    )
    expected = [
        (*row, "other", "other") for row in [(1, "go on"), *EDGE_CASE_DOCUMENTS]
    ]
    assert to_sorted_tuples(collapse_runs(df).collect()) == to_sorted_tuples(expected)
    assert collapse_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RepetitionThresholds(min_repeats=1)
