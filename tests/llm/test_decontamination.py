import hashlib
import pickle
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feelift.llm import queries
from feelift.llm.decontamination import (
    WindowMatcher,
    drop_contaminated,
    mark_contamination,
)
from feelift.llm.word_automaton import NO_WORD, WordAutomaton
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    reference_words,
    prose,
)


def reference_matches(rows, items, window_size: int) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words, matched_positions, matched_ids = reference_words(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=4)),
    st.lists(st.integers(NO_WORD, 2), max_size=200),
)
@settings(deadline=None)
def test_automaton_finds_all_patterns_ending_at_each_word(patterns, text):
    lengths = np.array(list(map(len, patterns)), np.int64)
    automaton = WordAutomaton(
        np.array(sum(patterns, []), np.int64), np.cumsum(lengths) - lengths, lengths, 3
    )
    text *= 3
    for end, match in enumerate(
        automaton.match[automaton.scan(np.array(text, np.int64))], 1
    ):
        actual = set()
        while match:
            actual.update(np.flatnonzero(automaton.ends == match).tolist())
            match = automaton.shorter_match(match)
        assert actual == {
            index
            for index, pattern in enumerate(patterns)
            if text[:end][-len(pattern) :] == pattern
        }


def test_large_benchmark_uses_one_automaton_and_one_scan(spark, tmp_path, capsys):
    items = [(item_id, prose(item_id, 80, 100_000)) for item_id in range(10_000)]
    rows = [
        (
            n,
            f"{prose(n + 0.5, 99, 10**5)} {items[97 * n][1][: 4 * n]} {items[n][1][-3 * n :]}",
        )
        for n in range(99)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")
    marked_df = mark_contamination(
        spark.read.parquet(f"{tmp_path}/documents"), benchmark(spark, items)
    )
    marked_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Scan")
        == plan.count("FileScan")
        == plan.count("ArrowEvalPython")
        == 1
        and "Exchange" not in plan
    )
    actual = marked_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_matches(rows, items, 10)
    )
    assert (
        len(pickle.dumps(WindowMatcher(benchmark(spark, items).toArrow(), 10)))
        < 130_000_000
    )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        mark_contamination(
            marked_df, benchmark(spark, items[:9]), max_benchmark_bytes=1000
        )


def test_contamination_matches_brute_force(spark):
    items = [(item_id, prose(item_id, 3 + item_id, 9)) for item_id in range(13)]
    items += [
        (20, None),
        (21, " ?! "),
        (22, "ÉCOLE"),
        (22, "ÉCOLE"),
        (None, "no id"),
        (23, "one"),
    ]
    rows = [
        (doc_id, prose(50 + doc_id, 10 * doc_id, 9)) for doc_id in range(30)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(40, "someone école"), (41, prose(1, 100_000, 9))]
    df = documents(spark, rows, extra=("spans", "n_hit", "window"))
    marked_df = mark_contamination(df, benchmark(spark, items), 5)
    actual = marked_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_matches(rows, items, 5)
    )


def test_span_offsets_index_original_text(spark):
    # The question and answer are synthetic test data.
    items_df = spark.createDataFrame(
        [(7, "What is the café called?", "Blue Door")],
        ["item_id", "question", "answer"],
    )
    text = "🙂 Quiz:  WHAT is -- the\ncafé called?! It is the (blue) door."
    row = mark_contamination(
        documents(spark, [(1, text)]), items_df, 3, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is -- the\ncafé called",
        "blue) door",
    ]
    assert [(span.first_word, span.end_word) for span in row.spans] == [
        (2, 7),
        (10, 12),
    ]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_input(spark):
    df = documents(
        spark, [(1, "The answer is 42"), *EDGE_CASE_DOCUMENTS], extra=("n_hit", "row")
    )
    items_df = benchmark(spark, [(1, "answer is 42")])
    assert to_sorted_tuples(
        drop_contaminated(df, items_df).collect()
    ) == to_sorted_tuples((*row, "other", "other") for row in EDGE_CASE_DOCUMENTS)
    assert drop_contaminated(df, benchmark(spark, [])).count() == df.count()
    assert drop_contaminated(documents(spark, []), items_df).collect() == []


def test_benchmark_contamination_query_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_matches(
            sample_documents, items, 10
        )
    ]
    assert sorted(
        queries.benchmark_contamination(spark, sample_dir).drop("spans").collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
