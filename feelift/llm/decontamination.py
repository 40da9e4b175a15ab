"""Detect benchmark contamination by matching word n-grams against documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    octet_length,
    struct,
    zeroifnull,
)

from feelift.llm.arrays import (
    ranges_to_mask,
    lists,
    ranges,
    records,
    mask_to_ranges,
    prefix_sums,
)
from feelift.llm.text import WORD_PATTERN, TokenizedTexts, get_row_slices, whole_text
from feelift.llm.word_automaton import NO_WORD, ROOT, WordAutomaton
from feelift.sources.scratch import materialize_and_aggregate
from feelift.sources.shipping import ship_library

MAX_BENCHMARK_BYTES = 64 * 1024 * 1024

_SLICE_BYTES = 4 * 1024 * 1024
_CONTAMINATION_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)
# Lowercases A-Z and maps every non-word byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_texts: Sequence[str] = ("text",),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has an ``item_id`` and the ``item_texts`` columns, such as a question and an answer. An item
    text shorter than ``window`` counts as one window. Matching ignores ASCII case and the separators between words.
    The following columns are added, overwriting any with the same name:

    - ``spans``: the maximal runs of matched words, as word indices (``first_word``, ``end_word``) and as
      code point offsets into the original text (``start``, ``end``), all zero-based and end-exclusive;
    - ``item_ids``: the sorted, distinct ids of the matched items, as strings;
    - ``n_words`` and ``n_hit``: the total word count and the number of words in the spans.

    Documents are scanned in one pass without a shuffle, and each text must fit in memory. The automaton uses up to
    30 times the size of the benchmark text on every worker, so a benchmark larger than ``max_benchmark_bytes``
    raises ValueError before it is collected. Increase the limit if the executors have enough memory.

    A null or empty text has no words, in either table. Duplicate items count once, and an item with a null id
    still matches but is omitted from ``item_ids``. Rows are processed independently, regardless of ``doc_id``.
    An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    matcher = WindowMatcher(
        _collect_benchmark_items(benchmark, item_texts, max_benchmark_bytes), window
    )
    ship_library(documents.sparkSession)
    matcher_bc = documents.sparkSession.sparkContext.broadcast(matcher)

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matcher_bc.value.scan(texts[rows])
                for rows in get_row_slices(texts, _SLICE_BYTES)
            ]
        )

    marked_df = documents.withColumn("spans", scan(whole_text()))
    return marked_df.withColumns(
        {
            name: col(f"spans.{name}")
            for name in ("n_words", "n_hit", "item_ids", "spans")
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the documents in which ``mark_contamination`` finds no match, with their columns unchanged."""
    nested_df = documents.select(struct("*").alias("row"), "text")
    return (
        mark_contamination(nested_df, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _collect_benchmark_items(
    benchmark: DataFrame, item_texts: Sequence[str], max_bytes: int
) -> pa.Table:
    text_col = explode(array(*map(whole_text, item_texts))).alias("text")
    total_bytes = zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    items_df, total_bytes = materialize_and_aggregate(
        benchmark.select(col("item_id").cast("string"), text_col).distinct(),
        total_bytes,
    )
    if total_bytes > max_bytes:
        raise ValueError(
            f"the benchmark has {total_bytes} bytes, more than max_benchmark_bytes={max_bytes}"
        )
    return items_df.toArrow()


class WindowMatcher:
    """An automaton over all word windows of ``items`` (``item_id``, ``text``), with a window-to-item index."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts(items["text"].combine_chunks(), _NORMALIZATION_TABLE)
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        starts = ranges(words.bounds[:-1], words.bounds[:-1] + window_counts)
        lengths = np.minimum(word_counts, window).repeat(window_counts)
        self._vocabulary = encoded.dictionary
        self._automaton = WordAutomaton(
            encoded.indices.to_numpy(), starts, lengths, len(self._vocabulary)
        )

        self._item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids)
            .fill_null(-1)
            .to_numpy()
            .repeat(window_counts)
        )
        self._items_by_end = np.unique(
            (self._automaton.ends * len(self._item_ids) + item_indices)[
                item_indices >= 0
            ]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the matches in each text. The texts are scanned as one sequence, separated by a sentinel word."""
        words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
        word_ids = (
            pc.index_in(words.values, self._vocabulary).fill_null(NO_WORD).to_numpy()
        )
        states = self._automaton.scan(np.insert(word_ids, words.bounds, NO_WORD))
        matches = self._automaton.match[
            np.delete(states, words.bounds + np.arange(len(words.bounds)))
        ]

        match_positions = np.flatnonzero(matches)
        matches, match_bounds = matches[match_positions], np.searchsorted(
            match_positions, words.bounds
        )
        items_per_text = [
            self._items_of(matches[start:end]) for start, end in pairwise(match_bounds)
        ]
        hit_mask = ranges_to_mask(
            match_positions + 1 - self._automaton.depth[matches],
            match_positions + 1,
            len(word_ids),
        )
        return records(
            n_words=np.diff(words.bounds),
            n_hit=np.diff(prefix_sums(hit_mask)[words.bounds]),
            item_ids=lists(
                self._item_ids.take(np.concatenate(items_per_text)),
                prefix_sums(list(map(len, items_per_text))),
            ),
            spans=_build_hit_spans(words, hit_mask),
        )

    def _items_of(self, matches: np.ndarray) -> np.ndarray:
        """Return the item indices of the matched windows and of any shorter windows that are suffixes of them."""
        if not len(matches):
            return matches
        n_items, item_indices = len(self._item_ids), []
        while len(matches := np.unique(matches[matches != ROOT]).astype(np.int64)):
            entries = ranges(
                *np.searchsorted(
                    self._items_by_end, [matches * n_items, (matches + 1) * n_items]
                )
            )
            item_indices.append(self._items_by_end[entries] % n_items)
            matches = self._automaton.shorter_match(matches)
        return np.unique(np.concatenate(item_indices))


def _build_hit_spans(words: TokenizedTexts, hit_mask: np.ndarray) -> pa.Array:
    """Return each text's runs of matched words, mapped back to code point offsets in the original text."""
    starts, ends = mask_to_ranges(hit_mask, words.bounds)
    text_indices = words.text_of(starts)
    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    base_word = words.bounds[text_indices]
    base_code_point = to_code_point_offsets(words.text_bounds[text_indices])
    spans = records(
        first_word=starts - base_word,
        end_word=ends - base_word,
        start=to_code_point_offsets(words.starts[starts]) - base_code_point,
        end=to_code_point_offsets(words.ends[ends - 1]) - base_code_point,
    )
    return lists(spans, np.searchsorted(starts, words.bounds))
