"""Text normalisation and word tokenisation helpers shared by the operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
)

from feelift.llm.arrays import mask_to_ranges, prefix_sums

# Matches a run of ASCII alphanumerics and non-ASCII characters. Behaves identically in Java and Python.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SLICE_BYTES = 8 * 1024 * 1024
CHUNK_BYTES = 256 * 1024

_WHITESPACE = re.compile(rb"\s")


def whole_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 for Python: nulls become empty strings and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def split_lowercase_words(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z so the result is independent of locale and Unicode version."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches on row boundaries so that each holds at most ``max_bytes`` of ``text`` plus one row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in get_row_slices(batch["text"], max_bytes)
        )


def get_row_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Return slices of consecutive rows, each holding at most ``max_bytes`` plus one row."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    _, starts = np.unique(slice_ids, return_index=True)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.large_binary())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """The words of a batch of texts, flattened into one array, with their offsets in the concatenated bytes.

    ``translation_table`` is a ``bytes.translate`` table that normalises word bytes and maps all others to spaces.
    The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self.data, self.text_bounds = to_byte_buffer(texts)
        normalised = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        word_mask = normalised != ord(" ")
        self.starts, self.ends = mask_to_ranges(word_mask, self.text_bounds)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.values = from_bytes(
            normalised[word_mask], prefix_sums(self.ends - self.starts)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


def iter_word_chunks(
    text: bytes, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace and yield the words in non-empty lists of about ``chunk_bytes`` each."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE.search(text, start + chunk_bytes)
        end = separator.end() if separator else len(text)
        if words := text[start:end].split():
            yield words
        start = end
