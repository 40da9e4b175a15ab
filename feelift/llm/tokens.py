"""Tokenize documents into token IDs using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from feelift.llm.text import split_batches_by_size, whole_text
from feelift.sources.shipping import ship_library

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CACHE_BYTES = 48 * 1024 * 1024
_BYTE_LEVEL_SPACE = "Ġ"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and end-of-document token ID. Executors do not need a copy of the file."""

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = 0) -> Vocabulary:
        """Load a tokenizer definition, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(vocab_path.read_text(encoding="utf-8"), end_id)

    @property
    def narrowest_dtype(self) -> str:
        """The smallest little-endian unsigned dtype that fits every token ID."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 2**16 else "<u4"


class CachingEncoder:
    """Tokenizer wrapper that produces identical token IDs but caches them per distinct word.

    A byte-level tokenizer never merges a word with the whitespace, comma or period that follows it, so
    text can be split there and encoded chunk by chunk. Other tokenizers receive the unsplit text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _preserves_word_boundaries(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the end offset of each text's tokens."""
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        _, offsets, data = texts.buffers()
        chunk_offsets = text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        if self._cuts_words:
            word_ends = _find_word_boundaries(
                np.frombuffer(data, np.uint8, text_offsets[-1])
            )
            chunk_offsets = np.insert(
                word_ends, np.searchsorted(word_ends, text_offsets), text_offsets
            )
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
        ).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets[1:])],
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(uncached))
        ids = pa.array(
            list(map(self._ask_tokenizer, uncached.to_pylist())), self._ids.type
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, uncached]
        ), pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices)

    def _ask_tokenizer(self, chunk: str) -> list[int]:
        if (
            self._cuts_words
            and chunk[:1] == " "
            and chunk.isascii()
            and chunk[1:].isalpha()
        ):
            return [
                token.id
                for token in self._tokenizer.model.tokenize(
                    _BYTE_LEVEL_SPACE + chunk[1:]
                )
            ]
        return self._tokenizer.encode(chunk, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_conflicting_added_tokens = any(
        token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s,.]|^[A-Za-z]+$", token["content"])
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition.get("normalizer")
            or has_conflicting_added_tokens
        )
    )


def _find_word_boundaries(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return byte offsets where whitespace follows visible ASCII or U+00C0 to U+07FF, or punctuation follows a-z."""
    lead_byte = utf8_bytes[:-2]
    prev_byte = utf8_bytes[1:-1]
    current_byte = utf8_bytes[2:]
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_whitespace = (current_byte == ord(" ")) | (current_byte == ord("\n"))
    is_punctuation = (current_byte == ord(",")) | (current_byte == ord("."))
    return 2 + np.flatnonzero(
        (after_visible & is_whitespace) | (after_letter & is_punctuation)
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


@dataclass(frozen=True)
class EncodedDocuments:
    """Concatenated token IDs for a batch of documents, including end-of-document tokens.

    The tokens of document ``i`` are ``ids[bounds[i]:bounds[i + 1]]``.
    """

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def cut_at(self, offsets: np.ndarray, dtype: str) -> pa.Array:
        """Split the token IDs at the given offsets and return each slice as a binary value."""
        data = self.ids.astype(dtype)
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def map_encoded_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    to_batch: Callable[[EncodedDocuments], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize documents without a shuffle, in batches of a few megabytes, and apply ``to_batch`` to each batch.

    A null or empty text produces only the end-of-document token.
    """
    ship_library(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids, end_offsets = _get_cached_encoder(
                broadcast_vocab.value.definition
            ).encode(batch["text"])
            offsets = np.append(0, end_offsets) + np.arange(len(end_offsets) + 1)
            yield to_batch(
                EncodedDocuments(
                    batch["doc_id"],
                    np.insert(ids, end_offsets, broadcast_vocab.value.end_id),
                    offsets,
                )
            )

    return documents.select(
        col("doc_id").cast("long"), whole_text().alias("text")
    ).mapInArrow(encode_batches, schema)
