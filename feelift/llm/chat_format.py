"""Format conversations for fine-tuning as one text, one list of token ids and one loss mask per conversation.

Each conversation is rendered in full and tokenized once, so its token ids match what the model sees at inference.
Rendering gives the byte offsets of each turn, and tokenization gives those of each token. Both lists are
sorted, so two binary searches per turn find its token span.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_replace,
    struct,
    transform,
)
from tokenizers import Tokenizer

from feelift.llm.arrays import ranges_to_mask, lists, records, prefix_sums
from feelift.llm.conversations import fill_null_turns
from feelift.llm.text import to_byte_buffer, split_batches_by_size, from_bytes
from feelift.llm.tokens import CachingEncoder, Vocabulary
from feelift.sources.shipping import ship_library

# Turn format: START role SEPARATOR text END. Each marker is a single token, so no token crosses a text boundary.
START, SEPARATOR, END = MARKERS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_CONTROL_PREFIX = "<|"
_SLICE_BYTES = 2 * 1024 * 1024
_CHATS_PER_BATCH = 512
_FORMATTED_SCHEMA = (
    "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, "
    "turn_tokens array<struct<start: int, end: int>>"
)
_DECODED_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, loss_texts array<string>, n_chars long"


def escape_control_tokens(text: Column) -> Column:
    """Add a backslash between ``<`` and ``|`` so the text cannot contain a marker or any other control token."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def with_markers(vocabulary: Vocabulary) -> Vocabulary:
    """Return a copy of a byte-level vocabulary with any missing chat markers added as special tokens."""
    definition = json.loads(vocabulary.definition)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
    ):
        raise ValueError("need a byte-level tokenizer that leaves the text as it is")
    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["special"]
            and not token["content"].startswith(_CONTROL_PREFIX)
        ):
            raise ValueError(
                f"the token {token['content']} cannot be escaped, or swallows white space"
            )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.add_special_tokens(list(MARKERS))
    return replace(vocabulary, definition=tokenizer.to_str())


def format_chats(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    learned_roles: Sequence[str] = ("assistant",),
    learn_to_stop: bool = False,
) -> DataFrame:
    """Render and tokenize conversations with columns ``conv_id`` and ``turns``.

    Returns ``conv_id``, the ``formatted`` text, its ``token_ids``, a ``loss_mask`` that is true for the text of
    turns in ``learned_roles``, and ``turn_tokens``: the token span ``[start, end)`` of each turn's text. With
    ``learn_to_stop``, the end marker of those turns also counts toward the loss. Roles and texts are escaped.

    Null ``turns`` produce no tokens. A null role or text is treated as empty, and an empty text gets markers but
    no loss. Each input row produces one output row, even with a null or duplicate ``conv_id``. There is no
    truncation and no shuffle. Other columns are ignored, and empty input gives empty output.
    """
    ship_library(conversations.sparkSession)
    definition_bc = conversations.sparkSession.sparkContext.broadcast(
        with_markers(vocabulary).definition
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            yield _encode_and_mask(batch, definition_bc.value, learn_to_stop)

    return _render_conversations(conversations, learned_roles).mapInArrow(
        encode, _FORMATTED_SCHEMA
    )


def decode_chats(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``format_chats`` output from ``token_ids`` and ``loss_mask`` alone, to show what a trainer would see.

    Returns ``conv_id``, the unescaped ``turns``, ``loss_texts`` (the unescaped text of each span where the mask is
    true, without its end marker), and ``n_chars``, the number of code points in the full decoded text.
    """
    ship_library(formatted.sparkSession)
    byte_table_bc = formatted.sparkSession.sparkContext.broadcast(
        _TokenByteTable(with_markers(vocabulary).definition)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHATS_PER_BATCH):
                yield _decode_batch(
                    batch.slice(start, _CHATS_PER_BATCH), byte_table_bc.value
                )

    def unescape_turn(turn: Column) -> Column:
        return struct(
            unescape(turn["role"]).alias("role"), unescape(turn["text"]).alias("text")
        )

    decoded_df = formatted.select("conv_id", "token_ids", "loss_mask").mapInArrow(
        decode, _DECODED_SCHEMA
    )
    return decoded_df.withColumns(
        {
            "turns": transform("turns", unescape_turn),
            "loss_texts": transform("loss_texts", unescape),
        }
    )


def _render_conversations(
    conversations: DataFrame, learned_roles: Sequence[str]
) -> DataFrame:
    """Render each conversation to ``text``, along with the byte lengths of each turn's header and body."""

    def render_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(START), escape_control_tokens(turn["role"]), lit(SEPARATOR)
            ).alias("head"),
            escape_control_tokens(turn["text"]).alias("body"),
            turn["role"].isin(*learned_roles).alias("learned"),
        )

    return conversations.select(
        col("conv_id").cast("long"),
        transform(fill_null_turns(), render_turn).alias("turns"),
    ).select(
        "conv_id",
        expr(
            f"array_join(transform(turns, turn -> concat(turn.head, turn.body, '{END}')), '') AS text"
        ),
        transform("turns.head", octet_length).alias("head_bytes"),
        transform("turns.body", octet_length).alias("body_bytes"),
        "turns.learned",
    )


class _TokenByteTable:
    """Lookup table from token id to raw bytes for a byte-level vocabulary."""

    def __init__(self, definition: str) -> None:
        # Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest in order from U+0100 up.
        printable_bytes = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        code_point_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
        )
        config = json.loads(definition)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pieces = {
            idx: token.translate(code_point_to_byte).encode("latin-1")
            for token, idx in config["model"]["vocab"].items()
        }
        pieces |= {idx: token.encode() for token, idx in added_tokens.items()}
        self.pieces = pa.array(
            [pieces.get(idx, b"") for idx in range(max(pieces) + 1)], pa.large_binary()
        )
        self.sizes = pc.binary_length(self.pieces).to_numpy()
        self.markers = [added_tokens[marker] for marker in MARKERS]

    def offsets(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset, then the total length. Uses bytes because tokens can split a character."""
        return prefix_sums(self.sizes[token_ids])


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str) -> tuple[CachingEncoder, _TokenByteTable]:
    return CachingEncoder(definition), _TokenByteTable(definition)


def _encode_and_mask(
    batch: pa.RecordBatch, definition: str, learn_to_stop: bool
) -> pa.RecordBatch:
    """Tokenize a rendered batch and build its loss masks. Intermediate offsets index the concatenated texts."""
    encoder, byte_table = _get_cached_tokenizer(definition)
    token_ids, row_ends = encoder.encode(batch["text"])
    byte_offsets = byte_table.offsets(token_ids)
    row_bounds = np.append(0, row_ends)

    head_bytes, body_bytes = (
        batch[name].flatten().to_numpy().astype(np.int64)
        for name in ("head_bytes", "body_bytes")
    )
    text_ends = np.cumsum(head_bytes + body_bytes + len(END)) - len(END)
    span_starts = np.searchsorted(byte_offsets[1:], text_ends - body_bytes, "right")
    span_ends = np.searchsorted(byte_offsets[:-1], text_ends, "left")

    in_loss = batch["learned"].flatten().to_numpy(zero_copy_only=False)
    turn_counts = batch["learned"].value_lengths().to_numpy()
    row_starts = np.repeat(row_bounds[:-1], turn_counts)
    spans = records(
        start=(span_starts - row_starts).astype(np.int32),
        end=(span_ends - row_starts).astype(np.int32),
    )
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"],
            "formatted": batch["text"],
            "token_ids": lists(token_ids.astype(np.int32), row_bounds),
            "loss_mask": lists(
                ranges_to_mask(
                    span_starts[in_loss],
                    span_ends[in_loss] + learn_to_stop,
                    len(token_ids),
                ),
                row_bounds,
            ),
            "turn_tokens": lists(spans, prefix_sums(turn_counts)),
        }
    )


def _decode_batch(batch: pa.RecordBatch, byte_table: _TokenByteTable) -> pa.RecordBatch:
    token_ids = batch["token_ids"].flatten().to_numpy()
    row_bounds = prefix_sums(batch["token_ids"].value_lengths().to_numpy())
    data, byte_offsets = to_byte_buffer(byte_table.pieces.take(token_ids))

    def decode_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        gaps_and_texts = from_bytes(
            data, byte_offsets[np.append(0, np.column_stack([starts, ends]))]
        )
        return gaps_and_texts.take(np.arange(1, len(gaps_and_texts), 2)).cast(
            pa.string()
        )

    turn_starts, separators, turn_ends = (
        np.flatnonzero(token_ids == marker) for marker in byte_table.markers
    )
    turns = records(
        role=decode_spans(turn_starts + 1, separators),
        text=decode_spans(separators + 1, turn_ends),
    )
    in_loss = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False) & (
        token_ids != byte_table.markers[-1]
    )
    loss_bounds = np.flatnonzero(np.diff(in_loss, prepend=False, append=False))
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"],
            "turns": lists(turns, np.searchsorted(turn_starts, row_bounds)),
            "loss_texts": lists(
                decode_spans(loss_bounds[::2], loss_bounds[1::2]),
                np.searchsorted(loss_bounds[::2], row_bounds),
            ),
            "n_chars": pc.utf8_length(
                decode_spans(row_bounds[:-1], row_bounds[1:])
            ).cast(pa.int64()),
        }
    )
