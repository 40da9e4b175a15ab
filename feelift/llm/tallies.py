"""Exact corpus-wide key counts, routed back to the document blocks that contain each key.

No single task or broadcast holds all counts. Each block counts its own keys, and the partial counts are aggregated
through a butterfly network of shuffles with about one node per block. A node id has one digit per level. At each
level, the counts are partitioned by one digit of the key hash, and each partition is sent to the node with that
digit, which sums its inputs. After the last level each key is on exactly one node, and responses follow the
reverse path.

Each block or node therefore sends a bounded number of rows and receives about one block's worth of keys, regardless
of corpus size. Even a hot key contributes only one entry per sender to a node.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

MAX_FAN_OUT = 128

# ``content`` holds one partition of the counts, or the response to it, serialised as a small Parquet table.
MESSAGE_SCHEMA = "sender long, receiver long, content binary"

Columns = dict[
    str, np.ndarray
]  # count tables have a sorted, distinct 64-bit ``key`` column plus count columns

_HASH_MULTIPLIER = np.uint64(
    0x9E3779B97F4A7C15
)  # 2**64 divided by the golden ratio, for multiplicative hashing


@dataclass(frozen=True)
class ButterflyNetwork:
    fan_out: int
    levels: int

    @classmethod
    def for_blocks(
        cls, num_blocks: int, max_fan_out: int = MAX_FAN_OUT
    ) -> ButterflyNetwork:
        """Build the network with the fewest levels (at least two) that has a node per block within ``max_fan_out``."""
        if max_fan_out < 2:
            raise ValueError("need a fan-out of at least 2")
        levels = next(
            levels for levels in count(2) if max_fan_out**levels >= num_blocks
        )
        return cls(
            min(max(math.ceil(num_blocks ** (1 / levels)), 1), max_fan_out), levels
        )

    @property
    def nodes(self) -> int:
        return self.fan_out**self.levels

    def ask(self, block_id: int, counts: Columns) -> pa.Table:
        """Build the request messages that submit a block's counts to the network."""
        return self._send(
            block_id, int(_hash_keys(np.array([block_id]))[0]) % self.nodes, counts, 0
        )

    def summarise(
        self, requests: DataFrame, summary_fn: Callable[[Columns], int]
    ) -> DataFrame:
        """Apply ``summary_fn`` to each node's partition of the global counts, returning one ``figure`` per node."""
        by_node = self._forward(requests)[-1].groupBy("receiver")
        return by_node.applyInArrow(
            lambda messages: pa.table(
                {"figure": [summary_fn(_Inbox(messages).tally())]}
            ),
            "figure long",
        )

    def answers(
        self, requests: DataFrame, response_fn: Callable[[int, Columns], Columns]
    ) -> DataFrame:
        """Return response messages for ``in_key_order`` to decode, with the requesting block as ``sender``.

        ``response_fn`` takes a node id and that node's partition of the global counts, and returns values per key.
        """

        def build_responses(messages: pa.Table) -> pa.Table:
            inbox = _Inbox(messages)
            return inbox.reply(response_fn(inbox.node, inbox.tally()))

        def make_response_router(level: int) -> Callable:
            def route_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
                inbox = _Inbox(messages)
                return inbox.reply(self.in_key_order(responses, inbox.keys, level + 1))

            return route_responses

        messages_by_level = self._forward(requests)
        responses = (
            messages_by_level[-1]
            .groupBy("receiver")
            .applyInArrow(build_responses, MESSAGE_SCHEMA)
        )
        for level in reversed(range(self.levels - 1)):
            cogrouped = (
                messages_by_level[level]
                .groupBy("receiver")
                .cogroup(responses.groupBy("sender"))
            )
            responses = cogrouped.applyInArrow(
                make_response_router(level), MESSAGE_SCHEMA
            )
        return responses

    def in_key_order(
        self, responses: pa.Table, keys: np.ndarray, level: int = 0
    ) -> Columns:
        """Decode the responses to a request and align their values with its ``keys``."""
        values = _concat_columns(
            map(unpacked, responses.sort_by("receiver")["content"])
        )
        indices = np.empty(len(keys), np.int64)
        indices[np.argsort(self._digits(keys, level), kind="stable")] = np.arange(
            len(keys)
        )
        return {name: column[indices] for name, column in values.items()}

    def _forward(self, requests: DataFrame) -> list[DataFrame]:
        """Run the forward aggregation pass and return the messages sent at each level."""

        def make_forwarder(level: int) -> Callable:
            def forward_counts(messages: pa.Table) -> pa.Table:
                inbox = _Inbox(messages)
                return self._send(inbox.node, inbox.node, inbox.tally(), level)

            return forward_counts

        messages_by_level = [requests]
        for level in range(1, self.levels):
            messages_by_level.append(
                messages_by_level[-1]
                .groupBy("receiver")
                .applyInArrow(make_forwarder(level), MESSAGE_SCHEMA)
            )
        return messages_by_level

    def _digits(self, keys: np.ndarray, level: int) -> np.ndarray:
        return (_hash_keys(keys) // self.fan_out**level % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )

    def _send(self, sender: int, node: int, counts: Columns, level: int) -> pa.Table:
        """Hash-partition counts into messages. Empty counts are sent too, so that every sender gets a response."""
        digits = self._digits(counts["key"], level)
        stride = self.fan_out**level
        partitions = np.split(
            np.argsort(digits, kind="stable"), np.cumsum(np.bincount(digits))[:-1]
        )
        target_digits = [
            digit for digit, partition in enumerate(partitions) if len(partition)
        ] or [0]
        return pa.table(
            {
                "sender": [sender] * len(target_digits),
                "receiver": [
                    node + (digit - node // stride % self.fan_out) * stride
                    for digit in target_digits
                ],
                "content": [
                    packed(
                        {
                            name: column[partitions[digit]]
                            for name, column in counts.items()
                        }
                    )
                    for digit in target_digits
                ],
            }
        )


class _Inbox:
    """The messages that one node received at one level."""

    def __init__(self, messages: pa.Table) -> None:
        payloads = list(map(unpacked, messages["content"]))
        self.node = messages["receiver"][0].as_py()
        self._senders = messages.select(["sender", "receiver"])
        self._counts = _concat_columns(payloads)
        self._ends = np.cumsum([len(payload["key"]) for payload in payloads])
        self.keys, self._place = np.unique(self._counts.pop("key"), return_inverse=True)

    def tally(self) -> Columns:
        sums = {
            name: np.bincount(self._place, counts).astype(np.int64)
            for name, counts in self._counts.items()
        }
        return {"key": self.keys, **sums}

    def reply(self, values: Columns) -> pa.Table:
        """Build one response per message, replacing its content with the values for its keys."""
        key_indices = np.split(self._place, self._ends[:-1])
        content = [
            packed({name: column[indices] for name, column in values.items()})
            for indices in key_indices
        ]
        return self._senders.append_column("content", pa.array(content, pa.binary()))


def packed(columns: Columns) -> bytes:
    """Serialise integer columns to Parquet, with delta encoding for sorted keys and byte stream split for the rest."""
    encodings = {
        name: "DELTA_BINARY_PACKED" if name == "key" else "BYTE_STREAM_SPLIT"
        for name in columns
    }
    buffer = io.BytesIO()
    write_options = dict.fromkeys(
        ("use_dictionary", "write_statistics", "store_schema"), False
    )
    pq.write_table(
        pa.table(columns),
        buffer,
        compression="zstd",
        column_encoding=encodings,
        **write_options,
    )
    return buffer.getvalue()


def unpacked(content: pa.Scalar) -> Columns:
    table = pq.ParquetFile(content.as_buffer()).read(use_threads=False)
    return {name: table[name].to_numpy() for name in table.column_names}


def _concat_columns(parts: Iterable[Columns]) -> Columns:
    parts = list(parts)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    mixed = keys.view(np.uint64) * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER >> np.uint64(24)).view(
        np.int64
    )
