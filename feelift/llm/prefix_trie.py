"""Build a prefix trie of conversation turns and compute the tokens that prefix sharing would save.

Conversations are sorted by their turns and split into shards of bounded size, so a heavily skewed prefix simply
spans many shards. Each shard encodes its part of the trie as balanced parentheses and derives every subtree's
statistics from that encoding. Only a shard's two spines, the paths of its first and last conversations, can
extend into another shard. Those few nodes are merged by aggregation; all other nodes are already final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    desc,
    first,
    length,
    monotonically_increasing_id,
    row_number,
    sha2,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from feelift.llm.arrays import lists, ranges, prefix_sums
from feelift.llm.conversations import fill_null_turns
from feelift.llm.parentheses import BalancedParentheses
from feelift.llm.text import to_byte_buffer, get_row_slices
from feelift.operators.joins import broadcast_if_small
from feelift.sources.scratch import materialize, stage
from feelift.sources.shipping import ship_library

TURNS_PER_SHARD = 100_000

_DIGEST_BYTES = 16
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_NODE_SCHEMA = (
    "shard long, spine binary, parent_spine binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, tokens long, ended array<long>"
)


class PrefixTrie:
    """Prefix trie over rows of ``conv_id`` and ``turns``. All shards are encoded once, on construction.

    Each distinct prefix of turns is a node, with the empty prefix as the root. A node's members are the
    conversations that start with its prefix. Turns are compared by the SHA-256 of their role and text, truncated
    to 128 bits, so no text is shuffled. ``tokens`` computes a text's token count and defaults to counting code
    points.

    A null ``turns``, role or text is treated as empty. Every row counts as a member, including duplicates. A null
    ``conv_id`` is counted but never listed, and identifies a node only if all its members have null ids. Other
    columns are ignored. Empty input yields no nodes, not even a root. A conversation is never split across shards,
    regardless of its length.
    """

    def __init__(
        self,
        conversations: DataFrame,
        tokens: Callable[[Column], Column] = length,
        turns_per_shard: int = TURNS_PER_SHARD,
    ) -> None:
        if turns_per_shard < 1:
            raise ValueError("a shard needs room for at least one turn")
        paths = stage(_build_digest_paths(conversations, tokens), "turn-paths")
        self._parts = stage(_build_shard_nodes(paths, turns_per_shard), "trie-shards")
        spines = materialize(self._parts.filter("spine IS NOT NULL").drop("ended"))
        self._merged = materialize(_merge_spines(spines))
        # Include the shard in the lookup's join key to avoid skew from sending all children of the root to one task.
        merged_ids = self._merged.selectExpr("spine", "conv_id AS merged_conv_id")
        self._names = broadcast_if_small(
            spines.select("shard", "spine").join(merged_ids, "spine")
        )

    def nodes(self) -> DataFrame:
        """Return one row per node, keyed by its minimum member ``conv_id`` and its ``depth``.

        ``parent_conv_id`` identifies the parent node, ``n_convs`` is the member count, ``n_children`` is the child
        count, and ``tokens`` is the token count of the node's last turn. For the subtree rooted at the node,
        ``n_leaves`` is the leaf count and ``saved_tokens`` is the number of tokens saved by processing each node
        once instead of once per member.
        """
        columns = ["conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, "tokens"]
        nodes = self._parts.filter("spine IS NULL").unionByName(
            self._merged, allowMissingColumns=True
        )
        return self._renamed(nodes, "parent_spine", "parent_conv_id").select(*columns)

    def endings(self) -> DataFrame:
        """Return the sorted ids of the conversations that end at each node (``conv_id``, ``depth``), in ``ended``.

        Conversations that end at the same node are exact duplicates. A large duplicate group is split across
        several rows with consecutive, ordered id ranges.
        """
        terminal_nodes = self._parts.filter("size(ended) > 0")
        return self._renamed(terminal_nodes, "spine", "conv_id").select(
            "conv_id", "depth", "ended"
        )

    def _renamed(self, rows: DataFrame, spine_col: str, conv_id_col: str) -> DataFrame:
        """Replace shard-local ids of spine nodes with their minimum member ``conv_id`` across all shards."""
        joined = rows.join(
            self._names.withColumnRenamed("spine", spine_col),
            ["shard", spine_col],
            "left",
        )
        return joined.withColumn(conv_id_col, coalesce("merged_conv_id", conv_id_col))


def _build_digest_paths(
    conversations: DataFrame, tokens: Callable[[Column], Column]
) -> DataFrame:
    """Concatenate each conversation's turn digests into a ``path``, which sorts directly before its extensions."""

    def hash_turn(turn: Column) -> Column:
        content = concat_ws(":", length(turn["role"]), turn["role"], turn["text"])
        return substring(sha2(content, 256), 1, 2 * _DIGEST_BYTES)

    return conversations.select(
        col("conv_id").cast("long"), fill_null_turns().alias("turns")
    ).select(
        "conv_id",
        unhex(array_join(transform("turns", hash_turn), "")).alias("path"),
        transform(
            "turns", lambda turn: zeroifnull(tokens(turn["text"])).cast("long")
        ).alias("tokens"),
    )


def _build_shard_nodes(paths: DataFrame, turns_per_shard: int) -> DataFrame:
    """Build the trie nodes of every shard. A shard's id is its first ``row_id``, so ids increase in path order."""
    ship_library(paths.sparkSession)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in get_row_slices(
                batch["path"], turns_per_shard * _DIGEST_BYTES
            ):
                yield _ShardTrie(batch[row_slice]).nodes()

    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    return sorted_paths.withColumn("row_id", monotonically_increasing_id()).mapInArrow(
        encode_shards, _SHARD_NODE_SCHEMA
    )


class _ShardTrie:
    """Trie of one shard of sorted conversations, encoded as balanced parentheses.

    Each conversation opens the turns it does not share with the previous one and closes those it does not share
    with the next.
    """

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._rows = rows
        data, byte_bounds = to_byte_buffer(rows["path"])
        self._digests = data.view(f"V{_DIGEST_BYTES}")
        self._bounds = byte_bounds // _DIGEST_BYTES
        lengths = np.diff(self._bounds)
        lcp = self._shared_with_previous()
        num_opened = lengths - lcp
        num_closed = lengths - np.append(lcp[1:], 0)
        non_root_bits = np.repeat(
            np.tile([True, False], len(rows)),
            np.column_stack([num_opened, num_closed]).ravel(),
        )
        self._opens = np.concatenate([[True], non_root_bits, [False]])

        new_turn_idx = ranges(self._bounds[:-1] + lcp, self._bounds[1:])
        self._tokens = np.append(0, rows["tokens"].flatten().to_numpy()[new_turn_idx])
        self._last_node = np.cumsum(num_opened)

    def _shared_with_previous(self) -> np.ndarray:
        starts = self._bounds[:-1]
        lengths = np.diff(self._bounds)
        previous_lengths = np.append(0, lengths[:-1])
        previous_path_idx = np.arange(len(self._digests)) - np.repeat(
            previous_lengths, lengths
        )
        mismatches = np.append(
            np.flatnonzero(self._digests != self._digests[previous_path_idx]),
            len(self._digests),
        )
        return np.minimum.reduce(
            [
                mismatches[np.searchsorted(mismatches, starts)] - starts,
                lengths,
                previous_lengths,
            ]
        )

    def nodes(self) -> pa.RecordBatch:
        """Return the shard's nodes in preorder, where each subtree spans a contiguous range of nodes and of rows."""
        tree = BalancedParentheses(self._opens)
        opens = np.flatnonzero(self._opens)
        closes = tree.find_close(opens)
        node_idx = np.arange(len(opens) + 1)
        subtree_ends = tree.nodes_before(closes)
        node_by_close = np.zeros(len(self._opens), np.int64)
        node_by_close[closes] = node_idx[:-1]
        parent = pa.array(
            np.append(0, node_by_close[tree.find_close(opens[1:], levels_up=1)]),
            mask=opens == 0,
        )

        row_offsets = np.searchsorted(self._last_node, node_idx)
        member_counts = row_offsets[subtree_ends] - row_offsets[:-1]
        cumulative_savings = prefix_sums((member_counts - 1) * self._tokens)
        conv_id = self._smallest_id(row_offsets[:-1], row_offsets[subtree_ends])
        spine = self._spines(row_offsets, subtree_ends)
        has_id = self._rows["conv_id"].is_valid().to_numpy(zero_copy_only=False)
        return pa.record_batch(
            {
                "shard": pa.repeat(self._rows["row_id"][0], len(opens)),
                "spine": spine,
                "parent_spine": spine.take(parent),
                "conv_id": conv_id,
                "depth": tree.excess_before(opens),
                "parent_conv_id": conv_id.take(parent),
                "n_convs": member_counts,
                "n_children": np.bincount(parent.drop_null(), minlength=len(opens)),
                "n_leaves": tree.leaves_before(closes) - tree.leaves_before(opens),
                "saved_tokens": cumulative_savings[subtree_ends]
                - cumulative_savings[:-1],
                "tokens": self._tokens,
                "ended": lists(
                    self._rows["conv_id"].drop_null(),
                    np.searchsorted(self._last_node[has_id], node_idx),
                ),
            }
        )

    def _smallest_id(self, start_rows: np.ndarray, end_rows: np.ndarray) -> pa.Array:
        order = pc.sort_indices(self._rows["conv_id"]).to_numpy()
        ranks = np.append(np.argsort(order), 0)
        min_ranks = np.minimum.reduceat(
            ranks, np.column_stack([start_rows, end_rows]).ravel()
        )[::2]
        return self._rows["conv_id"].take(order[min_ranks])

    def _spines(self, row_offsets: np.ndarray, subtree_ends: np.ndarray) -> pa.Array:
        """Return a shard-independent path digest for nodes of the first and last conversations, and null otherwise."""
        spines = np.full(len(subtree_ends), None)
        last_row = len(self._rows) - 1
        for row, on_path in (
            (0, row_offsets[:-1] == 0),
            (last_row, row_offsets[subtree_ends] > last_row),
        ):
            turn_digests = self._digests[
                self._bounds[row] : self._bounds[row + 1]
            ].tolist()
            path_digests = accumulate(
                turn_digests,
                lambda acc, digest: hashlib.sha256(acc + digest).digest(),
                initial=b"",
            )
            spines[on_path] = np.fromiter(path_digests, object)
        return pa.array(spines, pa.binary())


def _merge_spines(spines: DataFrame) -> DataFrame:
    """Aggregate each spine node's per-shard counts, correcting for double counting between adjacent shards.

    The nodes that continue into the next shard form a chain from the root. The next shard counts each of them again,
    both as a child and as the first occurrence of its text. If the chain ends in a local leaf, the next shard also
    determines whether that node is a leaf of the full trie.
    """
    last_shards = spines.groupBy("spine").agg(F.max("shard").alias("last_shard"))
    in_next_shard = col("shard") < col("last_shard")
    bottom_up_window = Window.partitionBy("shard", in_next_shard).orderBy(desc("depth"))
    corrections = {
        "n_children": -(row_number().over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -(first("n_children").over(bottom_up_window) == 0).cast("long"),
        "saved_tokens": F.sum("tokens").over(bottom_up_window),
    }
    return (
        spines.join(last_shards, "spine")
        .withColumns(
            {
                name: col(name) + when(in_next_shard, delta).otherwise(0)
                for name, delta in corrections.items()
            }
        )
        .groupBy("spine", "parent_spine", "depth", "tokens")
        .agg(
            *(F.min(name).alias(name) for name in ("shard", "conv_id")),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
