"""Link 64-bit values within a maximum Hamming distance using a self-join on their binary trie.

The trie is traversed in node pairs, accumulating the Hamming distance between their prefixes. A pair and
all its descendants are pruned once it exceeds the maximum. Spark expands the top levels with joins,
going deeper where the values are skewed, and each pair of small subtries is then searched within one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, greatest, shiftrightunsigned

from feelift.sources.scratch import materialize_and_aggregate
from feelift.sources.shipping import ship_library

MAX_SUBTRIE_VALUES = 2**17

_BITS = 64
_BITS_PER_JOIN = 4
_PAIRS_PER_BATCH = 2**16


def build_hamming_edges(
    values_df: DataFrame,
    max_distance: int,
    max_subtrie_values: int = MAX_SUBTRIE_VALUES,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting exactly the distinct ``value``s transitively linked within ``max_distance``.

    Each task emits a spanning forest of the close pairs it finds, so a dense cluster produces no more edges
    than it has values. ``values_df`` is scanned several times.
    """
    if max_distance < 0 or max_subtrie_values < 1:
        raise ValueError(
            "need a distance of at least 0 and subtries of at least 1 value"
        )
    ship_library(values_df.sparkSession)
    fits_in_task = greatest("left_size", "right_size") <= max_subtrie_values
    pairs_df = values_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right", "0 AS errors"
    )
    task_inputs = []
    for depth in range(_BITS_PER_JOIN, _BITS + 1, _BITS_PER_JOIN):
        keyed_df = values_df.select(
            "value", shiftrightunsigned("value", _BITS - depth).alias("node")
        )
        children_df = _expand_child_pairs(
            pairs_df, keyed_df.groupBy("node").count()
        ).filter(col("errors") <= max_distance)
        children_df, n_oversized = materialize_and_aggregate(
            children_df, count_if(~fits_in_task)
        )
        tasks_df = children_df.filter(fits_in_task).selectExpr(
            f"{depth} AS depth",
            "left",
            "right",
            "errors",
            "explode(array_distinct(array(left, right))) AS node",
        )
        task_inputs.append(keyed_df.join(tasks_df, "node"))
        pairs_df = children_df.filter(~fits_in_task)
        if not n_oversized:
            break

    def join_subtries(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        depth, left, right, prefix_distance = (scalar.as_py() for scalar in key)
        values = rows["value"].to_numpy().view(np.uint64)
        nodes = rows["node"].to_numpy()
        tries = {node: _Subtrie(values[nodes == node], depth) for node in {left, right}}
        return _build_spanning_forest(
            np.sort(values),
            _find_close_pairs(
                tries[left], tries[right], max_distance - prefix_distance
            ),
        )

    grouped_by_pair = reduce(DataFrame.unionByName, task_inputs).groupBy(
        "depth", "left", "right", "errors"
    )
    return grouped_by_pair.applyInArrow(join_subtries, "a long, b long")


def _expand_child_pairs(pairs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Expand node pairs into unordered child pairs one join level down, accumulating their Hamming distance."""
    pairs_df = pairs_df.selectExpr(
        "left AS left_parent", "right AS right_parent", "errors"
    )
    for side in ("left", "right"):
        parent = shiftrightunsigned("node", _BITS_PER_JOIN).alias(f"{side}_parent")
        children_df = nodes_df.select(
            parent, col("node").alias(side), col("count").alias(f"{side}_size")
        )
        pairs_df = pairs_df.join(children_df, f"{side}_parent")
    return (
        pairs_df.filter("left_parent != right_parent OR left <= right")
        .withColumn(
            "errors",
            expr(f"errors + bit_count((left ^ right) & {2**_BITS_PER_JOIN - 1})"),
        )
        .drop("left_parent", "right_parent")
    )


class _Subtrie:
    """The trie rooted at one node. ``levels[i][bit][node]`` is the child's index in the next level, or -1 if absent."""

    def __init__(self, values: np.ndarray, depth: int) -> None:
        self.leaves = prefixes = np.sort(values)
        self.levels: list[np.ndarray] = []
        for _ in range(_BITS - depth):
            parents = prefixes >> np.uint64(1)
            is_first_child = np.append(True, parents[1:] != parents[:-1])
            parent_indices = np.cumsum(is_first_child) - 1
            children = np.full((2, parent_indices[-1] + 1), -1, np.int32)
            children[prefixes & np.uint64(1), parent_indices] = np.arange(len(prefixes))
            self.levels.insert(0, children)
            prefixes = parents[is_first_child]


def _find_close_pairs(
    left: _Subtrie, right: _Subtrie, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield value pairs within ``max_distance``, traversing both subtries depth-first in bounded batches."""
    stack = [(0, np.zeros((3, 1), np.int32))]
    while stack:
        level, (left_nodes, right_nodes, distances) = stack.pop()
        if level == len(left.levels):
            yield left.leaves[left_nodes], right.leaves[right_nodes]
            continue
        left_children = left.levels[level].take(left_nodes, axis=1)
        right_children = right.levels[level].take(right_nodes, axis=1)
        valid_pairs = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            pairs = np.stack(
                [
                    left_children[left_bit],
                    right_children[right_bit],
                    distances + (left_bit != right_bit),
                ]
            )
            min_right_index = pairs[0] if left is right else 0
            valid_pairs.append(
                pairs.compress(
                    (pairs[0] >= 0)
                    & (pairs[1] >= min_right_index)
                    & (pairs[2] <= max_distance),
                    1,
                )
            )
        frontier = np.concatenate(valid_pairs, axis=1)
        stack += [
            (level + 1, frontier[:, i : i + _PAIRS_PER_BATCH])
            for i in range(0, frontier.shape[1], _PAIRS_PER_BATCH)
        ]


def _build_spanning_forest(
    values: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Link each value to the smallest one in its connected component using union-find. ``values`` must be sorted."""
    roots = np.arange(len(values))
    for batch in pairs:
        edges = np.searchsorted(values, np.stack(batch))
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table(
        {
            "a": values[non_roots].view(np.int64),
            "b": values[roots[non_roots]].view(np.int64),
        }
    )
