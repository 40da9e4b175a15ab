"""Connected components for graphs of any size or diameter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, least

from feelift.operators.joins import join_group_summary
from feelift.sources.scratch import materialize, materialize_and_aggregate


def connected_components(
    edges: DataFrame, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edge list with its ``component``, separately per ``partition_keys``.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): every node is relabelled as the node with
    the lowest hash within two hops, until no edges remain. A star contracts in one iteration, and a path loses
    two thirds of its nodes per iteration. A high-degree node's neighbours are aggregated before the shuffle.
    """
    label_mappings, remaining_edges = [], True
    while remaining_edges:
        label_mappings.append(
            materialize(
                _label_by_min_neighbour(edges, partition_keys, seed=len(label_mappings))
            )
        )
        edges = _rename(
            _rename(edges, "a", label_mappings[-1], partition_keys),
            "b",
            label_mappings[-1],
            partition_keys,
        )
        edges = (
            edges.filter("a != b")
            .selectExpr(*partition_keys, "least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, remaining_edges = materialize_and_aggregate(edges, count("*"))
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = _rename(mapping, "component", labels, partition_keys)
    return materialize(labels) if label_mappings else labels


def _label_by_min_neighbour(
    edges: DataFrame, partition_keys: Sequence[str], seed: int
) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        *partition_keys, "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    hashed_endpoints = (
        expr(f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS name)")
        for endpoint in ("node", "neighbour")
    )
    one_hop_min = symmetric_edges.groupBy("neighbour", *partition_keys).agg(
        F.min(least(*hashed_endpoints)).alias("lowest")
    )
    return (
        join_group_summary(symmetric_edges, one_hop_min, ["neighbour", *partition_keys])
        .groupBy("node", *partition_keys)
        .agg(F.min("lowest")["name"].alias("component"))
    )


def _rename(
    df: DataFrame, column: str, labels: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.selectExpr(
        *partition_keys, f"node AS {column}", "component AS new_name"
    )
    joined = join_group_summary(df, label_lookup, [column, *partition_keys], "left")
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")
