"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Uses only built-in DataFrame functions, so no Python UDFs run on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lag,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from feelift.operators.ranks import choose_bucket_count, with_exclusive_prefix_sum
from feelift.sources.scratch import stage

RING_BITS = 62
MAX_RING_POINTS = 2**20  # caps the broadcast size of the ring at about 64 MB


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign every row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Each shard owns ``virtual_nodes`` points on a hash ring, and a key maps to the first point clockwise
    from its hash. A shard's capacity is ``1 + slack`` times the mean row count; with no slack, shard row
    counts differ by at most one. Rows are assigned in row-hash order. Rows whose shard is full move
    clockwise to the next shard with capacity and are marked ``overflowed``. Each iteration fills at least
    one shard, and the next reads only the overflow rows. Adding a shard reassigns only slightly more than
    that shard's share of the rows.

    Null is treated as a regular key. Rows with the same key share a ring position but count individually
    towards capacity, so a hot key overflows instead of causing skew. The result is independent of input
    partitioning. Existing ``shard``, ``slot`` and ``overflowed`` columns are replaced. Empty input returns
    an empty DataFrame.
    """
    if (
        num_shards < 1
        or slack < 0
        or not 0 < num_shards * virtual_nodes <= MAX_RING_POINTS
    ):
        raise ValueError(
            f"need at least one shard, no negative slack and 1 to {MAX_RING_POINTS} ring points"
        )
    position = shiftrightunsigned(xxhash64(key_col), 64 - RING_BITS)
    pending = df.drop("shard", "slot", "overflowed").select(
        struct("*").alias("row"), position.alias("position")
    )
    pending = stage(
        pending.withColumn("priority", xxhash64(to_json("row"))), "ring-keys"
    )
    num_pending = pending.count()
    capacities = _compute_shard_capacities(num_pending, num_shards, slack)
    loads = [0] * num_shards
    assigned_dfs = []
    while num_pending or not assigned_dfs:
        available_shards = [
            shard for shard in range(num_shards) if loads[shard] < capacities[shard]
        ]
        ring = _HashRing(df.sparkSession, available_shards, virtual_nodes)
        bucket = shiftright(
            shiftright("priority", 32) * choose_bucket_count(num_pending), 32
        )
        ranked = with_exclusive_prefix_sum(
            ring.locate(pending), "slot", lit(1), ["shard"], bucket, ["priority"]
        )
        ranked = stage(
            ranked.withColumn(
                "slot", col("slot") + _bigint_array_literal(loads)[col("shard")]
            ),
            "ring-round",
        )
        within_capacity = col("slot") < _bigint_array_literal(capacities)[col("shard")]
        assigned_dfs.append(
            ranked.filter(within_capacity).select(
                "row.*", "shard", "slot", lit(bool(assigned_dfs)).alias("overflowed")
            )
        )
        pending = ranked.filter(~within_capacity).drop("shard", "slot")
        for shard, num_assigned in (
            ranked.filter(within_capacity).groupBy("shard").count().collect()
        ):
            loads[shard] += num_assigned
            num_pending -= num_assigned
    return reduce(DataFrame.unionByName, assigned_dfs)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")


class _HashRing:
    """Hash ring of the given shards' virtual nodes, binned into equal-width cells so that lookups are equi-joins."""

    def __init__(
        self, spark: SparkSession, shard_ids: list[int], virtual_nodes: int
    ) -> None:
        self._cell_shift = RING_BITS - (len(shard_ids) * virtual_nodes).bit_length()
        nodes = spark.range(virtual_nodes, numPartitions=1).select(
            "id", explode(_bigint_array_literal(shard_ids)).alias("shard")
        )
        points = nodes.select(
            col("shard").cast("int"),
            shiftrightunsigned(xxhash64("shard", "id"), 64 - RING_BITS).alias("end"),
        )
        wrap_around = (
            points.orderBy("end", "shard")
            .limit(1)
            .withColumn("end", lit(2**RING_BITS - 1))
        )
        start = lag("end", default=-1).over(Window.orderBy("end", "shard")) + 1
        ranges = points.unionByName(wrap_around).withColumn("start", start)
        self._arcs = ranges.withColumn(
            "cell", explode(sequence(self._cell("start"), self._cell("end")))
        )

    def _cell(self, position_col: str) -> Column:
        return shiftright(position_col, self._cell_shift)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` of the first virtual node at or after each ``position``."""
        condition = (self._cell("position") == col("cell")) & col("position").between(
            col("start"), col("end")
        )
        return df.join(broadcast(self._arcs), condition).drop("cell", "start", "end")
