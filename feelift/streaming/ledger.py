"""Deduplication across micro-batches using append-only ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feelift.incremental.batches import collect_partition_values
from feelift.operators.joins import (
    KeyBloomFilter,
    broadcast_if_small,
    join_group_summary,
)
from feelift.sources.scratch import materialize
from feelift.sources.store import Labels, Partition, TableStore
from feelift.terms import DATE_COL


def unseen(
    store: TableStore, name: str, df: DataFrame, partition_by: Partition
) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in the table yet, scanning only the matching partitions.

    A Bloom filter prefilters the stored rows before the anti join. If the remainder is small enough to broadcast,
    ``df`` is shuffled only once.
    """
    if not store.exists(name):
        return df.distinct()
    df = materialize(df.distinct())
    existing_df = store.read(name, collect_partition_values(partition_by, df)).select(
        *df.columns
    )
    candidates_df = broadcast_if_small(
        KeyBloomFilter(df, df.columns).thin_out(existing_df)
    )
    return join_group_summary(df, candidates_df, df.columns, "anti")


def append_new_to_ledger(
    store: TableStore, ledger_name: str, entries_df: DataFrame, labels: Labels
) -> DataFrame:
    """Append the batch entries that are not yet in the date-partitioned ledger, and return them.

    Idempotent on retry: if an interrupted attempt already committed this batch, the same entries are returned.
    """
    if store.labels(ledger_name) != labels:
        store.remove_replaced(ledger_name)
        new_entries_df = unseen(store, ledger_name, entries_df, DATE_COL)
        store.append(
            ledger_name,
            new_entries_df.withColumn("batch", lit(labels["batch"])),
            DATE_COL,
            labels,
            rebalance=False,
        )
    return (
        store.read(ledger_name, store.last_written(ledger_name))
        .filter(col("batch") == labels["batch"])
        .drop("batch")
    )
