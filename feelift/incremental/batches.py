"""Shared helpers for incremental batch jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from feelift.config import ExperimentConfig
from feelift.sources.store import Labels, Partition, TableStore


def build_parameter_labels(
    store: TableStore, table_name: str, config: ExperimentConfig | None
) -> Labels:
    """Return labels recording a table's parameters. Raise ``ValueError`` if it was created with different ones."""
    parameters = config and config.to_json()
    if store.labels(table_name).get("parameters", parameters) != parameters:
        raise ValueError(
            f"{table_name} was begun with other parameters; keep the new results in another folder"
        )
    return {"parameters": parameters}


def collect_partition_values(partition_by: Partition, *dfs: DataFrame) -> list:
    """Collect the distinct partition values across the DataFrames. These are dates or load IDs, so the list is small."""
    partitions_df = reduce(
        DataFrame.union, (df.select(partition_by) for df in dfs)
    ).distinct()
    return sorted((row[0] for row in partitions_df.collect()), key=str)
