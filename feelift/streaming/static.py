"""Materialized copies of large static tables, partitioned for cheap per-batch lookups and reused across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelift.incremental.batches import collect_partition_values
from feelift.operators.joins import filter_by_keys, join_group_summary
from feelift.plans.tables import ExperimentTables
from feelift.sources.files import fingerprint_files
from feelift.sources.store import TableStore
from feelift.terms import DATE_COL


def compute_fingerprint(static: ExperimentTables, *source_names: str) -> str:
    """Return a fingerprint that changes whenever the config or any file of the given sources changes."""
    static.check_sources(*source_names)
    return f"{fingerprint_files(*(static.sources[name] for name in source_names))} {static.config.to_json()}"


def add_partition_date(
    df: DataFrame, keys: Sequence[str], key_dates_df: DataFrame
) -> DataFrame:
    """Add each key's earliest date from ``key_dates_df`` (key columns, then a date), or null if there is no match."""
    min_dates_df = (
        key_dates_df.toDF(*keys, DATE_COL)
        .groupBy(*keys)
        .agg(F.min(DATE_COL).alias(DATE_COL))
    )
    return join_group_summary(df, min_dates_df, keys, "left")


class StaticLookupTable:
    """A lookup table keyed by ``keys`` and partitioned by date, since a batch usually spans only one or two days.

    If the date is not part of the key, a narrow index table maps each key to its dates, so a row is found in any
    partition. ``build_df`` is called only if the store has no copy with the fingerprint ``stamp``.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        stamp: str,
        build_df: Callable[[], DataFrame],
    ) -> None:
        self._store = store
        self._name = name
        self._days = f"{name}_days"
        self._keys = keys
        if store.labels(name).get("stamp") != stamp:
            store.write(name, build_df(), DATE_COL)
            if DATE_COL not in keys:
                store.write(self._days, store.read(name).select(*keys, DATE_COL))
            store.set_labels(name, {"stamp": stamp})
            for table in (name, self._days):
                store.remove_replaced(table)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, whose columns are mapped to the table's key columns by position."""
        keys = keys.toDF(*self._keys)
        key_dates_df = (
            keys
            if DATE_COL in self._keys
            else filter_by_keys(self._store.read(self._days), keys)
        )
        return filter_by_keys(
            self._store.read(
                self._name, collect_partition_values(DATE_COL, key_dates_df)
            ),
            keys,
        )
