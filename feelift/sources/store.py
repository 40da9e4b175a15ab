"""Versioned Parquet tables with atomic commits through marker files.

Overwriting a Parquet directory in place deletes the old data before the new data exists. Instead, every write
goes to a new directory and is committed with a small JSON marker once it completes::

    <root>/<table>/data/<id>/write=<number>/[<partition>=<value>/]*.parquet
    <root>/<table>/versions/<number>.json

Failed writes are therefore never visible, and a table can be overwritten by a query that reads from it. Spark
handles partition discovery and pruning. A store instance deletes only obsolete directories that it wrote itself;
a retention job can list the rest with ``unused_folders``.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, ifnull, lit, zeroifnull
from pyspark.sql.types import StructType

from feelift.sources.files import FileSystem
from feelift.sources.scratch import new_folder

Labels = Mapping[str, Any]
Partition = (
    str | Column
)  # date or integer column or expression; nulls get their own partition

_WRITE, _PART = "write", "part"


@dataclass(frozen=True)
class _CommitMarker:
    version: int = 0
    labels: dict[str, Any] = field(default_factory=dict)
    folder: str | None = None
    schema: dict | None = None
    partition: str | None = None
    last_write: int = 0
    failed_writes: list[int] = field(default_factory=list)
    replaced: dict[str, int] = field(
        default_factory=dict
    )  # partition value -> ID of the write that overwrote it


class TableStore:
    """Manage named tables under ``root``, which defaults to a new subdirectory of the shared checkpoint directory.

    Each table supports one writer at a time. ``labels`` are metadata committed atomically with the data, so they
    reliably record which parameters produced a table or which batch it already includes.

    Partitioned writes shuffle the data to limit the number of files per partition. ``rebalance=False`` avoids the
    shuffle and its disk usage, but each task then writes one file for every partition it has rows for.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            new_folder(spark, "tables") if root is None else str(root).rstrip("/")
        )
        self._files = FileSystem(spark, self.root)
        self._own_folders: set[str] = set()

    def exists(self, name: str) -> bool:
        return self._marker(name).folder is not None

    def labels(self, name: str) -> dict[str, Any]:
        """Return the labels of the latest commit, or an empty dict if there are no commits."""
        return self._marker(name).labels

    def set_labels(self, name: str, labels: Labels) -> None:
        """Replace the table's labels without modifying its data."""
        marker = self._marker(name)
        if marker.labels != labels:
            self._commit(name, marker, labels)

    def partitions(self, name: str) -> list[str]:
        """Return the values of all non-empty partitions as strings."""
        marker = self._marker(name)
        return sorted(
            str(row[0])
            for row in self._rows(name, marker)
            .select(marker.partition)
            .distinct()
            .collect()
        )

    def last_written(self, name: str) -> list[str]:
        """Return the partition values that the latest write added rows to."""
        marker = self._marker(name)
        return [
            entry.partition("=")[2]
            for entry in self._files.names(self._path(name, marker, marker.last_write))
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later writes do not affect it."""
        marker = self._marker(name)
        df = self._rows(name, marker)
        if partitions is not None:
            df = df.filter(
                _partition_as_string(marker.partition).isin(*map(str, partitions))
            )
        columns = StructType.fromJson(marker.schema).names
        return df.selectExpr(*(f"`{column}`" for column in columns if column != _PART))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Partition | None = None,
        labels: Labels | None = None,
        rebalance: bool = True,
    ) -> None:
        """Create or overwrite the table."""
        self._add(
            name,
            _CommitMarker(self._marker(name).version),
            df,
            partition_by,
            (),
            labels,
            rebalance,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Partition | None = None,
        labels: Labels | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append rows, creating the table if needed."""
        self._add(name, self._marker(name), df, partition_by, (), labels, rebalance)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Partition,
        partitions: Iterable,
        labels: Labels | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        self._add(name, self._marker(name), df, partition_by, partitions, labels)

    def export(self, name: str) -> str:
        """Export a snapshot of a small table to a fixed path, for tools that have no catalog.

        The directory is swapped with two renames, and previous exports are archived under ``<table>/exported``.
        The path is briefly missing during the swap; use a ``CatalogStore`` if readers cannot tolerate that.
        """
        target_dir = f"{self.root}/published/{name}"
        archive_dir = f"{self.root}/{name}/exported"
        staging_dir = f"{archive_dir}/{uuid.uuid4().hex}"
        self.read(name).write.parquet(staging_dir)
        if self._files.exists(target_dir):
            self._files.move(target_dir, f"{archive_dir}/{uuid.uuid4().hex}")
        self._files.move(staging_dir, target_dir)
        return target_dir

    def unused_folders(self, name: str) -> list[str]:
        """List directories left by overwrites, including failed ones. Call only while no job is using the table."""
        data_dir = f"{self.root}/{name}/data"
        current_folder = self._marker(name).folder
        return [
            f"{data_dir}/{folder}"
            for folder in self._files.names(data_dir)
            if folder != current_folder
        ]

    def remove_replaced(self, name: str) -> None:
        """Delete the unused directories written by this instance. This invalidates DataFrames that read from them."""
        for folder in self._own_folders.intersection(self.unused_folders(name)):
            self._files.remove(folder)
            self._own_folders.remove(folder)

    def _path(
        self, name: str, marker: _CommitMarker, write_id: int | None = None
    ) -> str:
        return f"{self.root}/{name}/data/{marker.folder}" + (
            "" if write_id is None else f"/{_WRITE}={write_id}"
        )

    def _marker(self, name: str) -> _CommitMarker:
        """Load the latest commit marker. Versions are contiguous, so an exponential search avoids listing them all."""

        def get_marker_path(version: int) -> str:
            return f"{self.root}/{name}/versions/{version}.json"

        upper_bound = 1
        while self._files.exists(get_marker_path(upper_bound)):
            upper_bound *= 2
        if upper_bound == 1:
            return _CommitMarker()
        next_version = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._files.exists(get_marker_path(n)),
        )
        return _CommitMarker(
            **json.loads(self._files.read_text(get_marker_path(next_version - 1)))
        )

    def _rows(self, name: str, marker: _CommitMarker) -> DataFrame:
        """Read the committed rows. All filters are on partition columns, so Spark prunes every other file."""
        if marker.folder is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        schema = StructType.fromJson(marker.schema).add(_WRITE, "integer")
        write_id = col(_WRITE)
        df = self.spark.read.schema(schema).parquet(self._path(name, marker))
        is_committed = (write_id <= marker.last_write) & ~write_id.isin(
            *marker.failed_writes
        )
        if marker.replaced:
            min_write_ids = from_json(
                lit(json.dumps(marker.replaced)), "map<string, int>"
            )
            is_committed &= write_id >= zeroifnull(
                min_write_ids[_partition_as_string(marker.partition)]
            )
        return df.filter(is_committed)

    def _add(
        self,
        name: str,
        marker: _CommitMarker,
        df: DataFrame,
        partition_by: Partition | None,
        replaced_partitions: Iterable,
        labels: Labels | None,
        rebalance: bool = True,
    ) -> None:
        if isinstance(partition_by, Column):
            df = df.withColumn(_PART, partition_by)
            partition_by = _PART
        if marker.folder is None:
            marker = replace(
                marker,
                folder=uuid.uuid4().hex,
                schema=df.schema.jsonValue(),
                partition=partition_by,
            )
            self._own_folders.add(self._path(name, marker))
        elif (_column_types(StructType.fromJson(marker.schema)), marker.partition) != (
            _column_types(df.schema),
            partition_by,
        ):
            raise ValueError(
                f"the new rows of {name} do not have the columns and partitions of the stored ones"
            )

        write_id = next(
            n
            for n in count(marker.last_write + 1)
            if not self._files.exists(self._path(name, marker, n))
        )
        # Rebalancing limits the number of files per partition while still splitting skewed partitions across tasks.
        output_df = (
            df.hint("rebalance", partition_by) if partition_by and rebalance else df
        )
        output_df.write.parquet(
            self._path(name, marker, write_id),
            partitionBy=partition_by,
            compression="zstd",
        )
        failed_writes = [*marker.failed_writes, *range(marker.last_write + 1, write_id)]
        replaced_partitions = marker.replaced | dict.fromkeys(
            map(str, replaced_partitions), write_id
        )
        self._commit(
            name,
            replace(
                marker,
                last_write=write_id,
                failed_writes=failed_writes,
                replaced=replaced_partitions,
            ),
            labels,
        )

    def _commit(self, name: str, marker: _CommitMarker, labels: Labels | None) -> None:
        marker = replace(marker, version=marker.version + 1, labels=dict(labels or {}))
        self._files.publish_text(
            f"{self.root}/{name}/versions",
            f"{marker.version}.json",
            json.dumps(asdict(marker)),
        )


def _partition_as_string(partition_col: str) -> Column:
    return ifnull(col(partition_col).cast("string"), lit(str(None)))


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
