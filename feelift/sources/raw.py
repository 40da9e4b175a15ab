"""Batch and streaming readers for the raw sources."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feelift.sources.files import FileSystem
from feelift.sources.schemas import SCHEMAS

Sources = Mapping[str, DataFrame]

CATALOG_PREFIX = "catalog:"


class RawSources(Mapping[str, DataFrame]):
    """Mapping of source names to raw tables, each loaded lazily with its declared schema.

    Tables are read from ``<data_dir>/<name>.parquet``: a single file or a directory, optionally partitioned by date.
    If ``data_dir`` is ``catalog:<database>``, the catalog table ``<database>.<name>`` is read instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._database = (
            self.data_dir[len(CATALOG_PREFIX) :]
            if self.data_dir.startswith(CATALOG_PREFIX)
            else None
        )
        self._frames: dict[str, DataFrame] = {}

    @property
    def origin(self) -> str:
        """The source location recorded in the lineage of derived tables."""
        return self.data_dir

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema rather than the declared one."""
        if self._database:
            return self.spark.table(f"{self._database}.{name}")
        return self.spark.read.parquet(self.path(name))

    def _as_declared(self, name: str) -> DataFrame:
        if self._database:
            return self.as_stored(name).to(StructType.fromDDL(SCHEMAS[name]))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def used(self) -> list[str]:
        """The names of the tables accessed so far."""
        return list(self._frames)

    def present(self) -> dict[str, DataFrame]:
        """Return the tables that exist in ``data_dir``, for incremental loads that cover only some sources."""
        entries = FileSystem(self.spark, self.data_dir).names(self.data_dir)
        available_tables = {
            name: self[name] for name in self if f"{name}.parquet" in entries
        }
        if not available_tables:
            raise FileNotFoundError(f"no source tables in {self.data_dir}")
        return available_tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._as_declared(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def read_stream(
    spark: SparkSession, name: str, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source's Parquet files from a landing directory, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
