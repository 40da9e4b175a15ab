"""Table storage in the Spark catalog, accessible by name from any tool that shares the catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feelift.sources.files import FileSystem
from feelift.sources.scratch import new_folder
from feelift.sources.store import Labels

_LAYOUT = "feelift.layout"
_LABELS = "feelift.labels"


class BucketSpec(NamedTuple):
    """Hash bucketing by ``keys`` into ``count`` sorted files. Tables with the same spec join without a shuffle."""

    keys: Sequence[str]
    count: int


class CatalogStore:
    """External Parquet tables in ``namespace``, which is created if needed. Data files are stored under ``root``.

    Each write goes to a new directory, and a single catalog update then switches the table location. Readers see
    either the old or the new version in full, and a failed write leaves the table unchanged. Files are never
    deleted, so in-flight queries can finish. If the schema or bucketing changes, the swap takes two renames
    instead, and the first is rolled back if the second fails.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self.root = FileSystem(
            spark, new_folder(spark, "named-tables") if root is None else str(root)
        ).root
        self._namespace = ".".join(map(_quote_identifier, namespace.split(".")))
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION {_quote_literal(self.root)}"
        )

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._table(name))

    def labels(self, name: str) -> dict[str, Any]:
        """Return the lineage labels for the table's current data, or an empty dict if unknown."""
        return json.loads(self._property(name, _LABELS) or "{}")

    def set_labels(self, name: str, labels: Labels) -> None:
        if self.labels(name) != labels:
            self._set_property(name, _LABELS, json.dumps(labels))

    def write(
        self,
        name: str,
        df: DataFrame,
        buckets: BucketSpec | None = None,
        labels: Labels | None = None,
    ) -> None:
        """Create or overwrite the table. Raises ``ValueError`` if the name belongs to a view or managed table."""
        table = self._table(name)
        write_id = uuid.uuid4().hex
        if (
            self.exists(name)
            and self.spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is not an external table; replacing it would destroy it"
            )
        staging_name = f"{name}_draft_{write_id}"
        location = f"{self.root}/{name}/named/{write_id}"
        layout = json.dumps([df.schema.simpleString(), buckets])

        writer = df.write
        if buckets:
            bucket_keys, num_buckets = buckets
            writer = (
                df.repartition(num_buckets, *bucket_keys)
                .write.bucketBy(num_buckets, *bucket_keys)
                .sortBy(*bucket_keys)
            )
        writer.saveAsTable(
            self._table(staging_name),
            format="parquet",
            path=location,
            compression="zstd",
        )
        try:
            if self._property(name, _LAYOUT) == layout:
                self.set_labels(name, {})
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}"
                )
            else:
                self._set_property(staging_name, _LAYOUT, layout)
                self._swap(name, staging_name, f"{name}_replaced_{write_id}")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table(staging_name)}")
        self.set_labels(name, labels or {})

    def _swap(self, name: str, staging_name: str, backup_name: str) -> None:
        """Rename the staging table to ``name``, keeping any existing table as a backup until that succeeds."""
        table_existed = self.exists(name)
        if table_existed:
            self._rename(name, backup_name)
        try:
            self._rename(staging_name, name)
        except BaseException:
            if table_existed:
                self._rename(backup_name, name)
            raise
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table(backup_name)}")

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._table(name)} RENAME TO {self._table(new_name)}"
        )

    def _table(self, name: str) -> str:
        return f"{self._namespace}.{_quote_identifier(name)}"

    def _property(self, name: str, key: str) -> str | None:
        if not self.exists(name):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._table(name)}").collect()
        ).get(key)

    def _set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._table(name)} SET TBLPROPERTIES ({_quote_literal(key)} = {_quote_literal(value)})"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
