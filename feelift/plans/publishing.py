"""Batch job that publishes its tables to the catalog, so downstream tools can query them by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.operators.sessions import PRICING_SESSION_KEYS
from feelift.plans.job import REPORT_TABLE, TABLES, AnalysisJob
from feelift.plans.tables import ExperimentTables
from feelift.sources.catalog import BucketSpec, CatalogStore
from feelift.terms import DATE_COL, EXPERIMENT_KEYS

# Both sides of the largest join are bucketed by all of their join keys, in the same order as in the join.
BUCKET_KEYS = {
    "session_events": PRICING_SESSION_KEYS,
    "last_price_seen": [DATE_COL, "dps_session_id", *EXPERIMENT_KEYS],
}


class CatalogJob(AnalysisJob):
    """An ``AnalysisJob`` that publishes each table as ``<namespace>.<table>`` and reads it back from the catalog.

    The report is replaced atomically. Events and prices use the same number of ``buckets`` (by default
    ``spark.sql.shuffle.partitions``), so this job and downstream readers can join them without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        namespace: str,
        config: ExperimentConfig = DEFAULT_CONFIG,
        output_dir: str | None = None,
        daily_dir: str | None = None,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, data_dir, config, output_dir, daily_dir)
        self.store = CatalogStore(spark, namespace, self.store.root)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _rows_to_write(self, tables: ExperimentTables, name: str) -> DataFrame:
        """Return the table as is: nothing is date-partitioned here, and bucketing determines how many events a task sorts."""
        return getattr(tables, name)

    def _write(self, name: str, df: DataFrame) -> None:
        bucket_spec = (
            BucketSpec(BUCKET_KEYS[name], self._buckets)
            if name in BUCKET_KEYS
            else None
        )
        self.store.write(name, df, bucket_spec, self._labels)


def published_rows(store: CatalogStore) -> DataFrame:
    """Return each published table's row count per experiment and its column count. Empty tables get null experiment keys."""

    def select_experiment_keys(name: str) -> DataFrame:
        df = store.read(name)
        experiment_id_expr = (
            "test_id AS experiment_id" if "test_id" in df.columns else "experiment_id"
        )
        return df.selectExpr(f"'{name}' AS table_name", "entity_id", experiment_id_expr)

    names = (*TABLES, REPORT_TABLE)
    row_counts_df = (
        reduce(DataFrame.union, map(select_experiment_keys, names))
        .groupBy("table_name", *EXPERIMENT_KEYS)
        .count()
    )
    column_counts_sql = ", ".join(
        f"('{name}', {len(store.read(name).columns)})" for name in names
    )
    return (
        store.spark.sql(
            f"VALUES {column_counts_sql} AS widths(table_name, column_count)"
        )
        .join(row_counts_df, "table_name", "left")
        .select(
            "table_name",
            *EXPERIMENT_KEYS,
            zeroifnull("count").alias("row_count"),
            "column_count",
        )
    )
