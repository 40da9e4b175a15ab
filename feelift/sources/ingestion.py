"""Ingest incremental sources into date-partitioned tables, so an analysis reads only the partitions in its window."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, count, spark_partition_id

from feelift.config import ExperimentConfig
from feelift.operators.joins import filter_by_keys, join_group_summary
from feelift.parallel import run_in_parallel
from feelift.sources.raw import RawSources, Sources
from feelift.sources.schemas import DATE_COLUMNS, INCREMENTAL_SOURCES
from feelift.sources.scratch import materialize
from feelift.sources.store import TableStore
from feelift.sources.validation import validate_schemas

ORDER_DATE = "order_date"
DAY_COLUMNS = DATE_COLUMNS | {"warehouse_orders": ORDER_DATE}

MIN_ROWS_PER_FILE = 5_000

_ORDERS = "session_orders"
_FINANCE = "warehouse_orders"
_ORDER_CODE_KEYS = {
    _ORDERS: ["entity_id", "platform_order_code"],
    _FINANCE: ["global_entity_id", "order_id"],
}


def ingest_by_day(sources: RawSources, store: TableStore) -> None:
    """Create or overwrite a date-partitioned table for each incremental source, preserving all source rows.

    Finance records have no date column, so they get an ``order_date``: the date of the earliest order with the same
    code, or null. Orders get the same column, which identifies the partition that holds their finance record.
    """
    validate_schemas(sources, INCREMENTAL_SOURCES)
    tables = {name: sources[name] for name in INCREMENTAL_SOURCES}
    earliest_dates = materialize(
        _get_earliest_order_dates(tables[_ORDERS], DATE_COLUMNS[_ORDERS])
    )
    tables |= {
        name: _with_order_date(name, tables[name], earliest_dates)
        for name in _ORDER_CODE_KEYS
    }
    # Clear the labels first: until all tables are overwritten, they may mix two ingestions and must not be read together.
    for name in tables:
        store.set_labels(name, {})

    def write_table(name: str) -> None:
        df, date_col = tables[name], DAY_COLUMNS[name]
        needs_rebalance = name in _ORDER_CODE_KEYS or _would_write_small_files(
            df, date_col
        )
        store.write(
            name, df, date_col, {"sources": sources.data_dir}, rebalance=needs_rebalance
        )

    run_in_parallel(store.spark, *(partial(write_table, name) for name in tables))


def ingest_load(store: TableStore, load_id: int, new_data: Sources) -> bool:
    """Append an incremental load to some of the ingested sources. Returns False if it was already applied.

    Load IDs are consecutive, starting at 1. Each row is appended to its own date partition, even if it arrives late,
    and existing dated partitions are not rewritten. Finance records with no matching order stay in the null partition
    until a load delivers the order. An order code keeps its first assigned ``order_date``, even if an earlier order
    with that code arrives, so stored orders still match their finance record. Each table tracks its last load ID, so
    a failed load is safe to retry.
    """
    if unknown_sources := set(new_data) - set(INCREMENTAL_SOURCES):
        raise ValueError(f"not growing sources: {sorted(unknown_sources)}")
    last_load_ids = _get_last_load_ids(store)
    last_complete_id = min(last_load_ids.values())
    if not 1 <= load_id <= last_complete_id + 1:
        raise ValueError(
            f"load {last_complete_id + 1} must come next, not load {load_id}"
        )
    if load_id <= last_complete_id:
        return False

    def apply_load(*names: str) -> None:
        for name in (name for name in names if last_load_ids[name] < load_id):
            df = new_data.get(name)
            labels = store.labels(name) | {"load": load_id}
            if name == _FINANCE and _ORDER_CODE_KEYS.keys() & new_data.keys():
                store.replace_partitions(
                    name,
                    _merge_pending_finance_records(store, df),
                    ORDER_DATE,
                    [None],
                    labels,
                )
            elif df is None:
                store.set_labels(name, labels)
            else:
                store.append(
                    name,
                    _assign_new_order_dates(store, df) if name == _ORDERS else df,
                    DAY_COLUMNS[name],
                    labels,
                )

    independent_tasks = (
        partial(apply_load, name)
        for name in INCREMENTAL_SOURCES
        if name not in _ORDER_CODE_KEYS
    )
    run_in_parallel(
        store.spark, partial(apply_load, _ORDERS, _FINANCE), *independent_tasks
    )
    return True


def is_ingested(store: TableStore) -> bool:
    """Return whether the store contains all tables of a completed ingestion."""
    return all(store.labels(name) for name in INCREMENTAL_SOURCES)


def _get_last_load_ids(store: TableStore) -> dict[str, int]:
    if not is_ingested(store):
        raise FileNotFoundError(f"{store.root} holds no finished ingestion")
    return {name: store.labels(name).get("load", 0) for name in INCREMENTAL_SOURCES}


def _would_write_small_files(df: DataFrame, date_col: str) -> bool:
    """Return whether a date-partitioned write without a shuffle would produce small files. Reads only ``date_col``."""
    rows_per_file = (
        df.select(spark_partition_id().alias("task"), date_col)
        .groupBy("task", date_col)
        .count()
    )
    return (rows_per_file.agg(avg("count")).first()[0] or 0) < MIN_ROWS_PER_FILE


def _get_earliest_order_dates(orders: DataFrame, date_col: str) -> DataFrame:
    orders_with_code = orders.filter("platform_order_code IS NOT NULL")
    return orders_with_code.groupBy(*_ORDER_CODE_KEYS[_ORDERS]).agg(
        F.min(date_col).alias(ORDER_DATE)
    )


def _with_order_date(name: str, df: DataFrame, order_dates: DataFrame) -> DataFrame:
    return join_group_summary(
        df,
        order_dates.toDF(*_ORDER_CODE_KEYS[name], ORDER_DATE),
        _ORDER_CODE_KEYS[name],
        "left",
    )


def _lookup_stored_order_dates(
    store: TableStore, name: str, df: DataFrame
) -> DataFrame:
    """Return the dates already assigned to the order codes in ``df``. Scans three columns of the stored orders."""
    order_codes = df.select(*_ORDER_CODE_KEYS[name]).toDF(*_ORDER_CODE_KEYS[_ORDERS])
    return _get_earliest_order_dates(
        filter_by_keys(store.read(_ORDERS), order_codes), ORDER_DATE
    )


def _assign_new_order_dates(store: TableStore, orders: DataFrame) -> DataFrame:
    join_keys = _ORDER_CODE_KEYS[_ORDERS]
    stored_dates = _lookup_stored_order_dates(store, _ORDERS, orders).withColumnRenamed(
        ORDER_DATE, "stored"
    )
    order_dates = _get_earliest_order_dates(orders, DATE_COLUMNS[_ORDERS]).join(
        stored_dates, join_keys, "left"
    )
    return _with_order_date(
        _ORDERS, orders, order_dates.select(*join_keys, coalesce("stored", ORDER_DATE))
    )


def _merge_pending_finance_records(
    store: TableStore, new_records: DataFrame | None
) -> DataFrame:
    """Union the new and pending finance records, setting ``order_date`` where a stored order matches."""
    pending_records = store.read(_FINANCE, [None]).drop(ORDER_DATE)
    records = (
        pending_records
        if new_records is None
        else pending_records.unionByName(new_records)
    )
    return _with_order_date(
        _FINANCE, records, _lookup_stored_order_dates(store, _FINANCE, records)
    )


class DailySources(RawSources):
    """Sources for one analysis: incremental sources are read from ``daily_dir``, the rest from ``data_dir``.

    Sources with a date column are filtered to the ``config`` window, so Spark prunes all other partitions. The
    required finance partitions are known only after reading the window's orders, because an order code may recur
    long after its first order. They are selected with a join, which triggers dynamic partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        daily_dir: str,
        config: ExperimentConfig,
    ) -> None:
        super().__init__(spark, data_dir)
        self._store = TableStore(spark, daily_dir)
        self._config = config
        if len(load_ids := set(_get_last_load_ids(self._store).values())) > 1:
            raise ValueError(
                f"load {max(load_ids)} is in only some of the sources; ingest it again"
            )

    @property
    def origin(self) -> str:
        return f"{self.data_dir} and {self._store.root}"

    def as_stored(self, name: str) -> DataFrame:
        return (
            self._store.read(name)
            if name in INCREMENTAL_SOURCES
            else super().as_stored(name)
        )

    def _as_declared(self, name: str) -> DataFrame:
        if name not in INCREMENTAL_SOURCES:
            return super()._as_declared(name)
        df = self.as_stored(name)
        if name in DATE_COLUMNS:
            return df.filter(self._config.in_window(DATE_COLUMNS[name])).drop(
                ORDER_DATE
            )
        # At most one row per date partition. Dynamic partition pruning only applies if the join is a broadcast join.
        order_dates = (
            self._config.restrict(self.as_stored("session_orders"))
            .select(ORDER_DATE)
            .distinct()
        )
        return df.join(broadcast(order_dates), ORDER_DATE, "semi").drop(ORDER_DATE)


def count_rows_per_day(store: TableStore) -> DataFrame:
    """Return the row count for each source and date partition."""
    date_dfs = (
        store.read(name).selectExpr(
            f"'{name}' AS table_name", f"{date_col} AS source_date"
        )
        for name, date_col in DAY_COLUMNS.items()
    )
    return (
        reduce(DataFrame.union, date_dfs)
        .groupBy("table_name", "source_date")
        .agg(count("*").alias("row_count"))
    )
