"""Daily KPIs of running experiments, refreshed incrementally for the days affected by new rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from feelift.incremental.batches import collect_partition_values
from feelift.operators.grain import Grain
from feelift.operators.joins import KeyBloomFilter, filter_by_keys
from feelift.operators.orders import ORDER_KEYS, ORDER_CODE_KEYS, get_finance_records
from feelift.operators.pricing import PRICE_KEYS, last_price_seen
from feelift.plans.results import build_kpi_table
from feelift.plans.tables import ExperimentTables
from feelift.sources.raw import Sources
from feelift.sources.schemas import (
    DATE_COLUMNS,
    DELIVERY_SOURCES,
    INCREMENTAL_SOURCES,
    SAME_DAY_SOURCES,
)
from feelift.sources.scratch import materialize
from feelift.sources.store import Labels, TableStore
from feelift.terms import DATE_COL, PRICING_SESSION_ID_COL

DAILY_KPIS_TABLE = "kpi_per_day"
PRICES_TABLE = "target_vendor_prices"

MONITORED_KPIS = (
    "tot_orders",
    "tot_orders_adj",
    "tot_del_costs_local",
    "tot_profit_local",
)


def refresh_daily_kpis(
    store: TableStore, tables: ExperimentTables, arrivals: Sources | None = None
) -> DataFrame:
    """Refresh the stored daily KPIs from ``tables`` and return them.

    ``arrivals`` maps each source to the rows of ``tables`` added since the last refresh. Only the affected
    date partitions are recomputed and overwritten. A full refresh runs if ``arrivals`` is omitted or includes
    a setup table, on the first run, or after the parameters or data folder change.

    The latest prices are also persisted, so an incremental refresh does not read older pricing logs.
    """
    tables.check_sources()
    labels = {"sources": tables.origin, "parameters": tables.config.to_json()}
    labels_match = (
        store.labels(DAILY_KPIS_TABLE) == store.labels(PRICES_TABLE) == labels
    )
    if (
        arrivals is not None
        and labels_match
        and set(arrivals) <= set(INCREMENTAL_SOURCES)
    ):
        _run_incremental_refresh(store, tables, arrivals, labels)
    else:
        _run_full_refresh(store, tables, labels)
    return store.read(DAILY_KPIS_TABLE)


def _run_full_refresh(
    store: TableStore, tables: ExperimentTables, labels: Labels
) -> None:
    # Clear the labels first so a later refresh cannot treat the tables as consistent until both are rewritten.
    store.set_labels(DAILY_KPIS_TABLE, {})
    store.write(PRICES_TABLE, tables.target_vendor_prices, DATE_COL, labels)
    kpis_df = build_kpi_table(
        tables.using(target_vendor_prices=store.read(PRICES_TABLE)), Grain.PER_DAY
    )
    store.write(DAILY_KPIS_TABLE, kpis_df, DATE_COL, labels)


def _run_incremental_refresh(
    store: TableStore, tables: ExperimentTables, arrivals: Sources, labels: Labels
) -> None:
    new_rows = {
        name: arrivals.get(name, tables.sources[name].filter("false"))
        for name in INCREMENTAL_SOURCES
    }
    new_prices_df = materialize(tables.with_sources(**new_rows).target_vendor_prices)
    existing_prices_df = filter_by_keys(
        store.read(PRICES_TABLE), new_prices_df.select(*PRICE_KEYS)
    )
    candidate_prices_df = materialize(new_prices_df.unionByName(existing_prices_df))

    affected_days = _find_days_with_new_rows(tables, new_rows)
    price_days = collect_partition_values(DATE_COL, candidate_prices_df)
    affected_days += _find_repriced_days(
        tables.on_days(set(price_days) - set(affected_days)), candidate_prices_df
    )
    if affected_days:
        prices_df = last_price_seen(
            store.read(PRICES_TABLE, affected_days).unionByName(candidate_prices_df)
        )
        kpis_df = build_kpi_table(
            _restrict_deliveries_to_orders(tables.on_days(affected_days)).using(
                target_vendor_prices=prices_df
            ),
            Grain.PER_DAY,
        )
        store.replace_partitions(
            DAILY_KPIS_TABLE, kpis_df, DATE_COL, affected_days, labels
        )
    if price_days:
        # Commit prices last so that retrying a failed refresh finds the same affected days.
        prices_df = last_price_seen(
            store.read(PRICES_TABLE, price_days).unionByName(new_prices_df)
        )
        store.replace_partitions(PRICES_TABLE, prices_df, DATE_COL, price_days, labels)


def _restrict_deliveries_to_orders(tables: ExperimentTables) -> ExperimentTables:
    """Prefilter the delivery sources by the order IDs in ``tables``, since an order's legs can have any date."""
    order_bloom_filter = KeyBloomFilter(tables.tagged_orders, ["order_id"])
    return tables.with_sources(
        **{
            name: order_bloom_filter.thin_out(tables.sources[name])
            for name in DELIVERY_SOURCES
        }
    )


def _find_days_with_new_rows(tables: ExperimentTables, new_rows: Sources) -> list[date]:
    """Return the days affected by new rows. Late-arriving costs and finance records are attributed to the order date."""
    date_dfs = (
        new_rows[name].selectExpr(f"{DATE_COLUMNS[name]} AS {DATE_COL}")
        for name in SAME_DAY_SOURCES
    )
    leg_keys_df = new_rows["delivery_timings"].select(*ORDER_KEYS)
    link_keys_df = new_rows["logistics_orders"].selectExpr(
        "order_id", "entity.id AS entity_id"
    )
    finance_keys_df = get_finance_records(new_rows["warehouse_orders"]).select(
        *ORDER_CODE_KEYS
    )
    orders_df = tables.config.restrict(tables.sources["session_orders"])
    return collect_partition_values(
        DATE_COL,
        *(df.filter(tables.config.in_window()) for df in date_dfs),
        filter_by_keys(orders_df, leg_keys_df.unionByName(link_keys_df)),
        filter_by_keys(orders_df, finance_keys_df),
    )


def _find_repriced_days(tables: ExperimentTables, prices_df: DataFrame) -> list[date]:
    """Return the days with events that depend on any of the given prices.

    A new quote supersedes the previous price for the same session and vendor, which may be on an earlier day.
    """
    events_df = tables.events.withColumnRenamed(
        PRICING_SESSION_ID_COL, "dps_session_id"
    )
    return collect_partition_values(
        DATE_COL, filter_by_keys(events_df, prices_df.select(*PRICE_KEYS, DATE_COL))
    )


def diff_kpis(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the monitored KPIs of each refreshed row, with a status of inserted, revised or unchanged."""
    keys = Grain.PER_DAY.keys
    kpi_values = struct(*MONITORED_KPIS)
    status = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier").eqNullSafe(kpi_values), "unchanged")
        .otherwise("revised")
    )
    joined_df = after_df.join(
        before_df.select(*keys, kpi_values.alias("earlier")), keys, "left"
    )
    return joined_df.select(*keys, *MONITORED_KPIS, status.alias("row_status"))
