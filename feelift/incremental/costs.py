"""Incremental updates of delivery costs, one load at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.incremental.batches import build_parameter_labels
from feelift.operators.joins import filter_by_keys
from feelift.operators.orders import (
    ORDER_KEYS,
    count_order_code_links,
    get_delivery_leg_costs,
    delivery_costs,
)
from feelift.sources.store import TableStore

COSTS_TABLE = "delivery_costs"
LEDGER_TABLE = "delivery_cost_ledger"


def current_costs(store: TableStore) -> DataFrame:
    """Return the latest cost per order and order code. Each partition holds only the costs revised by one load."""
    costs_df = store.read(COSTS_TABLE)
    latest_record = max_by(struct(*costs_df.columns), "last_load")
    return (
        costs_df.groupBy(*ORDER_KEYS, "platform_order_code")
        .agg(latest_record.alias("latest"))
        .select("latest.*")
    )


def merge_cost_load(
    store: TableStore,
    load_id: int,
    delivery_timings: DataFrame,
    logistics_orders: DataFrame,
    config: ExperimentConfig = DEFAULT_CONFIG,
) -> bool:
    """Merge one load into the stored costs. Return False if the load has already been applied.

    The ledger stores per-order aggregates for every load, so an unmatched delivery leg or logistics row
    can be joined when its match arrives. Only the orders in this load are recomputed, and only the costs
    it changes are written. Both tables track their committed loads, so a merge that fails between the two
    writes is safe to retry.
    """
    applied_loads = store.labels(COSTS_TABLE).get("loads", [])
    if load_id in applied_loads:
        return False
    ledger_loads = store.labels(LEDGER_TABLE).get("loads", [])
    labels = {
        "loads": [*applied_loads, load_id],
        **build_parameter_labels(store, LEDGER_TABLE, config),
    }
    if ledger_loads not in (applied_loads, labels["loads"]):
        raise ValueError(
            f"load {ledger_loads[-1]} was interrupted and must be merged again before load {load_id}"
        )
    if applied_loads and load_id < applied_loads[-1]:
        raise ValueError(
            f"load {load_id} arrived after load {applied_loads[-1]}; loads must be numbered in order"
        )

    if load_id not in ledger_loads:
        entries_df = get_delivery_leg_costs(delivery_timings, config).unionByName(
            count_order_code_links(logistics_orders, config), allowMissingColumns=True
        )
        store.append(
            LEDGER_TABLE, entries_df.withColumn("load", lit(load_id)), "load", labels
        )
    history_df = _filter_ledger_by_orders(
        store.read(LEDGER_TABLE),
        store.read(LEDGER_TABLE, [load_id]).select(*ORDER_KEYS),
    )
    store.append(
        COSTS_TABLE,
        _costs(history_df).filter(col("last_load") == load_id),
        "last_load",
        labels,
    )
    return True


def _filter_ledger_by_orders(ledger_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Filter the ledger to the given orders. IDs increase over time, so the range predicate skips most older files."""
    min_order_id, max_order_id = orders_df.agg(
        F.min("order_id"), F.max("order_id")
    ).first()
    return filter_by_keys(
        ledger_df.filter(col("order_id").between(lit(min_order_id), lit(max_order_id))),
        orders_df,
    )


def _costs(ledger_df: DataFrame) -> DataFrame:
    legs_df = (
        ledger_df.filter("links IS NULL")
        .groupBy(*ORDER_KEYS)
        .agg(
            F.sum("costs").alias("costs"),
            F.sum("costs_eur").alias("costs_eur"),
            F.min("load").alias("first_leg"),
            F.max("load").alias("last_leg"),
        )
    )
    links_df = (
        ledger_df.filter("links IS NOT NULL")
        .groupBy(*ORDER_KEYS, "platform_order_code")
        .agg(
            F.sum("links").alias("links"),
            F.min("load").alias("first_link"),
            F.max("load").alias("last_link"),
        )
    )
    return delivery_costs(
        legs_df,
        links_df,
        greatest("first_leg", "first_link").alias("first_load"),
        greatest("last_leg", "last_link").alias("last_load"),
    )
