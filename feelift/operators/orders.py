"""Build the order fact table: each test's orders with their costs, fees, revenue and profit."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr

from feelift.config import ExperimentConfig
from feelift.functions import money
from feelift.operators.joins import broadcast_if_small
from feelift.operators.setup import (
    ZONE_KEYS,
    rename_to_experiment_id,
    inside_tested_zones,
    get_marketplace_entities,
    with_target_group,
)
from feelift.operators.spatial import ZoneCover
from feelift.sources.raw import Sources
from feelift.terms import COMPLETED_STATUS, DATE_COL, EXPERIMENT_KEYS

ORDER_KEYS = ["order_id", "entity_id"]
ORDER_CODE_KEYS = ["platform_order_code", "entity_id"]
TAGGED_ZONE_KEYS = [*EXPERIMENT_KEYS, "country_code", "zone_id"]

# Amount columns that do not follow the default naming convention (source column name plus source suffix).
_ORDER_RENAMES = {
    "dps_minimum_order_value_local": "mov_local",
    "service_fee": "service_fee_local",
}
_FINANCE_RENAMES = {"gbv_local": "gfv_local_cdwh", "mov_customer_fee_local": "sof_cdwh"}
_SHOP_RENAMES = {"minimum_delivery_value_local": "mov_pd"}

# Needed to build the order fact table, but dropped from the output.
_INTERMEDIATE_COLUMNS = (
    "country_code",
    "entity_region",
    "longitude",
    "latitude",
    "uuid",
    "is_free_delivery_subscription_order",
    "dps_delivery_fee_eur",
    "commission_eur",
    "joker_vendor_fee_eur",
)


def get_delivery_leg_costs(
    delivery_timings: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Sum the costs of each order's delivery legs and corrections within the analysis window."""
    legs = config.restrict(delivery_timings)
    return legs.groupBy(*ORDER_KEYS).agg(
        F.sum("costs").alias("costs"), F.sum("costs_eur").alias("costs_eur")
    )


def count_order_code_links(
    logistics_orders: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Count the logistics rows per order id and order code within the analysis window."""
    links = config.restrict(logistics_orders.withColumn("entity_id", col("entity.id")))
    return (
        links.filter("entity_id IS NOT NULL")
        .groupBy(*ORDER_KEYS, "platform_order_code")
        .agg(count("*").alias("links"))
    )


def delivery_costs(
    leg_costs: DataFrame, link_counts: DataFrame, *extra: Column
) -> DataFrame:
    """Compute the delivery cost per order and order code.

    Each leg is counted once per logistics row. Both inputs are pre-aggregated, so multiplying the cost by
    the row count gives that total without a many-to-many join.
    """
    return link_counts.join(leg_costs, ORDER_KEYS).select(
        "entity_id",
        "order_id",
        "platform_order_code",
        expr("costs * links AS delivery_costs_local"),
        expr("costs_eur * links AS delivery_costs_eur"),
        *extra,
    )


def get_finance_records(warehouse_orders: DataFrame) -> DataFrame:
    """Flatten each order's finance record and rename its columns to match the order fact schema."""
    amount_fields = warehouse_orders.schema["value"].dataType.names
    return warehouse_orders.selectExpr(
        "order_id AS platform_order_code",
        "global_entity_id AS entity_id",
        "delivery_location.*",
        "is_joker",
        "payment_method",
        "payment_type",
        *(
            f"value.{name} AS {_FINANCE_RENAMES.get(name, name + '_cdwh')}"
            for name in amount_fields
        ),
    )


def get_shop_records(order_details: DataFrame) -> DataFrame:
    """Return the shop system's order records with columns renamed to match the order fact schema."""
    key_renames = {
        "uuid": "uuid",
        "code": "platform_order_code",
        "global_entity_id": "entity_id",
    }
    renames = {**key_renames, "created_date_utc": DATE_COL, **_SHOP_RENAMES}
    return order_details.toDF(
        *(renames.get(name, f"{name}_pd") for name in order_details.columns)
    )


def with_subscription_flag(shop: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add a flag to each shop record indicating whether a subscription paid for the delivery."""
    return shop.join(
        subscriptions.withColumnRenamed("created_date_utc", DATE_COL),
        ["uuid", DATE_COL],
        "left",
    )


def order_eligibility_conditions(config: ExperimentConfig) -> dict[str, Column]:
    """Return the row-level predicates an order must satisfy to be analysed, keyed by exclusion reason."""
    return {
        "outside_window": config.in_window(),
        "other_variant": col("variant").isin(*config.variants),
        "other_vertical": col("vertical_type").isin(*config.verticals)
        & col("vendor_vertical_parent").isin(*config.parent_verticals),
        "not_completed": col("delivery_status") == COMPLETED_STATUS,
    }


def get_entity_regions(entities: DataFrame) -> DataFrame:
    """Return each open marketplace with its region, which determines the source of truth for fees."""
    return get_marketplace_entities(entities).selectExpr(
        "entity_id", "region AS entity_region"
    )


def filter_eligible_orders(
    session_orders: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Keep the orders that satisfy all ``order_eligibility_conditions``."""
    return config.restrict(session_orders, day=None).filter(
        reduce(operator.and_, order_eligibility_conditions(config).values())
    )


def tagged_orders(
    eligible_orders: DataFrame, test_zones: DataFrame, regions: DataFrame
) -> DataFrame:
    """Keep the eligible orders tagged with one of their test's zones, regardless of delivery location."""
    return eligible_orders.join(
        rename_to_experiment_id(test_zones), TAGGED_ZONE_KEYS, "semi"
    ).join(regions, "entity_id")


def filter_orders_in_zone(
    orders: DataFrame, warehouse_orders: DataFrame, cover: ZoneCover
) -> DataFrame:
    """Join tagged orders to their finance records and keep those delivered inside their tagged zone.

    The finance records are on the left because Spark prefers that side of a join for its runtime Bloom filter.
    """
    finance_records = get_finance_records(warehouse_orders)
    key_aliases = {key: f"finance_{key}" for key in ORDER_CODE_KEYS}
    join_condition = [col(alias) == col(key) for key, alias in key_aliases.items()]
    joined = finance_records.withColumnsRenamed(key_aliases).join(
        orders, join_condition
    )
    joined = joined.selectExpr(
        *orders.columns,
        *(name for name in finance_records.columns if name not in key_aliases),
    )
    return inside_tested_zones(
        joined, cover, ZONE_KEYS, "longitude", "latitude", "inner"
    )


def order_fact(
    test_orders: DataFrame, shop: DataFrame, costs: DataFrame, groups: DataFrame
) -> DataFrame:
    """Build the 85-column order fact table. Multiple matches in any input fan out an order's rows.

    The orders are already partitioned by order code, so the shop records are joined before the costs.
    """
    enriched = _with_costs(
        _with_shop_records(test_orders.withColumnsRenamed(_ORDER_RENAMES), shop), costs
    )
    enriched = with_target_group(enriched, groups, "vendor_id")
    return enriched.withColumns(_fee_columns() | _profit_columns()).drop(
        *_INTERMEDIATE_COLUMNS
    )


def compute_order_fees(sources: Sources) -> DataFrame:
    """Compute the commission rate, fees paid and fee flags for all orders, including those outside any test."""
    shop = with_subscription_flag(
        get_shop_records(sources["order_details"]), sources["order_subscriptions"]
    )
    regions = broadcast_if_small(get_entity_regions(sources["entities"]))
    enriched = _enrich_all_orders(sources, shop).join(regions, "entity_id", "left")
    fee_columns = _fee_columns()
    return enriched.withColumns(fee_columns).select(
        "entity_id", "order_id", "platform_order_code", *fee_columns
    )


def compute_order_profit(sources: Sources, costs: DataFrame) -> DataFrame:
    """Compute revenue and gross profit in local currency and euros for all orders, including those outside any test."""
    enriched = _with_costs(
        _enrich_all_orders(sources, get_shop_records(sources["order_details"])), costs
    )
    profit_columns = _profit_columns()
    return enriched.withColumns(profit_columns).select(
        "entity_id",
        "order_id",
        "platform_order_code",
        "delivery_costs_local",
        *profit_columns,
    )


def _enrich_all_orders(sources: Sources, shop: DataFrame) -> DataFrame:
    orders = sources["session_orders"].withColumnsRenamed(_ORDER_RENAMES)
    return _with_shop_records(
        orders.join(
            get_finance_records(sources["warehouse_orders"]), ORDER_CODE_KEYS, "left"
        ),
        shop,
    )


def _with_shop_records(orders: DataFrame, shop: DataFrame) -> DataFrame:
    """Left join shop records, matching dates with ``datediff`` because a third join key would reshuffle the orders."""
    key_aliases = {name: f"shop_{name}" for name in (*ORDER_CODE_KEYS, DATE_COL)}
    join_condition = [
        *(col(key) == col(key_aliases[key]) for key in ORDER_CODE_KEYS),
        datediff(DATE_COL, key_aliases[DATE_COL]) == 0,
    ]
    return orders.join(
        shop.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def _with_costs(orders: DataFrame, costs: DataFrame) -> DataFrame:
    return orders.join(
        costs.select(*ORDER_KEYS, "delivery_costs_local"), ORDER_KEYS, "left"
    )


def _fee_columns() -> dict[str, Column]:
    return {
        "commission_rate": money.commission_rate(),
        "sof_local": money.small_order_fee(),
        "actual_df_paid_by_customer": money.paid_delivery_fee(col("entity_region")),
        "df_voucher_flag": money.voucher_flag(),
        "fd_subscription_flag": money.subscription_flag(),
    }


def _profit_columns() -> dict[str, Column]:
    revenue_local = money.revenue("local")
    revenue_eur = money.revenue("eur")
    return {
        "revenue_local": revenue_local,
        "revenue_eur": revenue_eur,
        "gross_profit_local": money.gross_profit(revenue_local, "local"),
        "gross_profit_eur": money.gross_profit(revenue_eur, "eur"),
    }
