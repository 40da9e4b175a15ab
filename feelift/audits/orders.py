"""Audits for orders that are dropped, duplicated or inconsistent across source systems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from feelift.config import ExperimentConfig
from feelift.functions.decimals import to_decimal
from feelift.operators.joins import flag_matches, join_group_summary
from feelift.operators.orders import (
    ORDER_CODE_KEYS,
    TAGGED_ZONE_KEYS,
    get_finance_records,
    order_eligibility_conditions,
)
from feelift.operators.setup import (
    ZONE_KEYS,
    get_active_zones,
    rename_to_experiment_id,
    get_marketplace_entities,
)
from feelift.operators.spatial import with_containing_zones
from feelift.sources.raw import Sources
from feelift.terms import VARIANT_KEYS, DATE_COL, PURCHASE_EVENT, EXPERIMENT_KEYS

# Pairs of order-table columns that should hold the same amount.
FEE_COMPARISONS = {
    "paid_fee": ("actual_df_paid_by_customer", "delivery_fee_local_cdwh"),
    "quoted_fee": ("dps_delivery_fee_local", "delivery_fee_original_local_pd"),
    "small_order_fee": ("sof_local", "sof_cdwh"),
    "basket": ("gfv_local", "gfv_local_cdwh"),
}


def join_fanout_checks(
    sources: Sources, polygons: DataFrame, vendor_groups: DataFrame, costs: DataFrame
) -> DataFrame:
    """Find duplicate join keys in the order table's inputs, which cause fan-out and inflate its sums."""

    def find_duplicate_keys(
        check_name: str, df: DataFrame, key_col: str, experiment_expr: str = "NULL"
    ) -> DataFrame:
        counts = df.groupBy(
            "entity_id", expr(f"bigint({experiment_expr}) AS experiment_id"), key_col
        ).count()
        return counts.filter("count > 1").selectExpr(
            f"'{check_name}' AS check_name",
            *EXPERIMENT_KEYS,
            f"string({key_col}) AS key_value",
            "count AS matches",
        )

    checks = [
        find_duplicate_keys(
            "zone_polygon", polygons, "zone_id", experiment_expr="test_id"
        ),
        find_duplicate_keys(
            "vendor_group", vendor_groups, "vendor_code", experiment_expr="test_id"
        ),
        find_duplicate_keys("order_cost", costs, "order_id"),
        find_duplicate_keys("session_order", sources["session_orders"], "order_id"),
        find_duplicate_keys(
            "warehouse_order",
            get_finance_records(sources["warehouse_orders"]),
            "platform_order_code",
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def _get_delivery_locations(warehouse_orders: DataFrame) -> DataFrame:
    """Return one delivery location per order code. Finance rows that share a code are duplicates."""
    coordinate_aggs = (F.max(name).alias(name) for name in ("longitude", "latitude"))
    return (
        get_finance_records(warehouse_orders)
        .groupBy(*ORDER_CODE_KEYS)
        .agg(*coordinate_aggs)
    )


def order_attrition(
    sources: Sources,
    polygons: DataFrame,
    vendor_groups: DataFrame,
    schemes: DataFrame,
    config: ExperimentConfig,
) -> DataFrame:
    """Count raw order rows by the first filter of the order job that drops them, or as ``kept`` if none does.

    Rows are flagged rather than filtered, so the outcomes sum to the source row count.
    """
    experiment_zones = rename_to_experiment_id(polygons)
    active_zones = get_active_zones(sources["countries"])
    vendor_keys = [*EXPERIMENT_KEYS, "vendor_id"]
    target_vendors = rename_to_experiment_id(vendor_groups).selectExpr(
        *EXPERIMENT_KEYS, "vendor_code AS vendor_id", "tg_name AS target_group"
    )
    allowed_schemes = target_vendors.join(schemes, [*EXPERIMENT_KEYS, "target_group"])
    flagged_orders = (
        join_group_summary(
            sources["session_orders"],
            _get_delivery_locations(sources["warehouse_orders"]),
            ORDER_CODE_KEYS,
            "left",
        )
        .transform(
            flag_matches,
            get_marketplace_entities(sources["entities"]),
            ["entity_id"],
            "active",
        )
        .transform(flag_matches, experiment_zones, TAGGED_ZONE_KEYS, "test_zone")
        .transform(flag_matches, target_vendors, vendor_keys, "target_vendor")
        .transform(
            flag_matches,
            allowed_schemes,
            [*vendor_keys, "variant", "scheme_id"],
            "allowed",
        )
        .transform(
            with_containing_zones,
            active_zones,
            ZONE_KEYS,
            "longitude",
            "latitude",
            config.edges,
        )
    )
    pass_conditions = order_eligibility_conditions(config) | {
        "inactive_entity": col("active"),
        "zone_not_in_test": col("test_zone"),
        "no_location": isnotnull("longitude") & isnotnull("latitude"),
        "outside_zone": size("containing_zones") > 0,
        "invalid_scheme": col("allowed") | ~col("target_vendor"),
    }
    drop_reasons = (
        when(condition, None).otherwise(reason)
        for reason, condition in pass_conditions.items()
    )
    return flagged_orders.groupBy(
        "entity_id", coalesce(*drop_reasons, lit("kept")).alias("outcome")
    ).agg(
        count("*").alias("order_rows"), count_distinct("order_id").alias("order_count")
    )


def order_zone_assignment(sources: Sources) -> DataFrame:
    """Compare each order's tagged zone with the active zones that contain its delivery location."""
    tagged_zones = (
        sources["session_orders"]
        .groupBy(*ORDER_CODE_KEYS)
        .agg(F.min("zone_id").alias("tagged_zone_id"))
    )
    order_locations = _get_delivery_locations(sources["warehouse_orders"]).join(
        tagged_zones, ORDER_CODE_KEYS, "left"
    )
    active_zones = get_active_zones(sources["countries"])
    return with_containing_zones(
        order_locations, active_zones, ["entity_id"], "longitude", "latitude"
    ).selectExpr(
        "entity_id",
        "platform_order_code",
        "bigint(size(containing_zones)) AS zone_count",
        "array_min(containing_zones) AS first_zone_id",
        "tagged_zone_id",
        "array_contains(containing_zones, tagged_zone_id) AS tag_matches",
    )


def transaction_reconciliation(
    app_sessions: DataFrame, session_orders: DataFrame
) -> DataFrame:
    """Count order codes that were tracked in the app, booked, or both, by first booked (or else tracked) date."""
    events = inline(arrays_zip("events.event_action", "events.transaction_id"))
    tracked_orders = (
        app_sessions.select("entity_id", DATE_COL, events)
        .filter(col("event_action") == PURCHASE_EVENT)
        .selectExpr(
            "entity_id",
            "transaction_id AS platform_order_code",
            f"{DATE_COL} AS tracked_on",
        )
    )
    booked_orders = session_orders.selectExpr(
        *ORDER_CODE_KEYS, f"{DATE_COL} AS booked_on"
    )
    return (
        tracked_orders.unionByName(booked_orders, allowMissingColumns=True)
        .filter("platform_order_code IS NOT NULL")
        .groupBy(*ORDER_CODE_KEYS)
        .agg(
            F.min("tracked_on").alias("tracked_on"),
            F.min("booked_on").alias("booked_on"),
        )
        .groupBy("entity_id", coalesce("booked_on", "tracked_on").alias(DATE_COL))
        .agg(
            count_if(isnotnull("tracked_on") & isnotnull("booked_on")).alias("matched"),
            count_if(isnull("booked_on")).alias("tracked_only"),
            count_if(isnull("tracked_on")).alias("booked_only"),
        )
        .withColumn("tracking_rate", expr("try_divide(matched, matched + booked_only)"))
    )


def fee_source_reconciliation(order_fact: DataFrame) -> DataFrame:
    """Measure differences between the order, finance and shop systems, counting mismatches of a cent or more."""
    diff_cols = (
        to_decimal(col(left) - col(right)).alias(name)
        for name, (left, right) in FEE_COMPARISONS.items()
    )
    return (
        order_fact.select(*VARIANT_KEYS, *diff_cols)
        .unpivot(VARIANT_KEYS, None, "comparison", "gap")
        .groupBy(*VARIANT_KEYS, "comparison")
        .agg(
            count("gap").alias("compared_rows"),
            count_if(isnull("gap")).alias("missing_rows"),
            expr("count_if(abs(gap) >= 0.01) AS differing_rows"),
            F.sum("gap").cast("double").alias("gap_total"),
            F.max(F.abs("gap")).cast("double").alias("max_abs_gap"),
        )
    )
