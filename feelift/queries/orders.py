"""Order-level costs, fees, revenue and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.operators import orders
from feelift.plans.job import AnalysisJob
from feelift.plans.tables import ExperimentTables
from feelift.sources.raw import RawSources
from feelift.terms import DATE_COL, EXPERIMENT_KEYS

# Columns of the persisted order tables that downstream analyses use.
ORDER_SUMMARY_COLUMNS = [
    "created_date",
    "order_placed_at",
    "entity_id",
    "zone_name",
    "variant",
    "experiment_id",
    "perseus_client_id",
    "dps_customer_tag",
    "order_id",
    "scheme_id",
    "vendor_id",
    "target_group",
    "vertical_type",
    "mov_local",
    "dps_surge_fee_local",
    "dps_delivery_fee_local",
    "service_fee_local",
    "gmv_local",
    "gfv_local",
    "commission_local",
    "joker_vendor_fee_local",
    "commission_rate",
    "sof_local",
    "delivery_costs_local",
    "revenue_local",
    "revenue_eur",
    "gross_profit_local",
    "gross_profit_eur",
    "dps_mean_delay",
    "dps_travel_time",
    "delivery_distance_m",
    "actual_dt",
    "delivery_fee_local_cdwh",
    "gfv_local_cdwh",
    "sof_cdwh",
    "payment_type",
    "delivery_fee_original_local_pd",
    "actual_df_paid_by_customer",
    "df_voucher_flag",
    "fd_subscription_flag",
]


def delivery_costs(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each order's total cost across delivery legs and corrections, with its order code."""
    return ExperimentTables.read(spark, data_dir, config).delivery_costs


def orders_in_test_zones(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each test's completed orders that were delivered inside their tagged zone."""
    order_cols = [
        "order_id",
        "platform_order_code",
        DATE_COL,
        "variant",
        "vendor_id",
        "scheme_id",
    ]
    in_zone_orders = ExperimentTables.read(spark, data_dir, config).orders_in_test_zones
    return in_zone_orders.select(
        *EXPERIMENT_KEYS, *order_cols, "zone_id", "longitude", "latitude"
    )


def order_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commission rate, small-order fee, delivery fee paid and both fee flags for each order."""
    return orders.compute_order_fees(RawSources(spark, data_dir))


def order_profit(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute revenue and gross profit for each order, in local currency and in euros."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return config.restrict(
        orders.compute_order_profit(tables.sources, tables.delivery_costs), day=None
    )


def order_fact(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the order fact table for the configured tests and return its summary columns."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    return job.save("order_fact", job.tables.order_fact).selectExpr(
        *ORDER_SUMMARY_COLUMNS
    )


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the orders that pass price scheme validation and return their summary columns."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    return job.save("clean_orders", job.tables.clean_orders).selectExpr(
        *ORDER_SUMMARY_COLUMNS
    )
