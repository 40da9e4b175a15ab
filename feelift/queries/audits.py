"""Data quality checks on the analysis inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.audits import assignment, borders, orders, pricing
from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.plans.tables import ExperimentTables
from feelift.sources.raw import RawSources


def join_fanout_checks(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report duplicate join keys that fan out order rows and inflate KPI totals."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return orders.join_fanout_checks(
        tables.sources,
        tables.zone_polygons,
        tables.target_groups,
        tables.delivery_costs,
    )


def order_attrition(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report where orders are dropped between the raw source and the cleaned order table."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return orders.order_attrition(
        tables.sources,
        tables.zone_polygons,
        tables.target_groups,
        tables.valid_schemes,
        config,
    )


def order_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's tagged zone with the zones that contain its delivery location."""
    return orders.order_zone_assignment(RawSources(spark, data_dir))


def transaction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile app-tracked purchases with booked orders per entity and day."""
    sources = RawSources(spark, data_dir)
    return orders.transaction_reconciliation(
        sources["app_sessions"], sources["session_orders"]
    )


def fee_source_reconciliation(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure discrepancies in order amounts between the order, finance and shop systems."""
    return orders.fee_source_reconciliation(
        ExperimentTables.read(spark, data_dir, config).order_fact
    )


def scheme_mismatch_rates(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report orders and events dropped for missing or invalid price schemes, per group and variant."""
    tables = ExperimentTables.read(spark, data_dir, config)
    priced_events = tables.using(
        last_price_seen=tables.target_vendor_prices
    ).sessions_with_price
    return pricing.scheme_mismatch_rates(
        tables.order_fact, priced_events, tables.lookups["schemes"]
    )


def scheme_switches(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find pricing sessions that were shown more than one price scheme for the same vendor."""
    return pricing.scheme_switches(
        ExperimentTables.read(spark, data_dir, config).quotes
    )


def heavy_pricing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: devices, pricing sessions and vendors that account for at least 1% of the pricing logs."""
    return pricing.heavy_pricing_keys(RawSources(spark, data_dir)["pricing_logs"])


def sample_ratio_check(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check each test for sample ratio mismatch (SRM) between the observed and planned device allocation."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return assignment.sample_ratio_check(tables.exposures, tables.setups, config)


def assignment_reconciliation(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile variant assignments across the pricing service, app tracker and order system."""
    return assignment.assignment_reconciliation(RawSources(spark, data_dir), config)


def parallel_test_overlap(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check whether tests that ran on the same devices assigned variants independently."""
    return assignment.parallel_test_overlap(
        RawSources(spark, data_dir)["pricing_logs"], config
    )


def zone_overlap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often sessions are tagged with two zones, which lets out-of-zone traffic leak into a test."""
    return assignment.zone_overlap_sessions(RawSources(spark, data_dir)["app_sessions"])


def geodesic_zone_audit(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report orders and calls inside each geodesic zone, near its boundary, or assigned differently by planar edges."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return borders.geodesic_zone_audit(tables.sources, tables.zone_polygons)
