"""Result breakdowns by segment, time, vendor and customer journey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.operators import bridge, journeys, segments, significance
from feelift.plans.results import summarise_with_correction_factors
from feelift.plans.tables import ExperimentTables
from feelift.sources.scratch import materialize


def kpi_by_segment(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute order KPIs by voucher use, subscription, customer type, vertical, payment type and zone."""
    return segments.compute_kpis_by_segment(
        ExperimentTables.read(spark, data_dir, config).clean_orders
    )


def cvr_by_segment(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute treatment-scope conversion by platform and customer status, with subtotals."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return segments.compute_cvr_by_segment(
        tables.flagged_visits(segments.SESSION_DIMENSIONS)
    )


def cumulative_conversion(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute cumulative treatment-scope conversion and its significance over the course of each test."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return segments.compute_cumulative_conversion(tables.flagged_visits(), config)


def top_vendor_movers(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ten vendors with the largest change in user-corrected profit between Control and each variation."""
    tables = ExperimentTables.read(spark, data_dir, config)
    vendor_profits, factors = summarise_with_correction_factors(
        tables, lambda orders: materialize(segments.compute_vendor_profits(orders))
    )
    return segments.get_top_vendor_movers(vendor_profits, factors)


def ordered_funnel(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the time-ordered funnel of vendor page, checkout and purchase, including time to purchase."""
    return journeys.compute_ordered_funnel(
        ExperimentTables.read(spark, data_dir, config).clean_events
    )


def listing_click_through(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute click-through and purchases for vendors priced on a list page, to check whether prices deter clicks."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return journeys.compute_listing_click_through(
        tables.quotes, tables.events, tables.lookups["groups"].distinct()
    )


def group_switching(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure cannibalisation by comparing each session's first-viewed group with the group it purchased from."""
    return journeys.compute_group_switching(
        ExperimentTables.read(spark, data_dir, config).clean_events
    )


def reorder_cohorts(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute customer retention by variant and weekly cohort."""
    return journeys.compute_reorder_cohorts(
        ExperimentTables.read(spark, data_dir, config).clean_orders
    )


def sequential_conversion(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute treatment-scope conversion lift by day, with sequential p-values that stay valid under daily peeking."""
    return significance.compute_sequential_pvalues(
        cumulative_conversion(spark, data_dir, config)
    )


def profit_bridge(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decompose each variation's profit change into order volume, each fee, delivery cost and missing profit values."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return bridge.build_profit_bridge(
        *summarise_with_correction_factors(
            tables, lambda orders: bridge.compute_profit_totals(orders, config)
        )
    )
