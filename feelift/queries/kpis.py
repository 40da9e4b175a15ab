"""Order KPIs and user-count correction factors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, DateRange, ExperimentConfig
from feelift.incremental.daily_funnel import summarise_funnel
from feelift.incremental.daily_orders import compute_kpis_for_ranges, summarise_orders
from feelift.operators import kpis, significance
from feelift.operators.grain import Grain
from feelift.parallel import run_in_parallel
from feelift.plans.results import build_kpi_table
from feelift.plans.tables import ExperimentTables
from feelift.sources.store import TableStore


def corr_factor_overall(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the correction factor that scales each variant's totals to Control's user count."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return kpis.compute_correction_factors(tables.user_counts(Grain.OVERALL))


def corr_factor_per_day(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the user-count correction factor per day, scope and variant."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return kpis.compute_correction_factors(tables.user_counts(Grain.PER_DAY))


def order_kpis(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute uncorrected totals and per-order averages of the cleaned orders, per scope and variant."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return kpis.order_kpis(
        kpis.compute_scope_totals(tables.clean_orders, Grain.OVERALL, config)
    )


def kpi_overall(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the 40 business and logistics KPIs per scope and variant, corrected for user counts."""
    return build_kpi_table(
        ExperimentTables.read(spark, data_dir, config), Grain.OVERALL
    )


def kpi_per_day(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the 40 KPIs per day, scope and variant, corrected for daily user counts."""
    return build_kpi_table(
        ExperimentTables.read(spark, data_dir, config), Grain.PER_DAY
    )


def kpis_for_date_ranges(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    ranges: Sequence[DateRange] | None = None,
) -> DataFrame:
    """Write daily order and user aggregates and roll them up into the 40 KPIs for each date range.

    ``ranges`` defaults to every span of consecutive calendar weeks in the test.
    """
    store = TableStore(spark, output_dir)
    tables = ExperimentTables.read(spark, data_dir, config)
    run_in_parallel(
        spark,
        *(
            partial(summarise, store, tables)
            for summarise in (summarise_orders, summarise_funnel)
        ),
    )
    return compute_kpis_for_ranges(
        store, config.runs_of_weeks if ranges is None else ranges, config
    )


def fee_histogram(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count cleaned orders by delivery fee paid, in bins of 0.25, per target group and variant."""
    return kpis.compute_fee_histogram(
        ExperimentTables.read(spark, data_dir, config).clean_orders
    )


def fee_shift_test(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test whether each variation shifted the distribution of fees paid in each target group."""
    return significance.run_fee_shift_test(fee_histogram(spark, data_dir, config))
