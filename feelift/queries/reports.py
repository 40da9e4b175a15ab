"""Queries for treatment-versus-Control comparisons, significance tests and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.operators import report, significance
from feelift.operators.aggregates import without_control
from feelift.operators.conversion import build_conversion_table
from feelift.operators.deltas import measures, with_deltas
from feelift.operators.grain import Grain, select_daily_rows, select_overall_rows
from feelift.plans.job import AnalysisJob
from feelift.plans.results import (
    build_kpi_table,
    build_overall_measures,
    evaluate_experiments,
)
from feelift.plans.tables import ExperimentTables
from feelift.sources.scratch import materialize
from feelift.terms import DATE_COL, NON_TARGET_GROUP, EXPERIMENT_KEYS

# Restricts the combined scopes to exactly the groups that have columns in the wide report.
REPORT_GROUPS_CONFIG = ExperimentConfig(
    treated_groups=DEFAULT_CONFIG.report_groups,
    whole_test_groups=(*DEFAULT_CONFIG.report_groups, NON_TARGET_GROUP),
)
SELECTED_GROUP_DAILY_KPI_TABLE = "chosen_group_kpi_per_day"


def variant_deltas(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each variation's overall KPIs and conversion measures with the Control value and the delta."""
    return without_control(
        with_deltas(
            build_overall_measures(ExperimentTables.read(spark, data_dir, config))
        )
    )


def kpi_pvalues(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run a paired signed-rank test on each KPI's daily values, for each variation against Control."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return significance.compute_kpi_pvalues(build_kpi_table(tables, Grain.PER_DAY))


def kpi_pvalues_pairwise(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the signed-rank tests with pairwise deletion, excluding only days on which the compared KPI is null."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return significance.compute_kpi_pvalues(
        build_kpi_table(tables, Grain.PER_DAY), skip_incomplete=False
    )


def chosen_group_analysis(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = REPORT_GROUPS_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return KPIs, deltas and p-values with selected groups in the combined scopes, and export sorted daily KPIs."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    kpis = materialize(build_kpi_table(job.tables, Grain.BOTH))
    # Write one file to preserve the sort order. The grain is test, day, scope and variant, so size is independent of traffic.
    daily_kpis = (
        select_daily_rows(kpis)
        .repartition(1)
        .sortWithinPartitions(
            *EXPERIMENT_KEYS, DATE_COL, config.scope_sort_key(), "variant"
        )
    )
    job.save(SELECTED_GROUP_DAILY_KPI_TABLE, daily_kpis)
    job.store.export(SELECTED_GROUP_DAILY_KPI_TABLE)
    return report.build_ordered_report(
        measures(select_overall_rows(kpis)),
        significance.compute_kpi_pvalues(select_daily_rows(kpis)),
        config,
    )


def cvr_pvalues(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run a two-proportion test on each conversion rate, for each variation against Control."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return significance.compute_cvr_pvalues(
        build_conversion_table(tables.funnel_counts(Grain.OVERALL))
    )


def false_discovery_adjustment(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each experiment's p-values with FDR-adjusted q-values to correct for multiple comparisons."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return significance.apply_fdr_correction(evaluate_experiments(tables).pvalues)


def kpi_report_wide(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and return the 40 KPIs as rows, with each scope's values, deltas and p-values as columns."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    kpis = materialize(build_kpi_table(job.tables, Grain.BOTH))
    pvalues = significance.compute_kpi_pvalues(select_daily_rows(kpis))
    return job.save(
        "kpi_report",
        report.build_wide_report(measures(select_overall_rows(kpis)), pvalues, config),
    )


def cvr_report_wide(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and return the 13 conversion measures in the same layout as the wide KPI report."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    conversions = materialize(
        build_conversion_table(job.tables.funnel_counts(Grain.OVERALL))
    )
    pvalues = significance.compute_cvr_pvalues(conversions)
    return job.save(
        "cvr_report", report.build_wide_report(measures(conversions), pvalues, config)
    )


def kpi_report(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the wide KPI report and return it unpivoted to one row per KPI and scope."""
    return report.unpivot_by_scope(
        kpi_report_wide(spark, data_dir, config, output_dir), config
    )


def cvr_report(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the wide conversion report and return it unpivoted to one row per measure and scope."""
    return report.unpivot_by_scope(
        cvr_report_wide(spark, data_dir, config, output_dir), config
    )
