"""KPIs and their significance, computed by combining order and session data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feelift.operators import conversion, kpis
from feelift.operators.deltas import measures
from feelift.operators.grain import Grain, select_daily_rows, select_overall_rows
from feelift.operators.significance import compute_all_pvalues
from feelift.parallel import run_in_parallel
from feelift.plans.tables import ExperimentTables
from feelift.sources.scratch import materialize


def summarise_with_correction_factors(
    tables: ExperimentTables,
    summarise: Callable[[DataFrame], DataFrame],
    grain: Grain = Grain.OVERALL,
) -> list[DataFrame]:
    """Compute a summary of the cleaned orders and its correction factors in parallel."""
    return run_in_parallel(
        tables.spark,
        lambda: summarise(tables.clean_orders),
        lambda: kpis.compute_correction_factors(tables.user_counts(grain)),
    )


def build_kpi_table(tables: ExperimentTables, grain: Grain) -> DataFrame:
    """Compute the 40 KPIs at the given grain. Session data is used only for user counts."""
    totals_df, factors_df = summarise_with_correction_factors(
        tables,
        lambda orders: kpis.compute_scope_totals(orders, grain, tables.config),
        grain,
    )
    return kpis.compute_corrected_kpis(totals_df, factors_df)


def build_overall_measures(tables: ExperimentTables) -> DataFrame:
    """Return the overall KPIs and conversion measures in long format, without computing daily values."""
    totals_df, conversions_df = run_in_parallel(
        tables.spark,
        lambda: kpis.compute_scope_totals(
            tables.clean_orders, Grain.OVERALL, tables.config
        ),
        lambda: materialize(
            conversion.build_conversion_table(tables.funnel_counts(Grain.OVERALL))
        ),
    )
    corrected_df = kpis.compute_corrected_kpis(
        totals_df, kpis.compute_correction_factors(conversions_df)
    )
    return measures(corrected_df).unionByName(measures(conversions_df))


@dataclass(frozen=True)
class ExperimentResults:
    """Inputs to the report: the overall measures in long format and their p-values."""

    measures: DataFrame
    pvalues: DataFrame


def evaluate_experiments(tables: ExperimentTables) -> ExperimentResults:
    """Evaluate the experiments from their cleaned orders and their overall and daily conversion tables."""
    totals_df, conversions_df = run_in_parallel(
        tables.spark,
        lambda: kpis.compute_scope_totals(
            tables.clean_orders, Grain.BOTH, tables.config
        ),
        lambda: tables.cvr_per_day.unionByName(
            tables.cvr_overall, allowMissingColumns=True
        ),
    )
    corrected_df = materialize(
        kpis.compute_corrected_kpis(
            totals_df, kpis.compute_correction_factors(conversions_df)
        )
    )
    return ExperimentResults(
        measures=measures(select_overall_rows(corrected_df)).unionByName(
            measures(tables.cvr_overall)
        ),
        pvalues=compute_all_pvalues(
            select_daily_rows(corrected_df), tables.cvr_overall
        ),
    )
