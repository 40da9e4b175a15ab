"""Report formats: wide for reading, one row per scope, and long for further analysis."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, dense_rank, lit, when

from feelift.config import ExperimentConfig
from feelift.operators.aggregates import without_control
from feelift.operators.conversion import LOWER_FUNNEL_COUNTS
from feelift.operators.deltas import MEASURE_KEYS, with_deltas
from feelift.operators.kpis import KPIS
from feelift.operators.significance import COMPARISON_KEYS
from feelift.terms import CONTROL, EXPERIMENT_KEYS

# The variables in the published report. Unadjusted totals are excluded because they mostly reflect
# the number of users in a variant.
PUBLISHED_VARIABLES = [
    *(name for name in KPIS if name.endswith("_adj") or not name.startswith("tot_")),
    *LOWER_FUNNEL_COUNTS,
    "CVR3",
    "mCVR4",
    "shop_list_sessions",
    "CVR",
    "CVR2",
]


def _scope_values(config: ExperimentConfig) -> dict[str, tuple[str, str]]:
    """Map each per-scope report column to its variant and source column."""
    column_sources = {"control": (CONTROL, "variant_value")}
    for variant in config.variations:
        suffix = re.sub(
            r"\W", "_", variant.removeprefix("Variation").lower(), flags=re.ASCII
        )
        column_sources[f"var{suffix}"] = (variant, "variant_value")
        column_sources[f"delta_pct_v{suffix}_c"] = (variant, "delta_pct")
        column_sources[f"delta_abs_v{suffix}_c"] = (variant, "delta_abs")
        column_sources[f"p_val_v{suffix}_c"] = (variant, "p_value")
    return column_sources


def _wide_column_names(scope: str, config: ExperimentConfig) -> list[str]:
    return [
        (
            f"{scope.lower()}_{name}"
            if column == "variant_value"
            else f"{name}_{scope.lower()}"
        )
        for name, (_, column) in _scope_values(config).items()
    ]


def _is_published() -> Column:
    return col("variable").isin(*PUBLISHED_VARIABLES)


def build_wide_report(
    overall_measures: DataFrame, pvalues: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Pivot to one row per test and variable, with value, delta and p-value columns for each scope."""
    # Union the p-values as extra rows and let the pivot merge them with the measures, which avoids a join.
    combined = overall_measures.unionByName(
        pvalues.select(*COMPARISON_KEYS, "p_value"), allowMissingColumns=True
    )
    agg_exprs = [
        F.max(when(col("variant") == variant, col(column))).alias(name)
        for name, (variant, column) in _scope_values(config).items()
    ]
    return (
        with_deltas(combined.repartition(*MEASURE_KEYS))
        .groupBy(*MEASURE_KEYS)
        .pivot("target_group", config.report_scopes)
        .agg(*agg_exprs)
        .toDF(
            *MEASURE_KEYS,
            *(
                name
                for scope in config.report_scopes
                for name in _wide_column_names(scope, config)
            ),
        )
    )


def published_rows(wide_report: DataFrame) -> DataFrame:
    """Filter a wide report to the published variables and add ``counter``, their row number within each test."""
    position = array_position(lit(PUBLISHED_VARIABLES), col("variable"))
    row_number = F.row_number().over(
        Window.partitionBy(*EXPERIMENT_KEYS).orderBy(position)
    )
    return wide_report.filter(_is_published()).withColumn("counter", row_number)


def unpivot_by_scope(wide_report: DataFrame, config: ExperimentConfig) -> DataFrame:
    """Unpivot each row of a wide report into one row per scope, including empty scopes."""
    columns_by_scope = {
        scope: _wide_column_names(scope, config) for scope in config.report_scopes
    }
    stack_args = ", ".join(
        f"'{scope}', {', '.join(columns)}"
        for scope, columns in columns_by_scope.items()
    )
    value_aliases = ", ".join(_scope_values(config))
    counter_columns = ["counter"] if "counter" in wide_report.columns else []
    return wide_report.selectExpr(
        *MEASURE_KEYS,
        f"stack({len(columns_by_scope)}, {stack_args}) AS (target_group, {value_aliases})",
        *counter_columns,
    )


def long_report(overall_measures: DataFrame, pvalues: DataFrame) -> DataFrame:
    """Return one row per published variable, scope and variation. Supports any number of target groups."""
    deltas = without_control(with_deltas(overall_measures.filter(_is_published())))
    return deltas.join(
        pvalues.select(*COMPARISON_KEYS, "p_value"), COMPARISON_KEYS, "left"
    )


def build_ordered_report(
    overall_measures: DataFrame, pvalues: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Return all measures for all variants, including Control, with ``scope_position`` ranking each test's scopes."""
    scope_position = dense_rank().over(
        Window.partitionBy(*EXPERIMENT_KEYS).orderBy(config.scope_sort_key())
    )
    delta_columns = (
        when(col("variant") != CONTROL, col(name)).alias(name)
        for name in ("delta_abs", "delta_pct")
    )
    return (
        with_deltas(overall_measures)
        .select(
            *COMPARISON_KEYS,
            scope_position.alias("scope_position"),
            col("variant_value").alias("kpi_value"),
            *delta_columns,
        )
        .join(pvalues.select(*COMPARISON_KEYS, "p_value"), COMPARISON_KEYS, "left")
    )
