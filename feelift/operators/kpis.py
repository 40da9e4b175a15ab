"""Business and logistics KPIs for orders, corrected for the number of users in each variant."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from feelift.config import ExperimentConfig
from feelift.functions.decimals import decimal_sum, round_half_even, safe_divide
from feelift.operators.aggregates import control_value
from feelift.operators.grain import Grain, get_key_columns
from feelift.operators.joins import join_group_summary
from feelift.sources.scratch import materialize
from feelift.terms import (
    GROUP_VARIANT_KEYS,
    NON_TARGET_GROUP,
    TREATMENT_SCOPE,
    EXPERIMENT_SCOPE,
)

# Measures reported as both a total and a per-order average, mapped to their source columns.
SUM_MEASURES = {
    "df_local": "actual_df_paid_by_customer",
    "commission_local": "commission_local",
    "joker_vendor_fee_local": "joker_vendor_fee_local",
    "gmv_local": "gmv_local",
    "gfv_local": "gfv_local",
    "sof_local": "sof_local",
    "surge_fee_local": "dps_surge_fee_local",
    "service_fee_local": "service_fee_local",
    "rev_local": "revenue_local",
    "del_costs_local": "delivery_costs_local",
    "profit_local": "gross_profit_local",
}

# Measures averaged over their non-null rows. Distance is reported in kilometres.
MEAN_MEASURES = {
    "mov_local": "mov_local",
    "travel_time": "dps_travel_time",
    "delivery_dist": "delivery_distance_m / 1000",
    "fleet_delay": "dps_mean_delay",
}

# The average KPIs, followed by the full list of 40 KPIs, both in report order.
AVERAGE_KPIS = [
    "avg_df_local",
    "avg_commission_local",
    "avg_joker_vendor_fee_local",
    "avg_gmv_local",
    "avg_gfv_local",
    "avg_mov_local",
    "avg_sof_local",
    "avg_surge_fee_local",
    "avg_service_fee_local",
    "avg_rev_local",
    "avg_del_costs_local",
    "avg_profit_local",
    "avg_travel_time",
    "avg_delivery_dist",
    "avg_fleet_delay",
]
KPIS = [
    "tot_orders",
    "tot_orders_adj",
    "corr_factor",
    *(f"tot_{measure}{suffix}" for measure in SUM_MEASURES for suffix in ("", "_adj")),
    *AVERAGE_KPIS,
]


def additive_aggregates(
    measures: Sequence[str] = (*SUM_MEASURES, *MEAN_MEASURES)
) -> dict[str, Column]:
    """Return the additive aggregates: an exact sum per measure and a non-null count per mean measure."""
    sums = {f"tot_{name}": decimal_sum(name) for name in measures}
    return sums | {
        f"rows_{name}": count(name) for name in measures if name in MEAN_MEASURES
    }


def aggregate_orders(
    orders: DataFrame,
    detail: Sequence[str],
    spread: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    measures: Sequence[str] = (*SUM_MEASURES, *MEAN_MEASURES),
) -> DataFrame:
    """Compute distinct order counts and exact sums for overlapping groups.

    ``spread`` explodes a row into every ``keys`` group it belongs to, based on its ``detail`` columns.
    Sums are additive, so they are pre-aggregated by ``detail`` and only the subtotals are exploded.
    Distinct counts are not, so they are computed from the exploded order IDs.
    """
    additive_aggs = additive_aggregates(measures)
    measure_exprs = (
        f"{(SUM_MEASURES | MEAN_MEASURES)[name]} AS {name}" for name in measures
    )
    orders = materialize(orders.selectExpr(*detail, "order_id", *measure_exprs))
    subtotals = orders.groupBy(*detail).agg(
        *(agg.alias(name) for name, agg in additive_aggs.items())
    )
    distinct_orders = (
        spread(orders)
        .select(*keys, "order_id")
        .distinct()
        .selectExpr(*keys, "1L AS tot_orders")
    )
    return (
        distinct_orders.unionByName(
            spread(subtotals).selectExpr(*keys, *additive_aggs),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in ("tot_orders", *additive_aggs))
        )
    )


def explode_order_scopes(df: DataFrame, config: ExperimentConfig) -> DataFrame:
    """Explode each row into its own target group and every combined scope that includes that group."""
    group = col("target_group")
    in_experiment = (
        lit(True)
        if config.whole_test_groups is None
        else group.isin(*config.whole_test_groups)
    )
    in_treatment = (
        group != NON_TARGET_GROUP
        if config.treated_groups is None
        else group.isin(*config.treated_groups)
    )
    scopes = array(
        group,
        when(in_experiment, EXPERIMENT_SCOPE),
        when(in_treatment, TREATMENT_SCOPE),
    )
    return df.withColumn("target_group", explode(scopes)).filter(
        "target_group IS NOT NULL"
    )


def compute_scope_totals(
    orders: DataFrame,
    grain: Grain,
    config: ExperimentConfig,
    measures: Sequence[str] = (*SUM_MEASURES, *MEAN_MEASURES),
) -> DataFrame:
    """Aggregate cleaned orders into totals per scope and variant."""
    return aggregate_orders(
        orders,
        grain.keys,
        lambda df: explode_order_scopes(grain.spread(df), config),
        grain.keys,
        measures,
    )


def _average_denominator(kpi_name: str) -> Column:
    measure = kpi_name.removeprefix("avg_")
    return col(f"rows_{measure}" if measure in MEAN_MEASURES else "tot_orders")


def _average_numerator(kpi_name: str) -> Column:
    return col("tot_" + kpi_name.removeprefix("avg_"))


def plain_kpi(name: str) -> Column:
    """Return an uncorrected, unrounded total or average from the output of ``aggregate_orders``."""
    if name in AVERAGE_KPIS:
        return try_divide(
            _average_numerator(name).cast("double"), _average_denominator(name)
        ).alias(name)
    return col(name).cast("double").alias(name)


def order_kpis(totals: DataFrame) -> DataFrame:
    """Compute the 27 KPIs that do not depend on user counts, without rounding."""
    kpi_names = [*(f"tot_{measure}" for measure in SUM_MEASURES), *AVERAGE_KPIS]
    return totals.select(
        *get_key_columns(totals), "tot_orders", *map(plain_kpi, kpi_names)
    )


def compute_correction_factors(
    conversions: DataFrame, leading_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the relative adjustment that normalizes each variant's totals to Control's user count."""
    keys = [*leading_keys, *get_key_columns(conversions)]
    user_counts = conversions.select(
        *keys,
        col("users").alias("users_variant"),
        control_value("users", keys).alias("users_control"),
    )
    return user_counts.withColumn(
        "corr_factor", try_divide("users_control", "users_variant") - 1
    )


def compute_corrected_kpis(
    totals: DataFrame, correction_factors: DataFrame, leading_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute all 40 reported KPIs, with ``leading_keys`` first. Corrected KPIs are null without a correction factor.

    Scaling a total by the user ratio is equivalent to multiplying its average by the corrected
    order count, and allows rounding from the exact fraction.
    """
    keys = [*leading_keys, *get_key_columns(totals)]
    control_users = col("users_control")
    variant_users = col("users_variant")
    exact_values = {
        "corr_factor": safe_divide(control_users - variant_users, variant_users)
    }
    for measure in SUM_MEASURES:
        total = exact_values[f"tot_{measure}"] = col(f"tot_{measure}")
        exact_values[f"tot_{measure}_adj"] = safe_divide(
            total * control_users, variant_users
        )
    exact_values |= {
        name: safe_divide(_average_numerator(name), _average_denominator(name))
        for name in AVERAGE_KPIS
    }
    return (
        join_group_summary(totals, correction_factors, keys, "left")
        .withColumn("tot_orders_adj", expr("bigint(tot_orders * (1 + corr_factor))"))
        .withColumns(
            {name: round_half_even(value) for name, value in exact_values.items()}
        )
        .selectExpr(*keys, *KPIS)
    )


def compute_fee_histogram(orders: DataFrame, bin_width: float = 0.25) -> DataFrame:
    """Count order rows by delivery fee bin. Bins include their upper bound, and free delivery falls in bin 0."""
    fee = col("actual_df_paid_by_customer")
    bin_index = col("bin")
    return (
        orders.filter(fee.isNotNull())
        .groupBy(
            *GROUP_VARIANT_KEYS,
            when(fee == 0, 0).otherwise(ceil(fee / bin_width) - 1).alias("bin"),
        )
        .agg(count("*").alias("order_rows"))
        .withColumns(
            {
                "bin_low": bin_index * float(bin_width),
                "bin_high": (bin_index + 1) * float(bin_width),
            }
        )
        .select(*GROUP_VARIANT_KEYS, "bin", "bin_low", "bin_high", "order_rows")
    )
