"""Result breakdowns by segment, by day (cumulative) and by vendor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from feelift.config import ExperimentConfig
from feelift.functions.decimals import decimal_sum, round_half_even, rate
from feelift.functions.distributions import two_proportion_p
from feelift.operators.aggregates import (
    compute_distinct_counts,
    control_value,
    without_control,
)
from feelift.operators.conversion import HAS_VENDOR, LOWER_FUNNEL_COUNTS
from feelift.operators.joins import join_group_summary
from feelift.operators.kpis import aggregate_orders, plain_kpi
from feelift.terms import (
    VARIANT_KEYS,
    GROUP_VARIANT_KEYS,
    CONTROL,
    DATE_COL,
    DEVICE_ID_COL,
    SESSION_ID_COL,
    EXPERIMENT_KEYS,
    EXPERIMENT_SCOPE,
)

ORDER_DIMENSIONS = (
    "df_voucher_flag",
    "fd_subscription_flag",
    "dps_customer_tag",
    "vertical_type",
    "payment_type",
    "zone_name",
)
SESSION_DIMENSIONS = ("platform", "customer_status")
MISSING_SEGMENT = "none"

_TREATED_COUNTS = {
    name: LOWER_FUNNEL_COUNTS[name]
    for name in ("shop_menu_sessions", "transactions", "users")
}


def compute_kpis_by_segment(
    orders: DataFrame, dimensions: Sequence[str] = ORDER_DIMENSIONS
) -> DataFrame:
    """Compute the main order KPIs for each value of each dimension, treating null as its own segment."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in dimensions)
    keys = [*GROUP_VARIANT_KEYS, "dimension", "segment"]
    totals = aggregate_orders(
        orders,
        detail=[*GROUP_VARIANT_KEYS, *dimensions],
        spread=lambda df: df.selectExpr(
            "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, segment)"
        ),
        keys=keys,
        measures=("df_local", "gmv_local", "profit_local"),
    )
    kpi_names = (
        "tot_gmv_local",
        "tot_profit_local",
        "avg_df_local",
        "avg_profit_local",
    )
    return totals.select(*keys, "tot_orders", *map(plain_kpi, kpi_names))


def compute_cvr_by_segment(
    flagged_sessions: DataFrame, dimensions: Sequence[str] = SESSION_DIMENSIONS
) -> DataFrame:
    """Compute treatment-scope conversion for every combination of the dimensions. Null marks a subtotal."""
    treated_sessions = flagged_sessions.filter(f"treated AND {HAS_VENDOR}")
    for name in dimensions:
        treated_sessions = treated_sessions.withColumn(
            name, explode(array(coalesce(name, lit(MISSING_SEGMENT)), lit(None)))
        )
    counts = compute_distinct_counts(
        treated_sessions, [*VARIANT_KEYS, *dimensions], _TREATED_COUNTS
    )
    return counts.withColumn("cvr3", rate("transactions", "shop_menu_sessions"))


def compute_cumulative_conversion(
    flagged_sessions: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Compute cumulative treatment-scope conversion and its p-value as of the end of each day.

    Each session or user counts from its first-seen date, so only the counts per first-seen date are expanded by day.
    """
    first_seen_columns = {name: f"{name}_from" for name in _TREATED_COUNTS}
    activity_dates = flagged_sessions.filter(f"treated AND {HAS_VENDOR}").selectExpr(
        *VARIANT_KEYS,
        f"""stack(2, 'session', {SESSION_ID_COL}, if(viewed, {DATE_COL}, NULL), if(bought, {DATE_COL}, NULL), NULL,
                     'device', {DEVICE_ID_COL}, NULL, NULL, {DATE_COL}
            ) AS (kind, member, {", ".join(first_seen_columns.values())})""",
    )
    date_range = sequence(lit(config.start_date), lit(config.end_date))
    counts = (
        activity_dates.groupBy(*VARIANT_KEYS, "kind", "member")
        .agg(
            *(
                F.min(date_col).alias(date_col)
                for date_col in first_seen_columns.values()
            )
        )
        .groupBy(*VARIANT_KEYS, *first_seen_columns.values())
        .agg(count("member").alias("members"))
        .withColumn("as_of_date", explode(date_range))
        .groupBy(*VARIANT_KEYS, "as_of_date")
        .agg(
            *(
                expr(f"sum(if({date_col} <= as_of_date, members, 0)) AS {name}")
                for name, date_col in first_seen_columns.items()
            )
        )
    )
    transactions = col("transactions")
    menu_sessions = col("shop_menu_sessions")
    keys = [*VARIANT_KEYS, "as_of_date"]
    p_value = two_proportion_p(
        transactions, menu_sessions, col("control_bought"), col("control_viewed")
    )
    return counts.withColumns(
        {
            "control_bought": control_value(transactions, keys),
            "control_viewed": control_value(menu_sessions, keys),
        }
    ).select(
        *counts.columns,
        rate("transactions", "shop_menu_sessions").alias("cvr3"),
        when(col("variant") != CONTROL, round_half_even(p_value)).alias("p_value"),
    )


def compute_vendor_profits(orders: DataFrame) -> DataFrame:
    """Return one row per test and vendor, with ``profits`` mapping each variant that has orders to its gross profit."""
    return (
        orders.filter("vendor_id IS NOT NULL")
        .groupBy(*VARIANT_KEYS, "vendor_id")
        .agg(
            zeroifnull(decimal_sum("gross_profit_local")).cast("double").alias("profit")
        )
        .groupBy(*EXPERIMENT_KEYS, "vendor_id")
        .agg(
            map_from_entries(collect_list(struct("variant", "profit"))).alias("profits")
        )
    )


def get_top_vendor_movers(
    vendor_profits: DataFrame, correction_factors: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` vendors per variation by absolute change in user-adjusted profit versus Control."""
    experiment_factors = without_control(correction_factors).filter(
        f"target_group = '{EXPERIMENT_SCOPE}' AND corr_factor IS NOT NULL"
    )
    raw_control_profit = col("profits")[CONTROL]
    raw_variant_profit = col("profits")[col("variant")]
    control_profit = zeroifnull(raw_control_profit)
    adjusted_profit = zeroifnull(raw_variant_profit) * (1 + col("corr_factor"))
    profit_columns = {
        "profit_control": control_profit,
        "profit_variant_adj": adjusted_profit,
        "profit_change": F.round(adjusted_profit - control_profit, 6),
    }
    rank_window = Window.partitionBy(*VARIANT_KEYS).orderBy(
        F.abs("profit_change").desc(), "vendor_id"
    )
    return (
        join_group_summary(vendor_profits, experiment_factors, EXPERIMENT_KEYS)
        .filter(raw_control_profit.isNotNull() | raw_variant_profit.isNotNull())
        .withColumns(profit_columns)
        .select(
            *VARIANT_KEYS,
            row_number().over(rank_window).alias("mover_rank"),
            "vendor_id",
            *profit_columns,
        )
        .filter(col("mover_rank") <= top_n)
    )
