"""Profit bridge: decompose a variation's change in profit into its drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from feelift.config import ExperimentConfig
from feelift.operators.aggregates import control_value, without_control
from feelift.operators.grain import Grain
from feelift.operators.kpis import SUM_MEASURES, compute_scope_totals
from feelift.sources.scratch import materialize
from feelift.terms import GROUP_VARIANT_KEYS

# SQL expression for each profit component, evaluated on a row of order totals.
PROFIT_COMPONENTS = {
    "delivery_fee": "zeroifnull(tot_df_local)",
    "commission": "zeroifnull(tot_commission_local)",
    "flash_offer_fee": "zeroifnull(tot_joker_vendor_fee_local)",
    "service_fee": "zeroifnull(tot_service_fee_local)",
    "small_order_fee": "zeroifnull(tot_sof_local)",
    "delivery_cost": "-zeroifnull(tot_del_costs_local)",
}


def compute_profit_totals(orders: DataFrame, config: ExperimentConfig) -> DataFrame:
    """Count ``all_orders`` per scope and variant, and total only those with known profit so components reconcile."""
    orders = materialize(
        orders.select(*GROUP_VARIANT_KEYS, "order_id", *SUM_MEASURES.values())
    )
    all_order_totals = compute_scope_totals(
        orders, Grain.OVERALL, config, ["profit_local"]
    )
    known_profit_totals = compute_scope_totals(
        orders.filter("gross_profit_local IS NOT NULL"),
        Grain.OVERALL,
        config,
        list(SUM_MEASURES),
    )
    return all_order_totals.selectExpr(
        *GROUP_VARIANT_KEYS, "tot_orders AS all_orders"
    ).join(known_profit_totals, GROUP_VARIANT_KEYS, "left")


def build_profit_bridge(totals: DataFrame, correction_factors: DataFrame) -> DataFrame:
    """Decompose the user-corrected change in profit into an additive ``effect`` per ``component``.

    ``order_volume`` values the gained or lost orders at Control's profit per order. ``unknown_profit`` is a
    missing-data artifact: it comes from a different share of orders with null profit, which counts as zero.
    Fee and cost effects are the per-order change times the variation's corrected count of orders with known
    profit. ``other`` is the residual where revenue differs from the reported fees.

    Every variation with users or orders in a scope has rows. Without a correction factor, effects are null.
    """
    components = PROFIT_COMPONENTS | {
        "other": f"zeroifnull(tot_profit_local) - ({' + '.join(PROFIT_COMPONENTS.values())})"
    }

    def baseline_per_order(total_expr: str, order_count_col: str) -> Column:
        """Return Control's value per order, falling back to the variation's if Control has no such orders."""
        variant_value = expr(f"try_divide(double({total_expr}), {order_count_col})")
        return coalesce(
            control_value(variant_value, GROUP_VARIANT_KEYS), variant_value, lit(0.0)
        )

    def apply_correction(total_expr: str) -> Column:
        return expr(f"double({total_expr}) * (1 + corr_factor)")

    known_profit_share = baseline_per_order("tot_orders", "all_orders")
    profit_per_order = baseline_per_order("tot_profit_local", "tot_orders")
    corrected_orders = apply_correction("all_orders")
    known_profit_orders = apply_correction("tot_orders")
    effects = {
        "order_volume": (
            corrected_orders - control_value("all_orders", GROUP_VARIANT_KEYS)
        )
        * known_profit_share
        * profit_per_order,
        "unknown_profit": (known_profit_orders - corrected_orders * known_profit_share)
        * profit_per_order,
        **{
            name: apply_correction(total_expr)
            - known_profit_orders * baseline_per_order(total_expr, "tot_orders")
            for name, total_expr in components.items()
        },
    }
    return (
        correction_factors.join(totals, GROUP_VARIANT_KEYS, "full")
        .fillna(0, ["all_orders", "tot_orders"])
        .withColumns(effects)
        .transform(without_control)
        .unpivot(GROUP_VARIANT_KEYS, list(effects), "component", "effect")
    )
