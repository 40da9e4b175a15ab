"""Select the pricing variant to roll out for each vendor.

A variant's effect at a vendor is the vendor's profit per user in that variant minus the same for Control.
Dividing by the share of users who visit the vendor makes effects comparable across vendor sizes. Most
vendors have too few orders for a reliable estimate, so their effects are shrunk toward the target
group's effect with a random-effects model (DerSimonian and Laird, 1986).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from feelift.functions.distributions import two_sided_p
from feelift.operators.aggregates import control_value, without_control
from feelift.operators.joins import join_group_summary
from feelift.operators.setup import rename_to_experiment_id
from feelift.sources.scratch import materialize
from feelift.terms import (
    VARIANT_KEYS,
    GROUP_VARIANT_KEYS,
    CONTROL,
    DEVICE_ID_COL,
    EXPERIMENT_KEYS,
)

CONFIDENCE = 0.9

_VENDOR_KEYS = [*EXPERIMENT_KEYS, "vendor_id"]


def select_best_variant_per_vendor(
    events: DataFrame,
    orders: DataFrame,
    target_groups: DataFrame,
    schemes: DataFrame,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return the best variant and a rollout decision for each vendor in a target group.

    ``lift_per_visitor`` and ``win_probability`` describe the ``challenger``, the vendor's highest-lift
    treatment variant. It is rolled out if it beats Control with the given confidence, in which case
    ``expected_gain`` is the incremental profit it would have earned across all users in the experiment.

    A vendor in multiple groups is evaluated in each, and ``target_group`` is the one the decision is based on. If there
    is no challenger, ``decision`` gives the reason: "no price change" to evaluate, or "no evidence" of its effect.
    """
    group_vendors = (
        rename_to_experiment_id(target_groups)
        .selectExpr(
            *EXPERIMENT_KEYS, "vendor_code AS vendor_id", "tg_name AS target_group"
        )
        .distinct()
    )
    effects = materialize(
        estimate_vendor_effects(
            events, orders, group_vendors, _find_price_changes(schemes)
        )
    )
    return propose_rollout(shrink_effects(effects), confidence)


def estimate_vendor_effects(
    events: DataFrame,
    orders: DataFrame,
    group_vendors: DataFrame,
    price_changes: DataFrame,
) -> DataFrame:
    """Estimate the ``effect`` of each group price change on each vendor's profit per visitor, and its ``variance``.

    Both are null for a vendor with no visitors, which later falls back to its group's estimate. Vendors
    in a group with no price changes get one row with a null variant.
    """
    visitors = materialize(_compute_profit_per_visitor(events, orders))
    experiment_window = Window.partitionBy(*EXPERIMENT_KEYS)
    sum_exprs = [F.sum(name).alias(name) for name in ("visitors", "orders", "squares")]
    variant_totals = visitors.groupBy(*VARIANT_KEYS).agg(
        count_distinct(DEVICE_ID_COL).alias("users"), *sum_exprs
    )
    treatment_stats = (
        variant_totals.select(
            *VARIANT_KEYS,
            (col("users") / F.sum("users").over(experiment_window)).alias("share"),
            (
                F.sum("squares").over(experiment_window)
                / F.sum("visitors").over(experiment_window)
            ).alias("noise"),
        )
        .withColumn("control_share", control_value("share", VARIANT_KEYS))
        .transform(without_control)
        .filter("control_share IS NOT NULL AND noise > 0")
    )
    vendor_totals = (
        visitors.groupBy(*_VENDOR_KEYS, "variant")
        .agg(*sum_exprs, F.sum("profit").alias("profit"))
        .groupBy(*_VENDOR_KEYS)
        .agg(
            *sum_exprs,
            map_from_entries(collect_list(struct("variant", "profit"))).alias(
                "profits"
            ),
        )
        .join(group_vendors, _VENDOR_KEYS, "right")
    )
    candidates = join_group_summary(
        vendor_totals, price_changes, [*EXPERIMENT_KEYS, "target_group"], "left"
    )
    gain_sql = f"zeroifnull(profits[variant]) / share - zeroifnull(profits['{CONTROL}']) / control_share"
    return join_group_summary(
        candidates, treatment_stats, VARIANT_KEYS, "left"
    ).selectExpr(
        *GROUP_VARIANT_KEYS,
        "vendor_id",
        "scheme_id",
        "zeroifnull(visitors) AS visitors",
        "zeroifnull(orders) AS orders",
        f"({gain_sql}) / visitors AS effect",
        # Small vendors lack the data to estimate their own variance, so use the pooled value as a floor.
        # An outlier order must still increase the vendor's variance.
        "greatest(noise, squares / visitors) * (1 / share + 1 / control_share) / visitors AS variance",
    )


def shrink_effects(effects: DataFrame) -> DataFrame:
    """Shrink each effect toward its group's mean, adding the posterior mean ``lift`` and its ``lift_error``."""
    group_stats = (
        effects.withColumn("w", 1 / col("variance"))
        .groupBy(*GROUP_VARIANT_KEYS)
        .agg(
            expr("sum(w * effect) / sum(w) AS group_effect"),
            expr(
                "sum(w * effect * effect) - pow(sum(w * effect), 2) / sum(w) - (count(w) - 1) AS excess"
            ),
            expr(
                "if(count(w) > 1, sum(w) - sum(w * w) / sum(w), NULL) AS excess_per_unit"
            ),
            expr("sum(w) AS precision"),
            expr("sum(w * w) / pow(sum(w), 2) AS concentration"),
        )
    )
    priors = group_stats.withColumn(
        "between", expr("greatest(try_divide(excess, excess_per_unit), 0)")
    )
    own_weight = col("own_weight")
    between_variance = col("between")
    group_variance = 1 / col("precision") + between_variance * col("concentration")
    return (
        join_group_summary(effects, priors, GROUP_VARIANT_KEYS)
        .withColumn(
            "own_weight",
            zeroifnull(between_variance / (between_variance + col("variance"))),
        )
        .select(
            *effects.columns,
            own_weight,
            (
                own_weight * zeroifnull("effect")
                + (1 - own_weight) * col("group_effect")
            ).alias("lift"),
            sqrt(
                (1 - own_weight) * between_variance
                + (1 - own_weight) ** 2 * group_variance
            ).alias("lift_error"),
        )
    )


def propose_rollout(estimates: DataFrame, confidence: float) -> DataFrame:
    """Select each vendor's highest-lift treatment variant and decide whether it should replace Control."""
    rank_window = Window.partitionBy(*_VENDOR_KEYS).orderBy(
        desc("lift"), asc_nulls_last("variant"), "target_group"
    )
    lift = col("lift")
    win_probability = col("win_probability")
    tail_probability = two_sided_p(lift / col("lift_error")) / 2
    should_roll_out = win_probability >= confidence
    decision = (
        when(isnull("variant"), "no price change")
        .when(lift.isNull(), "no evidence")
        .when(should_roll_out, "roll out")
        .when(win_probability <= 1 - confidence, "keep prices")
        .otherwise("test further")
    )
    return (
        estimates.withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .withColumn(
            "win_probability",
            F.round(
                when(lift > 0, 1 - tail_probability).otherwise(tail_probability), 6
            ),
        )
        .select(
            *_VENDOR_KEYS,
            "target_group",
            "visitors",
            "orders",
            when(lift > 0, col("variant")).otherwise(CONTROL).alias("best_variant"),
            col("variant").alias("challenger"),
            F.round("effect", 6).alias("observed_lift_per_visitor"),
            F.round(lift, 6).alias("lift_per_visitor"),
            F.round("own_weight", 6).alias("own_weight"),
            win_probability,
            decision.alias("decision"),
            when(should_roll_out, col("variant"))
            .otherwise(CONTROL)
            .alias("rollout_variant"),
            when(should_roll_out, col("scheme_id")).alias("rollout_scheme_id"),
            when(should_roll_out, F.round(lift * col("visitors"), 2))
            .otherwise(0.0)
            .alias("expected_gain"),
        )
    )


def _compute_profit_per_visitor(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per variant, vendor and device with a visit or order. Null profits are treated as zero."""
    visitor_keys = [*VARIANT_KEYS, DEVICE_ID_COL, "vendor_id"]
    visits = events.selectExpr(
        *VARIANT_KEYS,
        DEVICE_ID_COL,
        "vendor_code AS vendor_id",
        "0D AS profit",
        "0 AS orders",
    )
    purchases = orders.groupBy(*visitor_keys, "order_id").agg(
        zeroifnull(F.max("gross_profit_local")).alias("profit"), lit(1).alias("orders")
    )
    return (
        visits.unionByName(purchases.drop("order_id"))
        .filter(f"{DEVICE_ID_COL} IS NOT NULL AND vendor_id IS NOT NULL")
        .groupBy(*visitor_keys)
        .agg(F.sum("profit").alias("profit"), F.sum("orders").alias("orders"))
        .selectExpr("*", "1 AS visitors", "profit * profit AS squares")
    )


def _find_price_changes(schemes: DataFrame) -> DataFrame:
    """Return the variants that give a group a scheme Control does not use. Lift in any other variant is pure noise."""
    control_schemes = schemes.filter(col("variant") == CONTROL)
    new_schemes = schemes.join(
        control_schemes, [*EXPERIMENT_KEYS, "target_group", "scheme_id"], "anti"
    )
    return new_schemes.groupBy(*GROUP_VARIANT_KEYS).agg(
        F.min("scheme_id").alias("scheme_id")
    )
