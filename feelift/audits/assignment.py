"""Audits that check traffic was assigned to experiments and variants as planned."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    sort_array,
    when,
    zeroifnull,
)

from feelift.config import ExperimentConfig
from feelift.functions.distributions import chi_square_tail
from feelift.operators.setup import rename_to_experiment_id
from feelift.sources.raw import Sources
from feelift.terms import (
    VARIANT_KEYS,
    PRICING_SESSION_ID_COL,
    SESSION_ID_COL,
    EXPERIMENT_KEYS,
)

# Maps each system to its source table and the expressions for pricing session, experiment and variant.
_ASSIGNMENT_RECORDS = {
    "logs": ("pricing_logs", "customer.session.id", "inline(customer.experiments)"),
    "sessions": (
        "app_sessions",
        PRICING_SESSION_ID_COL,
        "sessions.experiment_id",
        "sessions.variant",
    ),
    "orders": ("session_orders", "dps_sessionid", "experiment_id", "variant"),
}


def sample_ratio_check(
    exposures: DataFrame, setups: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Check for sample ratio mismatch with a chi-square test of devices per variant against the planned shares."""
    planned_shares = (
        rename_to_experiment_id(setups)
        .select(*EXPERIMENT_KEYS, inline("variations"))
        .filter(col("variant").isin(*config.variants) & (col("share") > 0))
        .groupBy(*VARIANT_KEYS)
        .agg(F.max("share").alias("share"))
    )
    experiment_window = Window.partitionBy(*EXPERIMENT_KEYS)
    observed = col("devices")
    expected = col("expected_devices")
    variant_counts = planned_shares.join(
        exposures.groupBy(*VARIANT_KEYS).count(), VARIANT_KEYS, "left"
    ).select(
        *VARIANT_KEYS,
        (col("share") / F.sum("share").over(experiment_window)).alias("planned_share"),
        zeroifnull("count").alias("devices"),
    )
    return (
        variant_counts.withColumn(
            "expected_devices",
            F.sum(observed).over(experiment_window) * col("planned_share"),
        )
        .filter(expected > 0)
        .withColumn(
            "chi_square",
            F.sum((observed - expected) ** 2 / expected).over(experiment_window),
        )
        .withColumn("freedom", count("*").over(experiment_window) - 1)
        .withColumn(
            "p_value", F.round(chi_square_tail(col("chi_square"), col("freedom")), 6)
        )
        .withColumn("chi_square", F.round("chi_square", 6))
        .drop("freedom")
    )


def assignment_reconciliation(sources: Sources, config: ExperimentConfig) -> DataFrame:
    """Count each experiment's pricing sessions by whether each pair of systems recorded the same variants.

    Variant names are compared without normalisation. All three systems are combined in a single aggregation.
    """
    assignment_dfs = (
        config.restrict(sources[source]).selectExpr(f"'{system}'", "entity_id", *fields)
        for system, (source, *fields) in _ASSIGNMENT_RECORDS.items()
    )
    variant_aggs = (
        expr(
            f"nullif(sort_array(collect_set(if(system = '{system}', variant, NULL))), array()) AS {system}"
        )
        for system in _ASSIGNMENT_RECORDS
    )
    system_pairs = [
        f"'{left}_{right}', {left}, {right}"
        for left, right in combinations(_ASSIGNMENT_RECORDS, 2)
    ]
    return (
        reduce(DataFrame.union, assignment_dfs)
        .toDF("system", "entity_id", "session", "experiment_id", "variant")
        .dropna()
        .groupBy("session", *EXPERIMENT_KEYS)
        .agg(*variant_aggs)
        .selectExpr(
            *EXPERIMENT_KEYS,
            f"stack({len(system_pairs)}, {', '.join(system_pairs)}) AS (comparison, in_left, in_right)",
        )
        .groupBy(*EXPERIMENT_KEYS, "comparison")
        .agg(
            expr("count_if(in_left = in_right) AS agreeing"),
            expr("count_if(in_left != in_right) AS disagreeing"),
            expr("count_if(in_left IS NOT NULL AND in_right IS NULL) AS left_only"),
            expr("count_if(in_left IS NULL AND in_right IS NOT NULL) AS right_only"),
        )
        .withColumn(
            "disagreement_rate", expr("try_divide(disagreeing, agreeing + disagreeing)")
        )
    )


def parallel_test_overlap(
    pricing_logs: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Cross-tabulate devices by variant for concurrent experiments, with the counts expected under independence.

    Pairs are generated only within a pricing call's short experiment list, once per distinct device and list.
    """
    experiment_pair_keys = ["entity_id", "experiment_a", "experiment_b"]
    contingency_table = (
        config.restrict(pricing_logs)
        .selectExpr("entity_id", "customer.user_id", "customer.experiments")
        .filter("user_id IS NOT NULL AND size(experiments) > 1")
        .distinct()
        .selectExpr("*", "inline(experiments) AS (experiment_a, variant_a)")
        .selectExpr("*", "inline(experiments) AS (experiment_b, variant_b)")
        .filter("experiment_a < experiment_b")
        .filter(
            col("variant_a").isin(*config.variants)
            & col("variant_b").isin(*config.variants)
        )
        .groupBy(*experiment_pair_keys, "variant_a", "variant_b")
        .agg(count_distinct("user_id").alias("devices"))
    )

    def marginal_total(*variant_cols: str) -> Column:
        return (
            F.sum("devices")
            .over(Window.partitionBy(*experiment_pair_keys, *variant_cols))
            .cast("double")
        )

    return contingency_table.withColumn(
        "expected_devices",
        marginal_total("variant_a") * marginal_total("variant_b") / marginal_total(),
    )


def zone_overlap_sessions(app_sessions: DataFrame) -> DataFrame:
    """Compute the share of sessions tagged with both zones (Jaccard index) for each pair of zones.

    Sessions are pre-aggregated by zone set, so pairs are generated once per distinct set.
    """
    zone_set_counts = (
        app_sessions.selectExpr(
            SESSION_ID_COL, "entity_id", "explode(dps_zone.id) AS zone"
        )
        .dropna()
        .groupBy(SESSION_ID_COL, "entity_id")
        .agg(sort_array(collect_set("zone")).alias("zones"))
        .groupBy("entity_id", "zones")
        .count()
    )
    zone_pairs = (
        zone_set_counts.selectExpr("*", "posexplode(zones) AS (position, zone_a)")
        .selectExpr("*", "explode(slice(zones, position + 1, size(zones))) AS zone_b")
        .groupBy("entity_id", "zone_a", "zone_b")
        .agg(F.sum("count").alias("shared_sessions"))
    )
    # The row that pairs a zone with itself holds that zone's total session count.
    self_pair_count = F.max(
        when(col("zone_a") == col("zone_b"), col("shared_sessions"))
    )
    zone_totals = {
        f"sessions_{side}": self_pair_count.over(
            Window.partitionBy("entity_id", f"zone_{side}")
        )
        for side in "ab"
    }
    return (
        zone_pairs.withColumns(zone_totals)
        .filter("zone_a < zone_b")
        .withColumn(
            "overlap",
            expr("shared_sessions / (sessions_a + sessions_b - shared_sessions)"),
        )
    )
