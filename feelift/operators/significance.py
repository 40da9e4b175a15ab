"""Significance tests comparing each variation with Control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    collect_set,
    cume_dist,
    exp,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from feelift.functions.decimals import REPORT_DIGITS, round_half_even
from feelift.functions.distributions import (
    kolmogorov_tail,
    proportion_diff_and_variance,
    two_proportion_p,
    two_sided_p,
)
from feelift.operators.aggregates import control_value, without_control
from feelift.operators.deltas import MEASURE_KEYS, measures
from feelift.terms import (
    VARIANT_KEYS,
    GROUP_VARIANT_KEYS,
    CONTROL,
    DATE_COL,
    EXPERIMENT_KEYS,
    TREATMENT_SCOPE,
    EXPERIMENT_SCOPE,
)

# The (successes, trials) columns of each conversion rate.
PROPORTIONS = {
    "CVR": ("transactions", "total_sessions"),
    "CVR2": ("transactions", "shop_list_sessions"),
    "CVR3": ("transactions", "shop_menu_sessions"),
    "mCVR4": ("checkout_transaction_sessions", "checkout_sessions"),
}
_UPPER_FUNNEL_RATES = ("CVR", "CVR2")

COMPARISON_KEYS = [*GROUP_VARIANT_KEYS, "variable"]


def compute_kpi_pvalues(
    kpi_per_day: DataFrame, skip_incomplete: bool = True
) -> DataFrame:
    """Run a two-sided Wilcoxon signed-rank test of each KPI's daily values against Control's.

    Observations are paired by date. Differences are rounded to whole units of the last reported digit,
    so equal differences tie exactly and share their mean rank; zero differences are excluded. The p-value
    uses the normal approximation without continuity correction. With ``skip_incomplete``, a KPI that
    is null on any day of an experiment gets a null p-value in that experiment.
    """
    daily_df = measures(kpi_per_day.drop("corr_factor")).repartition(*MEASURE_KEYS)
    difference = col("variant_value") - control_value(
        "variant_value", [DATE_COL, *COMPARISON_KEYS]
    )
    paired_df = daily_df.select(
        *COMPARISON_KEYS,
        rint(difference * 10**REPORT_DIGITS).alias("difference"),
        bool_or(isnull("variant_value"))
        .over(Window.partitionBy(*MEASURE_KEYS))
        .alias("incomplete"),
    )

    # Sort zero and null differences last instead of filtering them, so a comparison with no valid pairs still gets a row.
    abs_diff = nullif(F.abs("difference"), lit(0))
    rank_window = Window.partitionBy(*COMPARISON_KEYS).orderBy(
        abs_diff.asc_nulls_last()
    )
    mean_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    rank = col("rank")
    rank_sums_df = (
        without_control(paired_df)
        .withColumn("rank", when(abs_diff.isNotNull(), mean_rank))
        .groupBy(*COMPARISON_KEYS, "incomplete")
        .agg(
            F.count(rank).alias("n_pairs"),
            F.sum(when(col("difference") > 0, rank).otherwise(0.0)).alias(
                "v_statistic"
            ),
            # Under the null hypothesis each rank contributes to V with probability 1/2; these moments need no tie correction.
            (F.sum(rank) / 2).alias("expected"),
            (F.sum(rank * rank) / 4).alias("variance"),
        )
    )
    z = try_divide(col("v_statistic") - col("expected"), sqrt("variance"))
    if skip_incomplete:
        z = when(~col("incomplete"), z)
    return rank_sums_df.select(
        *COMPARISON_KEYS,
        "n_pairs",
        "v_statistic",
        round_half_even(two_sided_p(z)).alias("p_value"),
    )


def compute_cvr_pvalues(cvr_overall: DataFrame) -> DataFrame:
    """Run a two-sided two-proportion test of each conversion rate against Control's."""
    stack_args = ", ".join(
        f"'{name}', {x}, {n}" for name, (x, n) in PROPORTIONS.items()
    )
    counts_df = cvr_overall.selectExpr(
        *GROUP_VARIANT_KEYS,
        f"stack({len(PROPORTIONS)}, {stack_args}) AS (variable, x_variant, n_variant)",
    )
    paired_df = counts_df.withColumns(
        {
            "x_control": control_value("x_variant", COMPARISON_KEYS),
            "n_control": control_value("n_variant", COMPARISON_KEYS),
        }
    )
    p_value = two_proportion_p(
        *map(col, ("x_variant", "n_variant", "x_control", "n_control"))
    )
    return without_control(paired_df).withColumn(
        "p_value", when(is_testable_rate(), round_half_even(p_value))
    )


def is_testable_rate() -> Column:
    """Return whether a row's conversion rate can be tested in its scope.

    Upper-funnel rates start before the vendor and its target group are known, so they are tested only in combined scopes.
    """
    return col("target_group").isin(TREATMENT_SCOPE, EXPERIMENT_SCOPE) | ~col(
        "variable"
    ).isin(*_UPPER_FUNNEL_RATES)


def compute_all_pvalues(kpi_per_day: DataFrame, cvr_overall: DataFrame) -> DataFrame:
    """Return the union of the KPI and conversion rate p-values."""
    columns = [*COMPARISON_KEYS, "p_value"]
    return (
        compute_kpi_pvalues(kpi_per_day)
        .select(*columns)
        .unionByName(compute_cvr_pvalues(cvr_overall).select(*columns))
    )


def apply_fdr_correction(pvalues: DataFrame) -> DataFrame:
    """Compute Benjamini-Hochberg q-values, treating all p-values of an experiment as one family.

    A family has one row per scope, variant and variable, so the window partitions do not grow with traffic.
    """
    family_window = Window.partitionBy(*EXPERIMENT_KEYS)
    p_value = col("p_value")
    ranked_df = pvalues.filter(p_value.isNotNull()).select(
        *COMPARISON_KEYS,
        p_value,
        F.count("*").over(family_window).alias("family_size"),
        (p_value / cume_dist().over(family_window.orderBy(p_value))).alias("q_value"),
    )
    return ranked_df.withColumn(
        "q_value", F.min("q_value").over(family_window.orderBy(p_value.desc()))
    )


def compute_sequential_pvalues(
    cumulative_df: DataFrame, prior_stddev: float = 0.02
) -> DataFrame:
    """Compute always-valid p-values for the change in cumulative conversion, safe for daily monitoring.

    Uses the mixture sequential probability ratio test (mSPRT; Johari et al., 2017), with a normal
    prior of standard deviation ``prior_stddev`` on the difference in rates. The p-value never increases,
    and is null until the first day on which the test statistic is defined.
    """
    keys = [*VARIANT_KEYS, "as_of_date"]
    x, n, x_control, n_control = map(
        col, ("transactions", "shop_menu_sessions", "x_control", "n_control")
    )
    rate_diff, variance = proportion_diff_and_variance(x, n, x_control, n_control)
    mixture_variance = variance + prior_stddev**2
    inverse_likelihood_ratio = sqrt(mixture_variance / variance) * exp(
        rate_diff**2 / 2 * (1 / mixture_variance - 1 / variance)
    )
    p_value = when(inverse_likelihood_ratio > 1, 1.0).otherwise(
        inverse_likelihood_ratio
    )
    cumulative_window = Window.partitionBy(*VARIANT_KEYS).orderBy("as_of_date")
    return (
        cumulative_df.withColumns(
            {"x_control": control_value(x, keys), "n_control": control_value(n, keys)}
        )
        .transform(without_control)
        .select(
            *keys,
            rate_diff.alias("cvr3_change"),
            col("p_value").alias("fixed_p_value"),
            round_half_even(F.min(p_value).over(cumulative_window)).alias(
                "sequential_p_value"
            ),
        )
    )


def run_fee_shift_test(histogram: DataFrame) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each variation's binned fees against Control's in the same target group.

    ``shift`` is the largest difference between the two empirical CDFs, positive when the variation's
    customers paid more. Binning makes the asymptotic p-value conservative.
    """
    order_rows = col("order_rows")
    group_keys = [*EXPERIMENT_KEYS, "target_group"]
    variants = collect_set("variant").over(Window.partitionBy(*group_keys))
    comparison_df = (
        histogram.select(
            *group_keys,
            "bin",
            order_rows,
            col("variant").alias("side"),
            variants.alias("variants"),
        )
        .withColumn("variant", explode(array_remove("variants", CONTROL)))
        .filter(col("side").isin(CONTROL, col("variant")))
    )
    variant_window = Window.partitionBy(*GROUP_VARIANT_KEYS)
    is_control = col("side") == CONTROL
    bin_counts = {
        "n_variant": when(is_control, 0).otherwise(order_rows),
        "n_control": when(is_control, order_rows).otherwise(0),
    }
    cdfs = {
        name: try_divide(F.sum(count).over(variant_window.orderBy("bin")), name)
        for name, count in bin_counts.items()
    }
    cdf_diff = F.round(cdfs["n_control"] - cdfs["n_variant"], 9)
    shifts_df = (
        comparison_df.withColumns(
            {
                name: F.sum(count).over(variant_window)
                for name, count in bin_counts.items()
            }
        )
        .withColumn("gap", cdf_diff)
        .groupBy(*GROUP_VARIANT_KEYS, *bin_counts)
        .agg(F.max(struct(F.abs("gap"), "gap"))["gap"].alias("shift"))
    )
    scaled_statistic = expr(
        "abs(shift) * sqrt(n_variant / (n_variant + n_control) * n_control)"
    )
    return shifts_df.withColumn(
        "p_value", round_half_even(kolmogorov_tail(scaled_statistic))
    )
