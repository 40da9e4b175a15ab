"""Cluster-robust conversion tests that account for multiple sessions per device.

Variants are assigned per device, so devices are the independent units. A conversion rate is a ratio of two sums over
devices, and the delta method gives its variance (Deng, Knoblich and Lu, 2018). The counts match those of the report's
tests; only the variance estimate changes. ``calibration`` measures how much that correction is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    sqrt,
    try_divide,
    when,
)

from feelift.functions.decimals import round_half_even
from feelift.functions.distributions import two_proportion_p, two_sided_p
from feelift.operators.aggregates import control_value, without_control
from feelift.operators.conversion import (
    LOWER_FUNNEL_COUNTS,
    UPPER_FUNNEL_COUNTS,
    explode_visit_scopes,
)
from feelift.operators.significance import (
    COMPARISON_KEYS,
    PROPORTIONS,
    is_testable_rate,
)
from feelift.terms import GROUP_VARIANT_KEYS, DEVICE_ID_COL, SESSION_ID_COL

_COUNT_CONDITIONS = {
    name: (LOWER_FUNNEL_COUNTS | UPPER_FUNNEL_COUNTS)[name][1]
    for pair in PROPORTIONS.values()
    for name in pair
}


def count_sessions_per_device(flagged_sessions: DataFrame) -> DataFrame:
    """Count the sessions in each tested rate's numerator and denominator, per scope, variant and device.

    Each session is attributed to its smallest device id, or treated as a separate device if it has none.
    Both steps aggregate partially before the shuffle, so a crawler's rows cannot skew a single task.
    """
    funnel_flags = (
        expr(f"bool_or({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return (
        explode_visit_scopes(flagged_sessions.filter(isnotnull(SESSION_ID_COL)))
        .groupBy(SESSION_ID_COL, *GROUP_VARIANT_KEYS)
        .agg(F.min(DEVICE_ID_COL).alias(DEVICE_ID_COL), *funnel_flags)
        .groupBy(
            DEVICE_ID_COL,
            when(isnull(DEVICE_ID_COL), col(SESSION_ID_COL)).alias("lone_session"),
            *GROUP_VARIANT_KEYS,
        )
        .agg(*(count_if(name).alias(name) for name in _COUNT_CONDITIONS))
    )


def compute_rates_with_variance(device_counts: DataFrame) -> DataFrame:
    """Compute each testable ``rate`` of ``x`` successes in ``n`` trials and its ``variance``, clustered by device.

    The variance is null if there are no trials or only one device.
    """
    stack_args = ", ".join(
        f"'{name}', {x}, {n}" for name, (x, n) in PROPORTIONS.items()
    )
    cross_products = (
        expr(f"sum(double({a}) * {b}) AS {a}{b}") for a, b in ("xx", "xn", "nn")
    )
    residual_squares_expr = "greatest(xx * n * n - 2 * xn * x * n + nn * x * x, 0)"
    variance_expr = f"try_divide({residual_squares_expr} * devices, pow(n, 4) * (devices - 1)) AS variance"
    return (
        device_counts.selectExpr(
            *GROUP_VARIANT_KEYS,
            f"stack({len(PROPORTIONS)}, {stack_args}) AS (variable, x, n)",
        )
        .filter(is_testable_rate() & expr("x > 0 OR n > 0"))
        .groupBy(*COMPARISON_KEYS)
        .agg(
            count("*").alias("devices"),
            F.sum("x").alias("x"),
            F.sum("n").alias("n"),
            *cross_products,
        )
        .selectExpr(
            *COMPARISON_KEYS,
            "devices",
            "x",
            "n",
            "try_divide(x, n) AS rate",
            variance_expr,
        )
    )


def run_clustered_tests(rates: DataFrame) -> DataFrame:
    """Run two-sided tests of each variation's rates against Control, and include the report's ``session_p_value``.

    ``design_effect`` is the ratio of the clustered variance of the difference to its variance under independent
    sessions. Statistics that are undefined, for example when Control is missing or the variance is zero, are null.
    """
    rates = rates.withColumn(
        "plain", expr("if(x <= n, try_divide(rate * (1 - rate), n), NULL)")
    )
    stat_cols = ("devices", "x", "n", "rate", "variance", "plain")
    with_control = rates.withColumns(
        {f"{name}_control": control_value(name, COMPARISON_KEYS) for name in stat_cols}
    )
    variance = col("variance") + col("variance_control")
    z = try_divide(col("rate") - col("rate_control"), sqrt(variance))
    return without_control(with_control).select(
        *COMPARISON_KEYS,
        col("devices").alias("devices_variant"),
        "devices_control",
        col("rate").alias("rate_variant"),
        "rate_control",
        sqrt(variance).alias("standard_error"),
        try_divide(variance, col("plain") + col("plain_control")).alias(
            "design_effect"
        ),
        round_half_even(two_sided_p(z)).alias("p_value"),
        round_half_even(
            two_proportion_p(*map(col, ("x", "n", "x_control", "n_control")))
        ).alias("session_p_value"),
    )
