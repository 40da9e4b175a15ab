"""Large-sample tests on per-device outcomes.

The moments of each variant are computed in a single pass over the devices. All later steps operate on
a few rows per test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    covar_pop,
    expr,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from feelift.functions.decimals import decimal_sum, safe_divide
from feelift.functions.distributions import two_sided_p
from feelift.operators.aggregates import control_value, without_control
from feelift.operators.joins import broadcast_if_small
from feelift.operators.ranks import compute_lower_quantile
from feelift.terms import VARIANT_KEYS, EXPERIMENT_KEYS

DIGITS = 6
Z_95 = 1.96
Z_POWER_80 = 0.8416

DEVICE_METRICS = ("order_count", "gmv_local", "profit_local")
PER_ORDER_METRICS = {"gmv_per_order": "gmv_local", "profit_per_order": "profit_local"}

# Standard errors and residual variance ratios below these thresholds are floating-point noise.
_MIN_STANDARD_ERROR = 1e-9
_MIN_VARIANCE_RATIO = 1e-13


def _mean(column: str) -> Column:
    return safe_divide(decimal_sum(column), count("*")).cast("double")


def _sum_squared_deviations(column: str) -> Column:
    """Return an aggregate for the sum of squared deviations from the mean, exactly zero for a constant column."""
    return when(F.min(column) == F.max(column), 0.0).otherwise(
        var_pop(column) * count("*")
    )


def _compare_to_control(variant_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Z-test each variation's ``mean`` against Control, given sample size ``n`` and sum of squared deviations ``squares``."""
    n = col("n")
    variance_of_mean = try_divide(col("squares") / n, n - 1)
    comparisons = variant_stats.withColumns(
        {
            "n_variant": n,
            "n_control": zeroifnull(control_value(n, keys)),
            "mean_variant": col("mean"),
            "mean_control": control_value("mean", keys),
            "std_error": sqrt(variance_of_mean + control_value(variance_of_mean, keys)),
        }
    ).withColumn("difference", expr("mean_variant - mean_control"))
    return without_control(comparisons).withColumn(
        "p_value", two_sided_p(try_divide("difference", "std_error"))
    )


def _round_columns(*columns: str) -> list[Column]:
    """Round to ``DIGITS`` places, first rounding at higher precision so floating-point noise cannot break ties."""
    return [F.round(F.round(name, DIGITS + 5), DIGITS).alias(name) for name in columns]


def _compare_metrics(
    outcomes: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    keys = [*VARIANT_KEYS, *by, "metric"]
    variant_stats = (
        outcomes.unpivot([*VARIANT_KEYS, *by], list(metrics), "metric", "y")
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            _mean("y").alias("mean"),
            _sum_squared_deviations("y").alias("squares"),
        )
    )
    return _compare_to_control(variant_stats, keys)


def device_mean_test(
    outcomes: DataFrame, metrics: Sequence[str] = DEVICE_METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Test each metric's per-device mean against Control within the ``by`` groups, allowing unequal variances."""
    difference = col("difference")
    margin = Z_95 * col("std_error")
    stat_cols = (
        "mean_variant",
        "mean_control",
        "difference",
        "std_error",
        "ci_low",
        "ci_high",
        "p_value",
    )
    return (
        _compare_metrics(outcomes, metrics, by)
        .withColumns({"ci_low": difference - margin, "ci_high": difference + margin})
        .select(
            *VARIANT_KEYS,
            *by,
            "metric",
            "n_variant",
            "n_control",
            *_round_columns(*stat_cols),
        )
    )


def winsorize(outcomes: DataFrame, percentile: int = 99) -> DataFrame:
    """Clip each outcome to the given ``percentile`` of its absolute value among the test's buyers. No rows are dropped.

    The limits are rank-based, so an outlier cannot raise its own limit, and are pooled across variants, so
    comparisons stay fair. ``outcomes`` is scanned several times.
    """
    buyer_metrics = outcomes.filter("order_count > 0").unpivot(
        EXPERIMENT_KEYS, list(DEVICE_METRICS), "metric", "y"
    )
    quantiles = compute_lower_quantile(
        buyer_metrics.withColumn("y", F.abs("y")),
        [*EXPERIMENT_KEYS, "metric"],
        "y",
        percentile,
    )
    limits = quantiles.groupBy(*EXPERIMENT_KEYS).agg(
        *(
            expr(f"max(if(metric = '{name}', quantile, NULL)) AS {name}_limit")
            for name in DEVICE_METRICS
        )
    )
    clipped_cols = {
        name: expr(f"greatest(least({name}, {name}_limit), -{name}_limit)")
        for name in DEVICE_METRICS
    }
    return (
        outcomes.join(broadcast_if_small(limits), EXPERIMENT_KEYS, "left")
        .withColumns(clipped_cols)
        .select(*outcomes.columns)
    )


def detectable_effects(outcomes: DataFrame, target_lift: float = 0.02) -> DataFrame:
    """Compute each comparison's minimum detectable effect (MDE) at 80% power and 5% significance.

    ``devices_needed`` is the combined sample size of the variation and Control, at the current traffic split,
    required to detect a relative change of ``target_lift`` with the same power.
    """
    absolute_mde = (Z_95 + Z_POWER_80) * col("std_error")
    relative_mde = try_divide(absolute_mde, F.abs("mean_control"))
    total_devices = col("n_variant") + col("n_control")
    return (
        _compare_metrics(outcomes, DEVICE_METRICS)
        .withColumns(
            {"detectable_change": absolute_mde, "detectable_lift": relative_mde}
        )
        .select(
            *VARIANT_KEYS,
            "metric",
            total_devices.alias("devices"),
            *_round_columns("mean_control", "detectable_change", "detectable_lift"),
            ceil(total_devices * (relative_mde / target_lift) ** 2).alias(
                "devices_needed"
            ),
        )
    )


def ratio_metric_test(outcomes: DataFrame) -> DataFrame:
    """Test GMV and profit per order against Control using the delta method.

    A device's orders are not independent, so the variance is that of the per-device residual
    ``amount - ratio * order_count``. For devices with the same order count the subtracted term is constant,
    so grouping by order count gives the variance in one pass and avoids catastrophic cancellation.
    """
    keys = [*VARIANT_KEYS, "metric"]
    n = col("n")
    total = col("total")
    order_count = col("order_count")
    stats_by_order_count = (
        outcomes.withColumnsRenamed(
            {column: metric for metric, column in PER_ORDER_METRICS.items()}
        )
        .unpivot([*VARIANT_KEYS, "order_count"], list(PER_ORDER_METRICS), "metric", "y")
        .groupBy(*keys, order_count)
        .agg(
            count("*").alias("n"),
            decimal_sum("y").alias("total"),
            _sum_squared_deviations("y").alias("squares"),
        )
    )
    variant_window = Window.partitionBy(*keys)
    ratio = safe_divide(
        F.sum(total).over(variant_window), F.sum(n * order_count).over(variant_window)
    ).cast("double")
    mean_residual = safe_divide(total, n).cast("double") - col("mean") * order_count
    sum_squares = try_divide(
        F.sum(col("squares") + n * mean_residual**2),
        (F.sum(n * order_count) / F.sum(n)) ** 2,
    )
    variant_stats = (
        stats_by_order_count.withColumn("mean", ratio)
        .groupBy(*keys, "mean")
        .agg(F.sum(n).alias("n"), sum_squares.alias("squares"))
    )
    return (
        _compare_to_control(variant_stats, keys)
        .withColumn(
            "p_value", when(col("std_error") >= _MIN_STANDARD_ERROR, col("p_value"))
        )
        .withColumnsRenamed(
            {"mean_variant": "ratio_variant", "mean_control": "ratio_control"}
        )
        .select(
            *keys,
            *_round_columns(
                "ratio_variant", "ratio_control", "difference", "std_error", "p_value"
            ),
        )
    )


def pre_period_adjusted_lift(outcomes: DataFrame) -> DataFrame:
    """Estimate the lift in GMV per device, using pre-period spend as a covariate to reduce variance (CUPED)."""
    n = col("n")
    variant_stats = (
        outcomes.selectExpr(*VARIANT_KEYS, "pre_gmv_local AS x", "gmv_local AS y")
        .groupBy(*VARIANT_KEYS)
        .agg(
            count("*").alias("n"),
            _mean("x").alias("x"),
            _mean("y").alias("y"),
            _sum_squared_deviations("x").alias("xx"),
            _sum_squared_deviations("y").alias("yy"),
            (covar_pop("x", "y") * count("*")).alias("xy"),
        )
    )

    # A test's total sum of cross products is the within-variant sum plus the between-variant sum.
    experiment_window = Window.partitionBy(*EXPERIMENT_KEYS)

    def center_mean(mean_col: str) -> Column:
        all_equal = F.min(mean_col).over(experiment_window) == F.max(mean_col).over(
            experiment_window
        )
        grand_mean = F.sum(n * col(mean_col)).over(experiment_window) / F.sum(n).over(
            experiment_window
        )
        return when(all_equal, 0.0).otherwise(col(mean_col) - grand_mean)

    def sum_cross_products(a: str, b: str) -> Column:
        return F.sum(col(a + b) + n * col(f"{a}_offset") * col(f"{b}_offset")).over(
            experiment_window
        )

    theta = col("theta")
    residual_squares = expr("yy - 2 * theta * xy + theta * theta * xx")
    adjusted_stats = (
        variant_stats.withColumns(
            {"x_offset": center_mean("x"), "y_offset": center_mean("y")}
        )
        .withColumn(
            "theta",
            zeroifnull(
                try_divide(sum_cross_products("x", "y"), sum_cross_products("x", "x"))
            ),
        )
        .withColumns(
            {
                "mean": col("y") - theta * col("x_offset"),
                "squares": when(
                    residual_squares > _MIN_VARIANCE_RATIO * col("yy"), residual_squares
                ).otherwise(0.0),
                "raw_difference": col("y") - control_value("y", VARIANT_KEYS),
                "variance_reduction": try_divide(
                    theta * sum_cross_products("x", "y"), sum_cross_products("y", "y")
                ),
            }
        )
    )
    stat_cols = (
        "theta",
        "raw_difference",
        "adjusted_difference",
        "std_error",
        "p_value",
        "variance_reduction",
    )
    comparisons = _compare_to_control(adjusted_stats, VARIANT_KEYS).withColumnRenamed(
        "difference", "adjusted_difference"
    )
    return comparisons.select(*VARIANT_KEYS, *_round_columns(*stat_cols))
