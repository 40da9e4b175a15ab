"""Tail probabilities and two-proportion tests.

Spark SQL has no error or gamma function, so this module calls Apache Commons Math, which ships
with every Spark distribution and is accurate to double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    java_method,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = (arg.cast("double") for arg in args)
    return java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *double_args
    ).cast("double")


def two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-square upper-tail probability, or null unless the degrees of freedom are positive."""
    tail = _call_special_function(
        "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
    )
    return when(statistic.isNotNull() & (degrees_of_freedom > 0), tail)


def kolmogorov_tail(x: Column) -> Column:
    """Return the Kolmogorov upper-tail probability. For ``x`` below 0.2 it equals 1 to 12 decimal places."""
    series = aggregate(
        sequence(lit(1), lit(25)),
        lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * exp(-2 * (k * x) ** 2),
    )
    return when(x < 0.2, 1.0).otherwise(series)


def proportion_diff_and_variance(
    x1: Column, n1: Column, x2: Column, n2: Column
) -> tuple[Column, Column]:
    """Return ``x1 / n1 - x2 / n2`` and its pooled variance under the null hypothesis of equal proportions.

    The variance is null when the test is undefined: no trials, more successes than trials, or all
    outcomes identical.
    """
    pooled = try_divide(x1 + x2, n1 + n2)
    variance = pooled * (1 - pooled) * (try_divide(lit(1), n1) + try_divide(lit(1), n2))
    is_testable = (x1 <= n1) & (x2 <= n2) & (variance > 0)
    return try_divide(x1, n1) - try_divide(x2, n2), when(is_testable, variance)


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Return the pooled two-proportion z statistic without continuity correction, or null if it is undefined."""
    diff, variance = proportion_diff_and_variance(x1, n1, x2, n2)
    return diff / sqrt(variance)


def two_proportion_p(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Return the two-sided p-value of ``two_proportion_z``."""
    return two_sided_p(two_proportion_z(x1, n1, x2, n2))
