"""Running totals, row numbers and quantiles within groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, floor, isnotnull, zeroifnull

from feelift.operators.joins import join_group_summary

_MIN_ROWS_PER_BUCKET = 256


def choose_bucket_count(row_count: int) -> int:
    """Return the number of equal-sized buckets for a group so that no task sorts much more than sqrt(row_count) rows."""
    return min(row_count // _MIN_ROWS_PER_BUCKET, math.isqrt(row_count)) + 1


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group, ordered by ``bucket`` and then ``order_by``.

    An amount of 1 gives zero-based row numbers. Buckets are sorted independently and only their totals are
    combined per group, so the choice of buckets bounds the work per task. The group keys and bucket
    must not be null. The input is scanned twice.
    """
    bucket_keys = [*group_keys, "_section"]
    df = df.withColumns({"_section": bucket, "_amount": amount.cast("long")})
    preceding_buckets = (
        Window.partitionBy(*group_keys)
        .orderBy("_section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *bucket_keys,
            zeroifnull(F.sum("_amount").over(preceding_buckets)).alias("_start"),
        )
    )
    return (
        df.withColumn(output_col, zeroifnull(F.sum("_amount").over(preceding_rows)))
        .join(bucket_offsets, bucket_keys)
        .withColumn(output_col, col("_start") + col(output_col))
        .drop("_section", "_amount", "_start")
    )


def compute_lower_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Compute each group's exact ``quantile``: the maximum of its lowest ``percent`` of values, or its minimum if none.

    Values are first reduced to counts, then bucketed so that only those within about a thousandth are sorted together.
    """
    value_counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    ranked = with_exclusive_prefix_sum(
        value_counts,
        "lower",
        col("count"),
        keys,
        floor(asinh(value_col) * 1000),
        [value_col],
    )
    return (
        join_group_summary(
            ranked, value_counts.groupBy(*keys).agg(F.sum("count").alias("total")), keys
        )
        .filter(f"lower < greatest(total * {percent} DIV 100, 1)")
        .groupBy(*keys)
        .agg(F.max(value_col).alias("quantile"))
    )
