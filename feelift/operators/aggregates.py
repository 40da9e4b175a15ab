"""Shared aggregation helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull, struct, when

from feelift.operators.joins import join_group_summary
from feelift.terms import CONTROL


def deduplicate_wide_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``rows.distinct()``. Wide rows hash about a third faster as one struct than column by column."""
    return rows.select(struct("*").alias("row")).distinct().select("row.*")


def compute_distinct_counts(
    rows: DataFrame, keys: Sequence[str], count_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute multiple exact conditional distinct counts in a single pass.

    ``count_specs`` maps each output column to the column to count and the SQL condition a row must meet.
    Spark would expand every row once per count. Here each row is expanded once per counted column,
    with the conditions it meets stored in a bitmask. The shuffle key includes the counted values,
    which avoids skew even when there are few groups.
    """
    if len(count_specs) > 63:
        raise ValueError("at most 63 counts fit into one pass")
    counted_cols = list(dict.fromkeys(column for column, _ in count_specs.values()))
    bitmask_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, (_, condition) in enumerate(count_specs.values())
    )
    count_exprs = (
        expr(f"count(if(bit_get(marks, {bit}) = 1, {column}, NULL)) AS {name}")
        for bit, (name, (column, _)) in enumerate(count_specs.items())
    )
    return (
        rows.withColumn("marks", expr(bitmask_sql))
        .groupingSets(
            [[*keys, column] for column in counted_cols], *keys, *counted_cols
        )
        .agg(expr("bit_or(marks) AS marks"))
        .groupBy(*keys)
        .agg(*count_exprs)
    )


def control_value(value: str | Column, keys: Sequence[str]) -> Column:
    """Return ``value`` from the Control row with the same non-variant keys. Expects one row per variant."""
    value = col(value) if isinstance(value, str) else value
    window = Window.partitionBy(*(key for key in keys if key != "variant"))
    return F.max(when(col("variant") == CONTROL, value)).over(window)


def without_control(rows: DataFrame) -> DataFrame:
    """Keep only the rows of treatment variants."""
    return rows.filter(col("variant") != CONTROL)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group, without collecting a group's values in one task.

    A histogram identifies the one or two buckets that contain the median. Only their distinct values,
    at most ``bucket_width`` per bucket, are sorted. The input is scanned twice.
    """
    bucket_keys = [*keys, "bucket"]
    bucketed_df = rows.filter(isnotnull(value_col)).withColumn(
        "bucket", expr(f"{value_col} DIV {bucket_width}")
    )
    count = col("count")
    cumulative_count = col("through")
    total = col("total")
    contains_median = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - count) <= total
    )

    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "through": F.sum(count).over(group_window.orderBy("bucket")),
                "total": F.sum(count).over(group_window),
            }
        )
        .filter(contains_median)
        .select(*bucket_keys, total, (cumulative_count - count).alias("before"))
    )
    return (
        join_group_summary(
            bucketed_df.groupBy(*bucket_keys, value_col).count(),
            median_buckets,
            bucket_keys,
        )
        .withColumn(
            "through",
            col("before")
            + F.sum(count).over(Window.partitionBy(*bucket_keys).orderBy(value_col)),
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
