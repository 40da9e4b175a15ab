"""Exact lower-funnel distinct counts that can be rolled up over any date range.

Daily distinct counts are not additive, but sets can be unioned. Every session, device, vendor and zone gets an
integer ID, and each day's set is stored as a bitmap of those IDs. IDs are dense within a variant and ordered by
first-seen date, so a day's sessions are contiguous and take about one bit each. Bitmaps are stored in buckets of
32,768 IDs, which distributes even the largest set across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from feelift.config import DateRange
from feelift.operators.conversion import (
    HAS_VENDOR,
    LOWER_FUNNEL_COUNTS,
    explode_visit_scopes,
)
from feelift.operators.joins import broadcast_if_small
from feelift.operators.ranks import choose_bucket_count, with_exclusive_prefix_sum
from feelift.sources.scratch import materialize_and_aggregate
from feelift.terms import VARIANT_KEYS, GROUP_VARIANT_KEYS, DATE_COL

_NUMBERING_KEYS = ["kind", *VARIANT_KEYS]

MEMBER_KEYS = ["member", *_NUMBERING_KEYS]
DATE_RANGE_COLUMNS = ["start_date", "end_date"]


def aggregate_daily_members(flagged_visits: DataFrame) -> DataFrame:
    """Return one row per day, scope, ``kind`` and ``member``, with a ``marks`` bitmask of the counts that include it."""
    bit_exprs_by_column: dict[str, list[str]] = {}
    for bit, (column, condition) in enumerate(LOWER_FUNNEL_COUNTS.values()):
        bit_exprs_by_column.setdefault(column, []).append(
            f"if({condition}, {1 << bit}, 0)"
        )
    stack_args = ", ".join(
        f"'{column}', string({column}), {' | '.join(bit_exprs)}"
        for column, bit_exprs in bit_exprs_by_column.items()
    )
    return (
        explode_visit_scopes(flagged_visits.filter(HAS_VENDOR))
        .selectExpr(
            DATE_COL,
            *GROUP_VARIANT_KEYS,
            f"stack({len(bit_exprs_by_column)}, {stack_args}) AS (kind, member, marks)",
        )
        .filter("member IS NOT NULL")
        .groupBy(*MEMBER_KEYS, DATE_COL, "target_group")
        .agg(bit_or("marks").alias("marks"))
    )


def assign_member_numbers(
    members: DataFrame, existing_numbers: DataFrame | None
) -> DataFrame:
    """Assign a ``number`` to each new member, continuing a gapless, 1-based sequence per kind and variant."""
    new_members = members.groupBy(*MEMBER_KEYS).agg(F.min(DATE_COL).alias("first_day"))
    if existing_numbers is None:
        new_members = new_members.withColumn("taken", lit(0))
    else:
        max_numbers = broadcast_if_small(
            existing_numbers.groupBy(*_NUMBERING_KEYS).agg(
                F.max("number").alias("taken")
            )
        )
        new_members = new_members.join(existing_numbers, MEMBER_KEYS, "anti").join(
            max_numbers, _NUMBERING_KEYS, "left"
        )
    new_members, (member_count, day_count) = materialize_and_aggregate(
        new_members, struct(count("*"), size(collect_set("first_day")))
    )
    buckets_per_day = choose_bucket_count(member_count) // max(day_count, 1) + 1
    bucket = unix_date("first_day").cast("long") * buckets_per_day + pmod(
        xxhash64("member"), lit(buckets_per_day)
    )
    numbered = with_exclusive_prefix_sum(
        new_members, "before", lit(1), _NUMBERING_KEYS, bucket, ["member"]
    )
    return numbered.select(
        *MEMBER_KEYS, (zeroifnull("taken") + col("before") + 1).alias("number")
    )


def daily_bitmaps(members: DataFrame, numbers: DataFrame) -> DataFrame:
    """Build a ``bitmap`` for each day, scope, variant, ``measure`` and non-empty ``bucket``."""
    measures = (
        when(bit_get("marks", lit(bit)) == 1, name)
        for bit, name in enumerate(LOWER_FUNNEL_COUNTS)
    )
    return (
        members.join(numbers, MEMBER_KEYS)
        .withColumn("measure", explode(array(*measures)))
        .filter("measure IS NOT NULL")
        .groupBy(
            bitmap_bucket_number("number").alias("bucket"),
            DATE_COL,
            *GROUP_VARIANT_KEYS,
            "measure",
        )
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"))
    )


def count_distinct_by_range(
    bitmaps: DataFrame, date_ranges: Sequence[DateRange]
) -> DataFrame:
    """Compute lower-funnel distinct counts for each date range that has rows. Duplicate ranges are counted once."""
    count_aggs = (
        F.sum(when(col("measure") == name, col("size")).otherwise(0)).alias(name)
        for name in LOWER_FUNNEL_COUNTS
    )
    return (
        union_bitmaps_by_range(bitmaps, date_ranges, [*GROUP_VARIANT_KEYS, "measure"])
        .groupBy(*DATE_RANGE_COLUMNS, *GROUP_VARIANT_KEYS)
        .agg(*count_aggs)
    )


def union_bitmaps_by_range(
    bitmaps: DataFrame,
    date_ranges: Sequence[DateRange],
    keys: Sequence[str],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Union daily bitmaps per date range, ``keys`` and bucket, returning their ``size`` and ``sum_columns`` totals.

    Each bitmap is shuffled once, however many ranges contain its date, and dates outside all ranges are not read.
    The range boundaries split the dates into segments that are pre-aggregated, so overlapping ranges share that work.
    """
    if not date_ranges or any(start > end for start, end in date_ranges):
        raise ValueError("need at least one range, and none that ends before it starts")
    range_literals = ", ".join(
        f"struct(DATE '{start}', DATE '{end}')"
        for start, end in sorted(set(map(tuple, date_ranges)))
    )
    matching_ranges = expr(
        f"filter(array({range_literals}), days -> days.col1 <= {DATE_COL} AND {DATE_COL} <= days.col2)"
    )
    bitmap_union = bitmap_or_agg("bitmap")
    sum_aggs = [F.sum(name).alias(name) for name in sum_columns]
    return (
        bitmaps.filter(size(matching_ranges) > 0)
        .repartition("bucket", *keys)
        .groupBy("bucket", *keys, matching_ranges.alias("ranges"))
        .agg(bitmap_union.alias("bitmap"), *sum_aggs)
        .select("*", inline("ranges").alias(*DATE_RANGE_COLUMNS))
        .groupBy("bucket", *keys, *DATE_RANGE_COLUMNS)
        .agg(bitmap_count(bitmap_union).alias("size"), *sum_aggs)
    )
