"""Audits of the price schemes shown to customers and of key skew in the pricing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
)

from feelift.operators.pricing import PRICE_KEYS
from feelift.operators.setup import with_scheme_check
from feelift.terms import (
    GROUP_VARIANT_KEYS,
    UNKNOWN_VENDOR_GROUP,
    NON_TARGET_GROUP,
    EXPERIMENT_KEYS,
)

_SLICE_SECONDS = 10


def scheme_mismatch_rates(
    order_fact: DataFrame, priced_events: DataFrame, schemes: DataFrame
) -> DataFrame:
    """Compute the share of target-group orders and events that cleaning drops for a missing or wrong scheme."""
    orders = order_fact.selectExpr(
        "'orders' AS source", *GROUP_VARIANT_KEYS, "scheme_id"
    )
    events = priced_events.selectExpr(
        "'sessions' AS source", *GROUP_VARIANT_KEYS, "scheme_id"
    )
    return (
        orders.unionByName(events)
        .filter(~col("target_group").isin(NON_TARGET_GROUP, UNKNOWN_VENDOR_GROUP))
        .transform(with_scheme_check, schemes)
        .groupBy("source", *GROUP_VARIANT_KEYS)
        .agg(
            count("*").alias("total_rows"),
            count_if(isnull("scheme_id")).alias("missing_rows"),
            count_if(isnotnull("scheme_id") & ~col("scheme_ok")).alias("wrong_rows"),
        )
        .withColumn("drop_rate", expr("(missing_rows + wrong_rows) / total_rows"))
    )


def scheme_switches(quotes: DataFrame) -> DataFrame:
    """Find pricing sessions that were shown multiple schemes for one vendor, and count the scheme changes.

    Quotes are sorted and pre-aggregated within short time buckets, and only the bucket summaries are
    merged. This limits skew by spreading a very long session over many tasks.
    """
    ordered_scheme_ids = sort_array(collect_set(struct("created_at", "scheme_id")))[
        "scheme_id"
    ]
    bucket_summaries = (
        quotes.filter("scheme_id IS NOT NULL")
        .groupBy(
            *PRICE_KEYS, expr(f"unix_seconds(created_at) DIV {_SLICE_SECONDS} AS slice")
        )
        .agg(ordered_scheme_ids.alias("shown"))
        .selectExpr(
            *PRICE_KEYS,
            "slice",
            "size(shown) AS quotes",
            "size(filter(shown, (scheme, i) -> scheme != get(shown, i - 1))) AS switches",
            "array_distinct(shown) AS schemes",
            "shown[0] AS opening",
            "element_at(shown, -1) AS closing",
        )
    )
    time_window = Window.partitionBy(*PRICE_KEYS).orderBy("slice")
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_multiple_schemes = F.min(array_min("schemes")).over(unbounded_window) < F.max(
        array_max("schemes")
    ).over(unbounded_window)
    aggregations = {
        "quotes": F.sum("quotes"),
        "scheme_count": size(array_distinct(flatten(collect_set("schemes")))).cast(
            "bigint"
        ),
        "switches": F.sum("switches") + count_if(col("opening") != col("previous")),
        "first_scheme_id": min_by("opening", "slice"),
        "last_scheme_id": max_by("closing", "slice"),
    }
    return (
        bucket_summaries.withColumns(
            {
                "previous": lag("closing").over(time_window),
                "varied": has_multiple_schemes,
            }
        )
        .filter("varied")
        .groupBy(*PRICE_KEYS)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .select(*EXPERIMENT_KEYS, "dps_session_id", "vendor_code", *aggregations)
    )


def heavy_pricing_keys(
    pricing_logs: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Find hot device, session and vendor keys with at least ``1 / share_denominator`` of their type's occurrences.

    Counts are exact. Partial aggregation runs before the shuffle, so hot keys are cheap to count.
    """
    ids_sql = "concat(array(customer.user_id, customer.session.id), coalesce(vendors.id, array()))"
    key_type = expr(
        "CASE position WHEN 0 THEN 'device' WHEN 1 THEN 'session' ELSE 'vendor' END AS kind"
    )
    key_counts = (
        pricing_logs.selectExpr(
            "entity_id", f"posexplode({ids_sql}) AS (position, key_value)"
        )
        .filter("key_value IS NOT NULL")
        .groupBy(key_type, "entity_id", "key_value")
        .agg(count("*").alias("occurrences"))
    )
    totals_by_type = key_counts.groupBy("kind").agg(
        F.sum("occurrences").alias("kind_total")
    )
    return key_counts.join(broadcast(totals_by_type), "kind").filter(
        col("occurrences") * share_denominator >= col("kind_total")
    )
