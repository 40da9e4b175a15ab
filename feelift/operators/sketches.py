"""Approximate aggregations that merge bounded-size sketches instead of shuffling raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from feelift.operators.conversion import (
    HAS_VENDOR,
    LOWER_FUNNEL_COUNTS,
    FUNNEL_STEPS,
    explode_visit_scopes,
)
from feelift.operators.pricing import PRICE_KEYS, SCHEME_RECENCY_COLUMNS
from feelift.operators.setup import drop_invalid_schemes
from feelift.terms import (
    VARIANT_KEYS,
    GROUP_VARIANT_KEYS,
    DATE_COL,
    DEVICE_ID_COL,
    NON_TARGET_GROUP,
    PRICING_SESSION_ID_COL,
    SESSION_ID_COL,
)

SKETCH_BITS = 14  # 16,384 HyperLogLog registers, for a standard error of about 0.8%
QUANTILE_ACCURACY = 2000  # maximum quantile rank error of 0.05%

ORDER_METRICS = (
    "actual_df_paid_by_customer",
    "gfv_local",
    "gross_profit_local",
    "actual_dt",
)
PERCENTILES = (25, 50, 75, 95, 99)

_ESTIMATED_COUNTS = (
    "total_sessions",
    "shop_menu_sessions",
    "checkout_sessions",
    "transactions",
    "users",
)


def _hll_sketch(column: str, condition: str = "true") -> Column:
    # Hash the id first, because hll_sketch_agg ignores empty strings.
    hashed_id = expr(
        f"if({condition} AND {column} IS NOT NULL, xxhash64({column}), NULL)"
    )
    return hll_sketch_agg(hashed_id, SKETCH_BITS)


def _hash_if_not_null(column: str) -> Column:
    return when(isnotnull(column), xxhash64(column))


def estimate_conversion_counts(
    events: DataFrame, quotes: DataFrame, schemes: DataFrame
) -> DataFrame:
    """Estimate the lower-funnel counts from session events and the quotes for target-group vendors.

    An estimate tolerates hash collisions, so ids and price keys are replaced by 64-bit hashes to keep shuffled rows
    narrow. Events are shuffled twice, by price key and by session, and nothing is materialized. Each visit is then
    sketched once, and the sketches are merged per scope.
    """
    latest_prices_df = (
        quotes.groupBy(xxhash64(*PRICE_KEYS).alias("price_key"))
        .agg(F.max(struct(*SCHEME_RECENCY_COLUMNS)).alias("latest"))
        .selectExpr("price_key", "latest.scheme_id", f"latest.{DATE_COL} AS priced_on")
    )
    price_key = xxhash64(PRICING_SESSION_ID_COL, *PRICE_KEYS[1:])
    step_flags = (
        expr(f"{FUNNEL_STEPS[step]} AS {step}")
        for step in ("viewed", "checked_out", "bought")
    )
    visit = struct("target_group", DEVICE_ID_COL, "steps.*")
    sketches_df = (
        events.filter(HAS_VENDOR)
        .withColumns({"price_key": price_key, "steps": struct(*step_flags)})
        .withColumns(
            {
                column: _hash_if_not_null(column)
                for column in (SESSION_ID_COL, DEVICE_ID_COL)
            }
        )
        .join(latest_prices_df, "price_key", "left")
        .withColumn(
            "scheme_id", when(col("priced_on") == col(DATE_COL), col("scheme_id"))
        )
        .transform(drop_invalid_schemes, schemes)
        # Events with a null session id are unrelated, so group them by device rather than under a single null key.
        .groupBy(
            SESSION_ID_COL,
            when(isnull(SESSION_ID_COL), col(DEVICE_ID_COL)).alias("stray"),
            DATE_COL,
            *VARIANT_KEYS,
        )
        .agg(
            collect_set(visit).alias("visits"),
            bool_or(col("target_group") != NON_TARGET_GROUP).alias("treated"),
        )
        .select(
            SESSION_ID_COL,
            *VARIANT_KEYS,
            when(isnotnull(SESSION_ID_COL), col("treated")).alias("treated"),
            inline("visits"),
        )
        .withColumn("vendor_code", lit("any"))
        .groupBy(*GROUP_VARIANT_KEYS, "treated")
        .agg(
            *(
                _hll_sketch(*LOWER_FUNNEL_COUNTS[name]).alias(name)
                for name in _ESTIMATED_COUNTS
            )
        )
    )
    return (
        explode_visit_scopes(sketches_df)
        .groupBy(*GROUP_VARIANT_KEYS)
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _ESTIMATED_COUNTS
            )
        )
        .withColumn("cvr3", try_divide("transactions", "shop_menu_sessions"))
    )


def daily_user_sketches(sessions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of device ids per experiment, variant and day."""
    return (
        sessions.filter(isnotnull(DEVICE_ID_COL))
        .groupBy(*VARIANT_KEYS, DATE_COL)
        .agg(_hll_sketch(DEVICE_ID_COL).alias("users"))
    )


def estimate_user_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct users for each day."""
    date_window = Window.partitionBy(*VARIANT_KEYS).orderBy(unix_date(DATE_COL))

    def estimate_users_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("users").over(date_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        *VARIANT_KEYS,
        DATE_COL,
        hll_sketch_estimate("users").alias("daily_users"),
        estimate_users_since(-6).alias("weekly_users"),
        estimate_users_since(Window.unboundedPreceding).alias("cumulative_users"),
    )


def estimate_order_quantiles(
    orders: DataFrame,
    metrics: Sequence[str] = ORDER_METRICS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of order metrics per target group and variant. Each estimate is an observed value."""
    fractions = [pct / 100 for pct in percentiles]
    summaries = array(
        *(
            struct(
                lit(metric).alias("metric"),
                count(metric).alias("value_count"),
                percentile_approx(metric, fractions, QUANTILE_ACCURACY).alias(
                    "estimates"
                ),
            )
            for metric in metrics
        )
    )
    return (
        orders.groupBy(*GROUP_VARIANT_KEYS)
        .agg(summaries.alias("summaries"))
        .select(*GROUP_VARIANT_KEYS, inline("summaries"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select(*GROUP_VARIANT_KEYS, "metric", "pct", "value_count", "estimate")
    )
