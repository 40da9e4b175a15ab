"""Customer journey metrics that depend on event order.

Each step is an aggregate joined back to the events. A session's or device's events are never
collected or sorted in a single task, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    expr,
    isnotnull,
    lit,
    struct,
    unix_micros,
    weekday,
    when,
)

from feelift.functions.time import MICROS_PER_SECOND
from feelift.operators.aggregates import exact_median
from feelift.operators.conversion import HAS_VENDOR
from feelift.operators.joins import join_group_summary
from feelift.operators.pricing import PRICE_KEYS
from feelift.operators.setup import with_target_group
from feelift.sources.scratch import materialize
from feelift.terms import (
    VARIANT_KEYS,
    GROUP_VARIANT_KEYS,
    CHECKOUT_EVENT,
    DATE_COL,
    DEVICE_ID_COL,
    LIST_PAGE_ENDPOINT,
    PRICING_SESSION_ID_COL,
    PURCHASE_EVENT,
    SESSION_ID_COL,
    SHOP_PAGE_EVENT,
    EXPERIMENT_KEYS,
)

NO_PURCHASE = "none"


def _materialize_funnel_steps(
    events: DataFrame, columns: list[str], actions: list[str]
) -> DataFrame:
    valid_events = events.filter(
        f"{HAS_VENDOR} AND {SESSION_ID_COL} IS NOT NULL AND event_time IS NOT NULL"
    )
    steps = valid_events.filter(col("event_action").isin(actions))
    return materialize(
        steps.select(*columns, "event_action", unix_micros("event_time").alias("at"))
    )


def compute_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count vendor visits reaching page, checkout and purchase in that order, with the median time to purchase."""
    visit_keys = [SESSION_ID_COL, "vendor_code", *GROUP_VARIANT_KEYS]
    steps = _materialize_funnel_steps(
        events, visit_keys, [SHOP_PAGE_EVENT, CHECKOUT_EVENT, PURCHASE_EVENT]
    )
    action = col("event_action")
    event_time = col("at")

    def with_next_step(
        visits: DataFrame, step: str, after: str, name: str
    ) -> DataFrame:
        candidates = join_group_summary(steps, visits, visit_keys)
        reached_at = F.min(
            when((action == step) & (event_time >= col(after)), event_time)
        )
        return candidates.groupBy(*visits.columns).agg(reached_at.alias(name))

    visits = (
        steps.filter(action == SHOP_PAGE_EVENT)
        .groupBy(*visit_keys)
        .agg(F.min(event_time).alias("page"))
    )
    visits = with_next_step(visits, CHECKOUT_EVENT, after="page", name="checkout")
    visits = with_next_step(visits, PURCHASE_EVENT, after="checkout", name="purchase")
    visits = materialize(
        visits.selectExpr(
            *GROUP_VARIANT_KEYS, "checkout", "purchase - page AS duration"
        )
    )

    counts = visits.groupBy(*GROUP_VARIANT_KEYS).agg(
        count("*").alias("page_visits"),
        count("checkout").alias("checkout_visits"),
        count("duration").alias("purchase_visits"),
    )
    medians = exact_median(
        visits, GROUP_VARIANT_KEYS, "duration", bucket_width=MICROS_PER_SECOND
    )
    return counts.join(medians, GROUP_VARIANT_KEYS, "left").select(
        *counts.columns, (col("median") / MICROS_PER_SECOND).alias("median_seconds")
    )


def compute_listing_click_through(
    quotes: DataFrame, events: DataFrame, target_groups: DataFrame
) -> DataFrame:
    """Compute open and purchase rates for the vendors whose prices a session was shown on a list page.

    An event follows an impression if and only if the latest one does, so both sides are aggregated before the join.
    """
    steps = {"opened": SHOP_PAGE_EVENT, "bought": PURCHASE_EVENT}
    impressions = (
        quotes.filter(col("endpoint") == LIST_PAGE_ENDPOINT)
        .groupBy(*PRICE_KEYS, "variant")
        .agg(F.min("created_at").alias("shown"))
    )
    latest_step_times = (
        events.filter(col("event_action").isin(*steps.values()))
        .withColumnRenamed(PRICING_SESSION_ID_COL, "dps_session_id")
        .groupBy(*PRICE_KEYS)
        .agg(
            *(
                expr(f"max(if(event_action = '{step}', event_time, NULL)) AS {name}")
                for name, step in steps.items()
            )
        )
    )
    return (
        with_target_group(
            impressions.join(latest_step_times, PRICE_KEYS, "left"),
            target_groups,
            "vendor_code",
        )
        .groupBy(*GROUP_VARIANT_KEYS)
        .agg(
            count("*").alias("impressions"),
            *(expr(f"count_if({name} >= shown) AS {name}") for name in steps),
        )
        .withColumns(
            {
                "open_rate": expr("opened / impressions"),
                "buy_rate": expr("bought / impressions"),
            }
        )
    )


def compute_group_switching(events: DataFrame) -> DataFrame:
    """Count sessions by the target groups of their first vendor page view and first subsequent purchase."""
    session_keys = [SESSION_ID_COL, *VARIANT_KEYS]
    steps = _materialize_funnel_steps(
        events, [*session_keys, "target_group"], [SHOP_PAGE_EVENT, PURCHASE_EVENT]
    )
    action = col("event_action")
    step = struct("at", "target_group")
    first_page_views = (
        steps.filter(action == SHOP_PAGE_EVENT)
        .groupBy(*session_keys)
        .agg(F.min(step).alias("first"))
    )
    purchase_group = F.min(
        when((action == PURCHASE_EVENT) & (col("at") >= col("first.at")), step)
    )["target_group"]
    first_group_window = Window.partitionBy(*VARIANT_KEYS, "first_group")
    return (
        join_group_summary(steps, first_page_views, session_keys)
        .groupBy(*session_keys, col("first.target_group").alias("first_group"))
        .agg(coalesce(purchase_group, lit(NO_PURCHASE)).alias("bought_group"))
        .groupBy(*VARIANT_KEYS, "first_group", "bought_group")
        .agg(count("*").alias("session_count"))
        .withColumn(
            "share",
            col("session_count") / F.sum("session_count").over(first_group_window),
        )
    )


def compute_reorder_cohorts(orders: DataFrame) -> DataFrame:
    """Compute weekly reorder retention per cohort. A device's first order determines its cohort."""
    week_start = date_sub(DATE_COL, weekday(DATE_COL))
    first_order = F.min(
        struct("order_placed_at", DATE_COL, "variant", week_start.alias("cohort_week"))
    )
    cohort_keys = [*VARIANT_KEYS, "cohort_week"]
    cohort_size = when(col("week_offset") == 0, col("active_devices"))
    return (
        orders.filter(isnotnull(DEVICE_ID_COL))
        .groupBy(DEVICE_ID_COL, *EXPERIMENT_KEYS)
        .agg(first_order.alias("first"), collect_set(week_start).alias("weeks"))
        .selectExpr(
            *EXPERIMENT_KEYS,
            "first.variant",
            "first.cohort_week",
            "explode(weeks) AS week",
        )
        .groupBy(
            *cohort_keys, expr("int(datediff(week, cohort_week) DIV 7) AS week_offset")
        )
        .agg(count("*").alias("active_devices"))
        .withColumn(
            "cohort_devices", F.max(cohort_size).over(Window.partitionBy(*cohort_keys))
        )
        .select(*cohort_keys, "week_offset", "cohort_devices", "active_devices")
        .withColumn("retention", col("active_devices") / col("cohort_devices"))
    )
