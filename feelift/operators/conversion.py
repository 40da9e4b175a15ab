"""Funnel counts and conversion rates per scope and variant.

Events are first aggregated into visits, which keep only the columns the funnel needs. Each visit is enriched
with session-level flags, and the counts for all scopes are then computed in one aggregation per grain.

The lower funnel starts at a vendor's page and counts only events that have a vendor. The upper funnel
starts with the session, so it also counts events without a vendor and has no single target group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    lit,
    map_filter,
    map_keys,
    nullif,
    when,
)

from feelift.functions.decimals import rate
from feelift.operators.aggregates import compute_distinct_counts
from feelift.operators.grain import Grain, select_daily_rows, get_key_columns
from feelift.operators.joins import join_group_summary
from feelift.operators.sessions import SESSION_DAY_KEYS
from feelift.terms import (
    CHECKOUT_EVENT,
    DEVICE_ID_COL,
    UNKNOWN_VENDOR_GROUP,
    NON_TARGET_GROUP,
    PRICING_SESSION_ID_COL,
    PURCHASE_EVENT,
    SESSION_ID_COL,
    SHOP_LIST_EVENT,
    SHOP_PAGE_EVENT,
    TREATMENT_SCOPE,
    EXPERIMENT_SCOPE,
)

VISIT_KEYS = [
    *SESSION_DAY_KEYS,
    PRICING_SESSION_ID_COL,
    DEVICE_ID_COL,
    "vendor_code",
    "target_group",
]
HAS_VENDOR = "vendor_code IS NOT NULL"

_CHECKOUT_WORD = "checkout"
_PURCHASE_WORD = "transaction"

# The last two steps define a completed checkout. They match by substring, so they also accept other actions.
FUNNEL_STEPS = {
    "listed": f"event_action = '{SHOP_LIST_EVENT}'",
    "viewed": f"event_action = '{SHOP_PAGE_EVENT}'",
    "checked_out": f"event_action = '{CHECKOUT_EVENT}'",
    "bought": f"event_action = '{PURCHASE_EVENT}'",
    "any_checkout": f"contains(event_action, '{_CHECKOUT_WORD}')",
    "any_transaction": f"contains(event_action, '{_PURCHASE_WORD}')",
}

# Count name -> (column whose distinct values are counted, filter condition on visits).
LOWER_FUNNEL_COUNTS = {
    "total_sessions": (SESSION_ID_COL, HAS_VENDOR),
    "shop_menu_sessions": (SESSION_ID_COL, f"{HAS_VENDOR} AND viewed"),
    "checkout_sessions": (SESSION_ID_COL, f"{HAS_VENDOR} AND checked_out"),
    "checkout_transaction_sessions": (SESSION_ID_COL, f"{HAS_VENDOR} AND completed"),
    "transactions": (SESSION_ID_COL, f"{HAS_VENDOR} AND bought"),
    "users": (DEVICE_ID_COL, HAS_VENDOR),
    "vendor_count": ("vendor_code", HAS_VENDOR),
    "zone_count": ("zone_id", HAS_VENDOR),
}
UPPER_FUNNEL_COUNTS = {
    "all_sessions": (SESSION_ID_COL, "true"),
    "shop_list_sessions": (SESSION_ID_COL, "listed"),
    "all_transactions": (SESSION_ID_COL, "bought"),
    "all_users": (DEVICE_ID_COL, "true"),
    "all_zones": ("zone_id", "true"),
}


def visits(events: DataFrame, extra_keys: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Return one row per session, device, vendor, target group and ``extra_keys``, with a flag per funnel step."""
    step_flags = (
        expr(f"bool_or({condition}) AS {step}")
        for step, condition in FUNNEL_STEPS.items()
    )
    return events.groupBy(*VISIT_KEYS, *extra_keys).agg(*step_flags)


def add_session_flags(
    materialized_visits: DataFrame, summaries: DataFrame | None = None
) -> DataFrame:
    """Add session-level flags to each visit. The input may contain duplicate visits.

    ``treated`` is true if the session includes a target-group vendor, and null if the session has no
    ID or no vendor. ``completed`` is true if the session both checked out and purchased in this visit's
    target group. The visits are scanned twice unless session ``summaries`` of the same events are provided.
    """
    session_flags = (
        _flags_from_visits(materialized_visits)
        if summaries is None
        else _flags_from_summaries(summaries)
    )
    flagged_visits = join_group_summary(
        materialized_visits, session_flags, SESSION_DAY_KEYS, "left"
    )
    return flagged_visits.withColumn(
        "completed", array_contains("completed", col("target_group"))
    )


def _flags_from_visits(materialized_visits: DataFrame) -> DataFrame:
    group = col("target_group")
    checkout_groups = collect_set(when(col("any_checkout"), group))
    purchase_groups = collect_set(when(col("any_transaction"), group))
    return (
        materialized_visits.filter(f"{HAS_VENDOR} AND {SESSION_ID_COL} IS NOT NULL")
        .groupBy(*SESSION_DAY_KEYS)
        .agg(
            bool_or(group != NON_TARGET_GROUP).alias("treated"),
            array_intersect(checkout_groups, purchase_groups).alias("completed"),
        )
    )


def _flags_from_summaries(summaries: DataFrame) -> DataFrame:
    def is_completed(group: Column, actions: Column) -> Column:
        return (
            (group != UNKNOWN_VENDOR_GROUP)
            & actions.contains(_CHECKOUT_WORD)
            & actions.contains(_PURCHASE_WORD)
        )

    return summaries.filter(
        f"session_in_treatment_flag IS NOT NULL AND {SESSION_ID_COL} IS NOT NULL"
    ).select(
        *SESSION_DAY_KEYS,
        (col("session_in_treatment_flag") == "Y").alias("treated"),
        map_keys(map_filter("event_strings", is_completed)).alias("completed"),
    )


def explode_visit_scopes(flagged_visits: DataFrame) -> DataFrame:
    """Explode each visit into one row per scope it belongs to, storing the scope in ``target_group``.

    The treatment scope contains whole sessions, so it also includes their visits to non-target vendors.
    """
    treated = col("treated")
    scopes = array(
        nullif("target_group", lit(UNKNOWN_VENDOR_GROUP)),
        when(treated.isNotNull(), EXPERIMENT_SCOPE),
        when(treated, TREATMENT_SCOPE),
    )
    return flagged_visits.withColumn("target_group", explode(scopes)).filter(
        "target_group IS NOT NULL"
    )


def funnel_counts(flagged_visits: DataFrame, grain: Grain) -> DataFrame:
    """Compute the distinct counts of both funnels, from which the three conversion tables are projected.

    A task holds every distinct value of every scope it processes. The daily and overall grains share none of
    this aggregation state, so they are counted in separate tasks that read the same shuffled visits.
    """
    if grain is Grain.BOTH:
        daily, overall = (
            funnel_counts(flagged_visits, single_grain)
            for single_grain in (Grain.PER_DAY, Grain.OVERALL)
        )
        return select_daily_rows(daily).unionByName(overall, allowMissingColumns=True)
    return compute_distinct_counts(
        explode_visit_scopes(grain.spread(flagged_visits)),
        grain.keys,
        LOWER_FUNNEL_COUNTS | UPPER_FUNNEL_COUNTS,
    )


def user_counts(flagged_visits: DataFrame, grain: Grain) -> DataFrame:
    """Compute only the conversion table's ``users`` count, which is all the KPI correction needs."""
    return compute_distinct_counts(
        explode_visit_scopes(grain.spread(flagged_visits)),
        grain.keys,
        {"users": LOWER_FUNNEL_COUNTS["users"]},
    )


def build_conversion_table(counts: DataFrame) -> DataFrame:
    """Return lower-funnel metrics for every scope, plus upper-funnel rates for the combined scopes."""
    is_combined = _is_combined_scope()
    return counts.select(
        *_lower_funnel_columns(counts),
        when(is_combined, col("shop_list_sessions")).alias("shop_list_sessions"),
        *(
            when(is_combined, value).alias(name)
            for name, value in _upper_funnel_rates().items()
        ),
    )


def compute_lower_funnel(
    counts: DataFrame, leading_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute vendor-page-to-purchase (cvr3) and checkout-to-purchase (mcvr4) rates, with ``leading_keys`` first."""
    return counts.select(*leading_keys, *_lower_funnel_columns(counts))


def compute_upper_funnel(counts: DataFrame) -> DataFrame:
    """Compute session-to-purchase (cvr) and vendor-list-to-purchase (cvr2) rates."""
    return (
        counts.filter(_is_combined_scope())
        .withColumns(_upper_funnel_rates())
        .selectExpr(
            *get_key_columns(counts),
            "all_sessions AS total_sessions",
            "shop_list_sessions",
            "all_transactions AS transactions",
            "all_users AS users",
            "vendor_count",
            "all_zones AS zone_count",
            "cvr",
            "cvr2",
        )
    )


def _lower_funnel_columns(counts: DataFrame) -> list[str | Column]:
    return [
        *get_key_columns(counts),
        *LOWER_FUNNEL_COUNTS,
        rate("transactions", "shop_menu_sessions").alias("cvr3"),
        rate("checkout_transaction_sessions", "checkout_sessions").alias("mcvr4"),
    ]


def _is_combined_scope() -> Column:
    return col("target_group").isin(TREATMENT_SCOPE, EXPERIMENT_SCOPE)


def _upper_funnel_rates() -> dict[str, Column]:
    return {
        "cvr": rate("all_transactions", "all_sessions"),
        "cvr2": rate("all_transactions", "shop_list_sessions"),
    }
