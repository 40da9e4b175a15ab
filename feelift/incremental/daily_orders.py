"""Daily pre-aggregates of orders, for computing the 40 KPIs of any date range without rescanning orders or sessions.

Daily KPIs are not additive: an order may have rows on two days, and the correction needs the distinct user count of
the whole range. Each day therefore stores exact sums and a bitmap of its orders, and user counts come from the funnel
bitmaps. Each order is stored only under its own target group. Bitmaps can be unioned across groups as well as days,
so the groups in the combined scopes can be chosen at query time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
)

from feelift.config import DEFAULT_CONFIG, DateRange, ExperimentConfig
from feelift.incremental.daily_funnel import BITMAPS_TABLE
from feelift.incremental.summaries import DailySummary
from feelift.operators import kpis
from feelift.operators.bitmaps import (
    MEMBER_KEYS,
    DATE_RANGE_COLUMNS,
    count_distinct_by_range,
    union_bitmaps_by_range,
)
from feelift.plans.tables import ExperimentTables
from feelift.sources.schemas import DELIVERY_SOURCES
from feelift.sources.store import TableStore
from feelift.terms import GROUP_VARIANT_KEYS, DATE_COL

ORDER_SUMMARIES_TABLE = "order_summaries"
ORDER_INDEX_TABLE = "order_numbers"

_SOURCES = (
    "experiment_setups",
    "countries",
    "entities",
    "session_orders",
    "warehouse_orders",
    "order_details",
    "order_subscriptions",
    *DELIVERY_SOURCES,
)


def summarise_orders(
    store: TableStore, tables: ExperimentTables, days: Collection[date] | None = None
) -> None:
    """Write summaries of the cleaned orders for all days, or overwrite only the partitions for the given ``days``.

    Delivery costs are attributed to the order date, so refresh that date after a late-arriving correction.
    """
    DailySummary(
        ORDER_SUMMARIES_TABLE,
        ORDER_INDEX_TABLE,
        _SOURCES,
        _members,
        _build_daily_summaries,
    ).refresh(store, tables, days)


def compute_kpis_for_ranges(
    store: TableStore,
    date_ranges: Sequence[DateRange],
    config: ExperimentConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the 40 KPIs for each inclusive date range that has orders, corrected using that range's user counts.

    Costs, prices and cleaning are still based on the whole experiment. ``config`` only determines the groups in the
    combined scopes. The order and funnel summaries must have been built from the same sources and parameters.
    """
    orders_df = store.read(ORDER_SUMMARIES_TABLE)
    users_df = store.read(BITMAPS_TABLE).filter("measure = 'users'")
    if not store.labels(BITMAPS_TABLE) or store.labels(BITMAPS_TABLE) != store.labels(
        ORDER_SUMMARIES_TABLE
    ):
        raise ValueError(
            f"{ORDER_SUMMARIES_TABLE} and {BITMAPS_TABLE} are not of the same analysis; summarise both again"
        )
    buckets_df = union_bitmaps_by_range(
        kpis.explode_order_scopes(orders_df, config),
        date_ranges,
        GROUP_VARIANT_KEYS,
        list(kpis.additive_aggregates()),
    )
    totals_df = buckets_df.groupBy(*DATE_RANGE_COLUMNS, *GROUP_VARIANT_KEYS).agg(
        F.sum("size").alias("tot_orders"), *_sum_additive_totals()
    )
    factors_df = kpis.compute_correction_factors(
        count_distinct_by_range(users_df, date_ranges), DATE_RANGE_COLUMNS
    )
    return kpis.compute_corrected_kpis(totals_df, factors_df, DATE_RANGE_COLUMNS)


def _members(tables: ExperimentTables) -> DataFrame:
    """Aggregate to one row per order, day and target group, even if duplicate join keys fanned out the order."""
    measure_exprs = (
        f"{column} AS {name}"
        for name, column in (kpis.SUM_MEASURES | kpis.MEAN_MEASURES).items()
    )
    orders_df = tables.clean_orders.selectExpr(
        DATE_COL,
        *GROUP_VARIANT_KEYS,
        "'order_id' AS kind",
        "order_id AS member",
        *measure_exprs,
    )
    agg_exprs = (
        agg_expr.alias(name) for name, agg_expr in kpis.additive_aggregates().items()
    )
    return orders_df.groupBy(*MEMBER_KEYS, DATE_COL, "target_group").agg(*agg_exprs)


def _build_daily_summaries(members: DataFrame, numbers: DataFrame) -> DataFrame:
    return (
        members.join(numbers, MEMBER_KEYS)
        .groupBy(
            bitmap_bucket_number("number").alias("bucket"),
            DATE_COL,
            *GROUP_VARIANT_KEYS,
        )
        .agg(
            bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"),
            *_sum_additive_totals(),
        )
    )


def _sum_additive_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in kpis.additive_aggregates()]
