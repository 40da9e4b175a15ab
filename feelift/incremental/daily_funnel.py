"""Daily pre-aggregates of the lower funnel, for querying any date range without rescanning sessions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from feelift.config import DateRange
from feelift.incremental.summaries import DailySummary
from feelift.operators import bitmaps, conversion
from feelift.plans.tables import ExperimentTables
from feelift.sources.store import TableStore

BITMAPS_TABLE = "funnel_bitmaps"
MEMBER_INDEX_TABLE = "funnel_member_numbers"

_SOURCES = (
    "experiment_setups",
    "countries",
    "vendor_directory",
    "pricing_logs",
    "app_sessions",
)


def summarise_funnel(
    store: TableStore, tables: ExperimentTables, days: Collection[date] | None = None
) -> None:
    """Write the funnel bitmaps for all days, or overwrite only the partitions for the given ``days``."""
    DailySummary(
        BITMAPS_TABLE, MEMBER_INDEX_TABLE, _SOURCES, _members, bitmaps.daily_bitmaps
    ).refresh(store, tables, days)


def compute_funnel_for_ranges(
    store: TableStore, date_ranges: Sequence[DateRange]
) -> DataFrame:
    """Compute the exact lower funnel for each inclusive date range, using only the stored summaries."""
    return conversion.compute_lower_funnel(
        bitmaps.count_distinct_by_range(store.read(BITMAPS_TABLE), date_ranges),
        bitmaps.DATE_RANGE_COLUMNS,
    )


def _members(tables: ExperimentTables) -> DataFrame:
    return bitmaps.aggregate_daily_members(tables.flagged_visits(["zone_id"]))
