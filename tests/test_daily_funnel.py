"""Tests for daily funnel bitmaps, checked against Python sets."""

from collections import defaultdict
from datetime import date
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import bitmap_construct_agg

from feelift import ExperimentConfig, ExperimentTables
from feelift.incremental.daily_funnel import (
    BITMAPS_TABLE,
    MEMBER_INDEX_TABLE,
    compute_funnel_for_ranges,
    summarise_funnel,
)
from feelift.operators import bitmaps
from feelift.queries import conversion
from feelift.terms import PURCHASE_EVENT, SHOP_PAGE_EVENT
from tests.faults import commits_fail, corrupt_other_partitions
from tests.marketplace import at, collect_as_dict, day
from tests.metrics import get_input_files, rows_moved
from tests.sql_check import assert_same_rows


def test_full_range_funnel_from_bitmaps_matches_funnel_from_sessions(
    spark, messy_dir, store
):
    tables = ExperimentTables.read(spark, messy_dir)
    summarise_funnel(store, tables)
    full_range_df = compute_funnel_for_ranges(
        store, [(tables.config.start_date, tables.config.end_date)] * 2
    )
    assert all(f"/{BITMAPS_TABLE}/" in path for path in full_range_df.inputFiles())
    assert_same_rows(
        full_range_df.drop(*bitmaps.DATE_RANGE_COLUMNS).toArrow(),
        conversion.cvr3_overall(spark, messy_dir).toArrow(),
    )


def test_incremental_load_reuses_member_numbers_and_is_safe_to_retry(market, store):
    def get_counts(*offset_ranges):
        funnel_df = compute_funnel_for_ranges(
            store, [(day(start), day(end)) for start, end in offset_ranges]
        )
        counts_by_range = collect_as_dict(
            funnel_df.filter("target_group = 'TS'"),
            "start_date end_date",
            "total_sessions users transactions",
        )
        return [
            counts_by_range.get((day(start), day(end))) for start, end in offset_ranges
        ]

    market.session("first", (SHOP_PAGE_EVENT, "a"), device="regular")
    market.session("overnight", (SHOP_PAGE_EVENT, "a"))
    summarise_funnel(store, market.tables(), [day(7)])
    original_files = get_input_files(store.read(BITMAPS_TABLE))

    market.session("second", (SHOP_PAGE_EVENT, "b"), device="regular", when=at(days=1))
    market.session("overnight", (PURCHASE_EVENT, "a"), when=at(days=1))
    market.session("a newcomer", (PURCHASE_EVENT, "a"), when=at(days=1))
    with commits_fail(BITMAPS_TABLE):
        summarise_funnel(store, market.tables(), [day(1)])
    summarise_funnel(store, market.tables(), [day(1)])

    assert get_counts((0, 0), (1, 1), (0, 9), (2, 9)) == [
        (2, 2, 0),
        (3, 3, 2),
        (4, 3, 2),
        None,
    ]
    assert sorted(
        row.number
        for row in store.read(MEMBER_INDEX_TABLE)
        .filter("kind = 'perseus_client_id'")
        .collect()
    ) == [1, 2, 3]
    assert get_input_files(store.read(BITMAPS_TABLE, [day(0)])) == original_files
    assert corrupt_other_partitions(
        f"{store.root}/{BITMAPS_TABLE}", [day(1)]
    ) and get_counts((1, 5)) == [(3, 3, 2)]


def test_bitmaps_spanning_multiple_buckets_stay_compact_and_exact(spark):
    visits = [(i // 50_000, i, i * 7 % 90_001) for i in range(150_000)]
    flagged_df = spark.range(len(visits)).selectExpr(
        f"DATE '{day(0)}' + int(id DIV 50000) AS created_date",
        "string(id) AS events_ga_session_id",
        "string(id * 7 % 90001) AS perseus_client_id",
        *(
            f"'x' AS {name}"
            for name in ("entity_id", "variant", "target_group", "vendor_code")
        ),
        *(f"1L AS {name}" for name in ("experiment_id", "zone_id")),
        *(
            f"boolean(NULL) AS {name}"
            for name in ("treated", "viewed", "checked_out", "completed")
        ),
        "id % 10 = 0 AS bought",
    )
    members_df = bitmaps.aggregate_daily_members(flagged_df)
    daily_bitmaps_df = bitmaps.daily_bitmaps(
        members_df, bitmaps.assign_member_numbers(members_df, None)
    )
    assert daily_bitmaps_df.filter("measure = 'total_sessions'").count() == 7

    date_ranges = [(day(0), day(0)), (day(1), day(2)), (day(0), day(2))]
    users_by_date = defaultdict(set)
    for offset, _, device in visits:
        users_by_date[day(offset)].add(device)
    actual = collect_as_dict(
        bitmaps.count_distinct_by_range(daily_bitmaps_df, date_ranges),
        "start_date end_date",
        "total_sessions transactions users",
    )
    for start, end in date_ranges:
        daily_users = [
            users_by_date[visit_date]
            for visit_date in users_by_date
            if start <= visit_date <= end
        ]
        assert actual[start, end] == (
            50_000 * len(daily_users),
            5000 * len(daily_users),
            len(set().union(*daily_users)),
        )
    with pytest.raises(ValueError):
        bitmaps.count_distinct_by_range(daily_bitmaps_df, [(day(1), day(0))])


def test_range_union_shuffles_each_bitmap_once_and_prunes_unused_partitions(
    spark, store
):
    date_expr = f"DATE '{day(0)}' + int(id DIV 5) AS created_date"
    members_df = spark.range(100).selectExpr(date_expr, "id DIV 5 + id % 5 AS bit")
    daily_bitmaps_df = members_df.groupBy("created_date").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    store.write(
        "sets",
        daily_bitmaps_df.selectExpr("*", "1L AS bucket", "'x' AS key", "2 AS amount"),
        "created_date",
    )
    periods = range(8), range(12, 20)
    assert (
        corrupt_other_partitions(
            store.root, [day(offset) for period in periods for offset in period]
        )
        == 4
    )

    offset_ranges = [
        bounds
        for period in periods
        for bounds in combinations_with_replacement(period, 2)
    ]
    num_days_by_range = {
        (day(start), day(end)): end - start + 1 for start, end in offset_ranges
    }
    with rows_moved(spark) as metrics:
        union_df = bitmaps.union_bitmaps_by_range(
            store.read("sets"), list(num_days_by_range), ["key"], ["amount"]
        )
        actual = collect_as_dict(union_df, "start_date end_date", "size amount")
    assert (
        actual
        == {
            bounds: (num_days + 4, 2 * num_days)
            for bounds, num_days in num_days_by_range.items()
        }
        and metrics["shuffled"] == 16
    )


def test_week_ranges_are_clipped_to_analysis_period():
    assert len(ExperimentConfig().runs_of_weeks) == 21
    config = ExperimentConfig(start_date=date(2022, 5, 13), end_date=date(2022, 5, 17))
    assert [(start.day, end.day) for start, end in config.runs_of_weeks] == [
        (13, 15),
        (13, 17),
        (16, 17),
    ]
