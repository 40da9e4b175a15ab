"""Tests that date-range KPIs computed from daily summaries match the underlying orders and sessions."""

import pytest

from feelift.cli import main
from feelift.incremental.daily_funnel import BITMAPS_TABLE, summarise_funnel
from feelift.incremental.daily_orders import (
    ORDER_SUMMARIES_TABLE,
    compute_kpis_for_ranges,
    summarise_orders,
)
from feelift.operators.bitmaps import DATE_RANGE_COLUMNS
from feelift.queries.kpis import kpis_for_date_ranges
from feelift.terms import SHOP_PAGE_EVENT
from tests.faults import commits_fail, corrupt_other_partitions
from tests.marketplace import at, collect_as_dict, day
from tests.metrics import get_input_files


def test_orders_and_users_are_deduplicated_across_days_after_incremental_load(
    spark, market, store, tmp_path
):
    def add_sessions(day_offset: int, variant: str, *devices: str) -> None:
        for device in devices:
            market.session(
                f"{device}-{day_offset}",
                (SHOP_PAGE_EVENT, "a"),
                variant=variant,
                device=device,
                when=at(days=day_offset),
            )

    overnight_order = market.order(1, variant="Variation1")
    add_sessions(0, "Control", "first", "second")
    add_sessions(0, "Variation1", "regular")
    add_sessions(1, "Control", "second", "third")
    add_sessions(1, "Variation1", "regular")
    main(
        f"summarise-orders --data {market.save()} --output {store.root}".split(), spark
    )
    summarise_funnel(store, market.tables())
    original_files = get_input_files(store.read(ORDER_SUMMARIES_TABLE))

    market.rows["session_orders"].append(overnight_order | {"created_date": day(1)})
    market.order(2, "b", "Variation1", at(days=1), cost=None)
    with commits_fail(ORDER_SUMMARIES_TABLE):
        summarise_orders(store, market.tables(), [day(1)])
    summarise_orders(store, market.tables(), [day(1)])
    assert (
        get_input_files(store.read(ORDER_SUMMARIES_TABLE, [day(0)])) == original_files
    )

    first_day, second_day, both_days = date_ranges = [
        (day(0), day(0)),
        (day(1), day(1)),
        (day(0), day(1)),
    ]
    treated_df = compute_kpis_for_ranges(
        store, [*date_ranges, (day(5), day(9))]
    ).filter("target_group = 'TS'")
    assert collect_as_dict(
        treated_df,
        "start_date end_date",
        "tot_orders corr_factor tot_gmv_local_adj avg_gmv_local",
    ) == {
        first_day: (1, 1, 46, 23),
        second_day: (2, 1, 92, 23),
        both_days: (2, 2, 207, 34.5),
    }

    assert (
        corrupt_other_partitions(f"{store.root}/{ORDER_SUMMARIES_TABLE}", [day(1)]) == 1
    )
    cli_options = (
        f"--range {day(1)} {day(1)} --treated-groups TG2 --export {tmp_path}/chosen"
    )
    main(f"kpis --output {store.root} {cli_options}".split(), spark)
    exported = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/chosen"),
        "target_group",
        "tot_orders tot_profit_local",
    )
    assert exported == {
        "TG1": (1, 5),
        "TG2": (1, None),
        "TS": (1, None),
        "TGx_Non_TG": (2, 5),
    }


def test_rejects_summaries_with_mismatched_parameters(spark, store):
    for table in (BITMAPS_TABLE, ORDER_SUMMARIES_TABLE):
        store.write(
            table,
            spark.range(1).selectExpr("'users' AS measure"),
            labels={"parameters": table},
        )
    with pytest.raises(ValueError, match="not of the same analysis"):
        compute_kpis_for_ranges(store, [(day(0), day(1))])
