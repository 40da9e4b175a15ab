from collections import Counter
from itertools import count

import pytest

from feelift import RawSources
from feelift.incremental.costs import COSTS_TABLE, current_costs, merge_cost_load
from feelift.incremental.daily_kpis import (
    DAILY_KPIS_TABLE,
    PRICES_TABLE,
    diff_kpis,
    refresh_daily_kpis,
)
from feelift.terms import SHOP_PAGE_EVENT
from tests.faults import commits_fail
from tests.marketplace import at, collect_as_dict, day, write_source_parquet
from tests.metrics import get_input_files, rows_moved


@pytest.fixture
def load(spark, market, store):
    """Return a function that merges the delivery legs and logistics rows added to the market since the last load."""

    def merge_load(load_id, keep_rows=False):
        sources = RawSources(spark, market.save())
        if not keep_rows:
            market.rows["delivery_timings"], market.rows["logistics_orders"] = [], []
        return merge_cost_load(
            store, load_id, sources["delivery_timings"], sources["logistics_orders"]
        )

    return merge_load


@pytest.fixture
def new_rows(spark, market, tmp_path):
    """Return a function that provides the rows added to the market since its last call, as a batch of source tables."""
    offsets, batch_ids = Counter(), count()

    def get_next_batch():
        batch_dir = tmp_path / f"delivery-{next(batch_ids)}"
        for name, rows in market.rows.items():
            if len(rows) > offsets[name]:
                write_source_parquet(
                    batch_dir / f"{name}.parquet", name, rows[offsets[name] :]
                )
            offsets[name] = len(rows)
        return RawSources(spark, batch_dir).present()

    return get_next_batch


def read_stored_costs(store):
    return collect_as_dict(
        current_costs(store),
        "order_id platform_order_code",
        "delivery_costs_local first_load last_load",
    )


def test_cost_merge_joins_late_arriving_rows_and_applies_corrections(
    market, store, load
):
    market.leg(1, 4.0, day(0))
    market.link(2, None, day(0))
    market.order(3)
    market.order(4)
    load(1)
    assert read_stored_costs(store) == {
        (3, "code-3"): (3.0, 1, 1),
        (4, "code-4"): (3.0, 1, 1),
    }

    market.link(1, "late", day(1))
    for _ in range(2):
        market.leg(2, 1.5, day(1))
    market.leg(3, -1.0, day(1))
    assert load(2, keep_rows=True) and not load(2)
    assert load(3)
    assert read_stored_costs(store) == {
        (1, "late"): (4.0, 2, 2),
        (2, None): (3.0, 2, 2),
        (3, "code-3"): (2.0, 1, 2),
        (4, "code-4"): (3.0, 1, 1),
    }


def test_correction_shuffles_and_writes_only_rows_of_affected_order(
    spark, market, store, load
):
    for order_id in range(500):
        market.order(order_id)
    load(1)
    market.leg(7, -1.0, day(1))
    with rows_moved(spark) as row_counts:
        load(2)
    assert row_counts["written"] == 2 and row_counts["shuffled"] < 30
    assert read_stored_costs(store)[7, "code-7"] == (2.0, 1, 2)


def test_interrupted_load_requires_retry_and_is_applied_exactly_once(
    market, store, load
):
    market.order(1)
    with commits_fail(COSTS_TABLE):
        load(5, keep_rows=True)
    with pytest.raises(ValueError, match="load 5 was interrupted"):
        load(6, keep_rows=True)
    load(5)
    assert read_stored_costs(store) == {(1, "code-1"): (3.0, 5, 5)}
    with pytest.raises(ValueError, match="in order"):
        load(4)


def test_refresh_overwrites_only_partitions_affected_by_late_data(
    market, store, new_rows
):
    sessions = [
        market.session(f"s{n}", (SHOP_PAGE_EVENT, "a"), when=at(days=n))
        for n in range(4)
    ]
    for order_id in range(4):
        market.order(order_id, when=at(days=order_id))
    late_warehouse_record = market.rows["warehouse_orders"].pop()
    before_df = refresh_daily_kpis(store, market.tables(), new_rows())
    initial_files = get_input_files(store.read(DAILY_KPIS_TABLE, [day(0)]))

    market.leg(1, 2.0, day(9))
    market.call(sessions[2]["ga_dps_session_id"], {"a": 10}, when=at(days=9))
    market.rows["warehouse_orders"].append(late_warehouse_record)
    market.order(9, when=at(days=9))
    batch = new_rows()

    with commits_fail(PRICES_TABLE):
        refresh_daily_kpis(store, market.tables(), batch)
    for _ in range(2):
        after_df = refresh_daily_kpis(store, market.tables(), batch)
        changes_df = diff_kpis(before_df, after_df).filter("target_group = 'TG1'")
        assert collect_as_dict(
            changes_df, "created_date", "row_status tot_orders_adj tot_profit_local"
        ) == {
            day(0): ("unchanged", 1, 5.0),
            day(1): ("revised", 1, 3.0),
            day(2): ("revised", None, 5.0),
            day(3): ("inserted", 1, 5.0),
            day(9): ("inserted", None, 5.0),
        }
    assert get_input_files(store.read(DAILY_KPIS_TABLE, [day(0)])) == initial_files


def test_latest_price_persists_across_refreshes_despite_late_arriving_older_price(
    market, store, new_rows
):
    market.order(1, when=at(days=1))
    market.order(2, when=at(days=2))
    refresh_daily_kpis(store, market.tables(), new_rows())
    market.call("two days", {"a": 10}, when=at(days=2))
    refresh_daily_kpis(store, market.tables(), new_rows())

    def add_session_and_refresh(day_offset):
        market.session(
            f"s{day_offset}",
            (SHOP_PAGE_EVENT, "a"),
            when=at(days=day_offset),
            priced=False,
            ga_dps_session_id="two days",
        )
        kpis_df = refresh_daily_kpis(store, market.tables(), new_rows())
        return collect_as_dict(
            kpis_df.filter("target_group = 'TG1'"), "created_date", "corr_factor"
        )

    market.call("two days", {"a": 10}, when=at(days=1))
    assert add_session_and_refresh(1) == {day(1): None, day(2): None}
    assert add_session_and_refresh(2) == {day(1): None, day(2): 0.0}


def test_config_change_triggers_full_rebuild(market, store):
    market.order(1)
    market.order(2, when=at(days=1))
    refresh_daily_kpis(store, market.tables())
    refresh_daily_kpis(store, market.tables(start_date=day(1)), arrivals={})
    assert store.partitions(DAILY_KPIS_TABLE) == [str(day(1))]


def test_data_dir_change_triggers_full_rebuild(market, store, tmp_path):
    market.order(1)
    refresh_daily_kpis(store, market.tables())
    market.folder, market.rows["session_orders"] = tmp_path / "elsewhere", []
    assert refresh_daily_kpis(store, market.tables(), arrivals={}).count() == 0


def test_refresh_completes_interrupted_rebuild(market, store):
    refresh_daily_kpis(store, market.tables())
    market.order(1)
    with commits_fail(PRICES_TABLE):
        refresh_daily_kpis(store, market.tables())
    assert refresh_daily_kpis(store, market.tables(), arrivals={}).count() == 3
