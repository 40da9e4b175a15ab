"""Tests for daily source ingestion and the analyses that read the date-partitioned sources."""

from collections import Counter

import pytest

from feelift import ExperimentConfig, ExperimentTables, RawSources
from feelift.cli import main
from feelift.sources.ingestion import DailySources, ingest_by_day, ingest_load
from feelift.sources.schemas import INCREMENTAL_SOURCES
from tests.faults import commits_fail
from tests.marketplace import at, collect_as_dict, day, write_source_parquet
from tests.metrics import get_input_files, rows_moved


@pytest.fixture
def load_folder(tmp_path):
    def write_load(load_id: int, **tables: list) -> str:
        for name, rows in tables.items():
            write_source_parquet(
                tmp_path / f"load {load_id}" / f"{name}.parquet", name, rows
            )
        return f"{tmp_path}/load {load_id}"

    return write_load


def test_loads_are_idempotent_and_match_records_to_orders_in_any_arrival_order(
    spark, market, store, load_folder, capsys
):
    for order_id in range(5):
        market.order(order_id, when=at(days=order_id))
    orders = market.rows["session_orders"]
    warehouse_records = market.rows["warehouse_orders"]
    # Order 2's code reappears in a late-arriving row with an earlier date, and one warehouse record has no matching order.
    orders += [
        orders[2] | {"order_id": 99, "created_date": day(0)},
        orders[0] | {"platform_order_code": None},
    ]
    warehouse_records += 2 * [warehouse_records[0] | {"order_id": "no such order"}]
    market.rows |= {
        "session_orders": orders[:3],
        "warehouse_orders": [
            warehouse_records[0],
            warehouse_records[2],
            warehouse_records[3],
            warehouse_records[5],
        ],
    }
    ingest_by_day(RawSources(spark, market.save()), store)
    initial_files = get_input_files(store.read("warehouse_orders", [day(0), day(2)]))

    late_call = market.call("s", {"a": 10}, when=at(days=-20))
    first_dir = load_folder(
        1,
        session_orders=orders[3:4],
        warehouse_orders=warehouse_records[4::2],
        pricing_logs=[late_call],
    )
    with commits_fail("warehouse_orders"):
        ingest_load(store, 1, RawSources(spark, first_dir).present())
    with pytest.raises(ValueError, match="load 1 is in only some"):
        DailySources(spark, market.save(), store.root, ExperimentConfig())
    with pytest.raises(ValueError, match="load 1 must come next"):
        ingest_load(store, 2, {})
    second_dir = load_folder(2, session_orders=orders[4:])
    third_dir = load_folder(3, warehouse_orders=warehouse_records[1:2])
    for load_id, load_dir in [
        (1, first_dir),
        (2, second_dir),
        (1, first_dir),
        (3, third_dir),
    ]:
        main(
            ["ingest-load", load_dir, "--daily", store.root, "--load", str(load_id)],
            spark,
        )
    assert capsys.readouterr().out.splitlines()[1:3] == [
        "load 2 ingested",
        "load 1 was ingested before",
    ]

    market.rows |= {"session_orders": orders, "warehouse_orders": warehouse_records}
    raw_sources = RawSources(spark, market.save())
    for name in INCREMENTAL_SOURCES:
        stored_df = store.read(name).select(*raw_sources[name].columns)
        assert Counter(map(repr, stored_df.collect())) == Counter(
            map(repr, raw_sources[name].collect())
        )
    partition_dates = collect_as_dict(
        store.read("warehouse_orders").distinct(), "order_id", "order_date"
    )
    assert partition_dates == {
        f"code-{order_id}": day(order_id) for order_id in range(5)
    } | {"no such order": None}
    assert (
        get_input_files(store.read("warehouse_orders", [day(0), day(2)]))
        == initial_files
    )
    config = ExperimentConfig(start_date=day(0), end_date=day(1))
    orders_df = ExperimentTables(
        DailySources(spark, raw_sources.data_dir, store.root, config), config
    ).orders_in_test_zones
    assert sorted(row.order_id for row in orders_df.collect()) == [0, 1, 99]


def test_incremental_load_shuffles_and_writes_only_new_rows(
    spark, market, store, load_folder
):
    for order_id in range(3000):
        market.order(order_id)
    latest_rows = {
        name: [market.rows[name].pop()]
        for name in ("session_orders", "warehouse_orders")
    }
    ingest_by_day(RawSources(spark, market.save()), store)
    with rows_moved(spark) as row_counts:
        assert ingest_load(
            store, 1, RawSources(spark, load_folder(1, **latest_rows)).present()
        )
    assert row_counts["written"] == 2 and 0 < row_counts["shuffled"] < 30
    with pytest.raises(ValueError, match="not growing sources"):
        ingest_load(store, 2, {"countries": market.tables().sources["countries"]})


def test_daily_sources_reject_incomplete_ingestion(spark, market, store):
    store.write(
        "pricing_logs",
        market.tables().sources["pricing_logs"],
        labels={"sources": "somewhere"},
    )
    with pytest.raises(FileNotFoundError, match="no finished ingestion"):
        DailySources(spark, market.save(), store.root, ExperimentConfig())


def test_ingestion_shuffles_only_sources_not_clustered_by_date(spark, market, store):
    def ingest_and_count_shuffled_rows(num_days: int) -> int:
        market.rows["pricing_logs"] = [
            market.call("s", {"a": 10}, when=at(n)) for n in range(num_days)
        ] * (12_000 // num_days)
        with rows_moved(spark) as row_counts:
            ingest_by_day(RawSources(spark, market.save()), store)
        stored_df = store.read("pricing_logs")
        assert stored_df.count() == 12_000
        assert [path.endswith(".zstd.parquet") for path in stored_df.inputFiles()] == [
            True
        ] * num_days
        return row_counts["shuffled"]

    assert (
        ingest_and_count_shuffled_rows(num_days=2) < 100
        and ingest_and_count_shuffled_rows(num_days=6) >= 12_000
    )
