"""Test that streaming tables match their batch equivalents regardless of micro-batch boundaries and failures."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from inspect import signature
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feelift import ExperimentTables
from feelift.sources.raw import read_stream
from feelift.streaming import activity, daily, prices, quotes
from feelift.streaming.ledger import append_new_to_ledger
from feelift.streaming.static import StaticLookupTable
from feelift.terms import CHECKOUT_EVENT, PURCHASE_EVENT, SHOP_PAGE_EVENT
from tests.faults import commits_fail, corrupt_other_partitions
from tests.marketplace import VARIANTS, at, collect_as_dict, day, write_source_parquet
from tests.metrics import rows_moved, settings
from tests.sql_check import SqlReferenceResults, assert_same_rows

HALF_HOUR = timedelta(minutes=30)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes one new file per source and runs a job until all input is processed."""
    file_ids = count()

    def run(job, **batches):
        for name, rows in batches.items():
            write_source_parquet(
                tmp_path / "landing" / name / f"{next(file_ids)}.parquet", name, rows
            )
        streams = [
            read_stream(spark, name, f"{tmp_path}/landing/{name}") for name in batches
        ]
        query = job(*streams, store=store)
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def messy_rows(messy_dir):
    return lambda name: pq.read_table(f"{messy_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def rough_ride(deliver, messy_rows, store):
    """Run a job on out-of-order rows in three batches, failing the first after commit and the second before commit."""

    def run(job, table, *sources):
        def get_batch(index):
            return {name: messy_rows(name)[index::3] for name in sources}

        with commits_fail(table, after_publishing=True):
            deliver(job, **get_batch(0))
        with commits_fail(table):
            deliver(job, **get_batch(1))
        deliver(job, **get_batch(2))
        return store.read(table)

    return run


@pytest.fixture
def rough_ride_in_state(deliver, messy_rows, store):
    """Like `rough_ride`, for state store tables: one batch fails after writing its state, the next while running."""

    def run(job, table):
        def failing_job(calls_df, store):
            return job(
                calls_df.filter("raise_error('made-up failure') IS NULL"), store=store
            )

        batches = [messy_rows("pricing_logs")[index::3] for index in range(3)]
        for rows in batches[:2]:
            deliver(job, pricing_logs=rows)
        for commit_file in Path(store.root, table, "checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            deliver(failing_job, pricing_logs=batches[2])
        deliver(job, pricing_logs=[])
        return store

    return run


@pytest.fixture
def static(spark, messy_dir):
    return ExperimentTables.read(spark, messy_dir)


def field(record, *path):
    for name in path:
        record = None if record is None else record[name]
    return record


def assert_rows_equal(actual_df, expected_rows):
    assert expected_rows
    assert_same_rows(
        actual_df.toArrow(),
        pa.Table.from_pylist(
            [dict(zip(actual_df.columns, row)) for row in expected_rows]
        ),
    )


def test_last_prices(rough_ride_in_state, static, messy_dir):
    actual_df = prices.last_prices(
        rough_ride_in_state(
            partial(prices.stream_last_price, static=static), prices.LAST_PRICE_TABLE
        )
    )
    assert_same_rows(
        actual_df.toArrow(), SqlReferenceResults(messy_dir).table("last_price_seen")
    )


def test_scheme_monitor(rough_ride, static, messy_rows):
    groups_by_vendor = defaultdict(list)
    valid_schemes = {tuple(row)[:5] for row in static.valid_schemes.collect()}
    for row in static.target_groups.collect():
        groups_by_vendor[row.entity_id, row.test_id, row.vendor_code].append(
            row.tg_name
        )
    totals, mismatches = Counter(), Counter()
    for call in messy_rows("pricing_logs"):
        for assignment in field(call, "customer", "experiments") or []:
            test_key = (call["entity_id"], field(assignment, "id"))
            variant = field(assignment, "variant")
            for vendor in (call["vendors"] or []) if variant in VARIANTS else []:
                for group in groups_by_vendor[*test_key, field(vendor, "id")]:
                    key = (
                        *test_key,
                        call["created_at"].replace(minute=0, second=0, microsecond=0),
                    )
                    totals[key] += 1
                    mismatches[key] += (
                        *test_key,
                        group,
                        variant,
                        field(vendor, "meta_data", "scheme_id"),
                    ) not in valid_schemes

    actual_df = rough_ride(
        partial(prices.stream_scheme_monitor, static=static),
        prices.SCHEME_MONITOR_TABLE,
        "pricing_logs",
    )
    assert_rows_equal(
        actual_df,
        [
            (*key, total, mismatches[key], mismatches[key] / total)
            for key, total in totals.items()
        ],
    )


def test_order_quotes(rough_ride, messy_rows, static):
    quotes_by_key, expected = defaultdict(set), set()
    for call in messy_rows("pricing_logs"):
        for vendor in call["vendors"] or []:
            join_key = (
                call["entity_id"],
                field(call, "customer", "session", "id"),
                field(vendor, "id"),
            )
            quotes_by_key[join_key].add(
                (call["created_at"], field(vendor, "meta_data", "scheme_id"))
            )
    for order in messy_rows("session_orders"):
        join_key = order["entity_id"], order["dps_sessionid"], order["vendor_id"]
        placed_at = order["order_placed_at"]
        charged_scheme = order["scheme_id"]
        for quoted_at, quoted_scheme in (
            quotes_by_key[join_key] if None not in join_key else []
        ):
            if placed_at - HALF_HOUR <= quoted_at <= placed_at:
                same_scheme = (
                    quoted_scheme is not None and quoted_scheme == charged_scheme
                )
                expected.add(
                    (
                        order["entity_id"],
                        order["order_id"],
                        placed_at,
                        charged_scheme,
                        quoted_at,
                        quoted_scheme,
                        same_scheme,
                    )
                )

    actual_df = rough_ride(
        quotes.stream_order_quotes,
        quotes.ORDER_QUOTES_TABLE,
        "session_orders",
        "pricing_logs",
    )
    assert_rows_equal(actual_df, expected)
    assert_rows_equal(
        quotes.match_orders_to_quotes(
            static.sources["session_orders"], static.sources["pricing_logs"]
        ),
        expected,
    )


def test_device_activity(rough_ride_in_state, messy_rows):
    windows_by_device = defaultdict(list)
    for call in sorted(messy_rows("pricing_logs"), key=lambda call: call["created_at"]):
        windows = windows_by_device[
            call["entity_id"], field(call, "customer", "user_id")
        ]
        if not windows or call["created_at"] - windows[-1][-1][0] > HALF_HOUR:
            windows.append([])
        windows[-1].append(
            (call["created_at"], field(call, "customer", "session", "id") is None)
        )
    expected = [
        (
            *device_key,
            calls[0][0],
            calls[-1][0],
            len(calls),
            sum(missing_session for _, missing_session in calls),
        )
        for device_key, windows in windows_by_device.items()
        for calls in windows
        if None not in device_key
    ]
    actual_df = activity.activity_spells(
        rough_ride_in_state(
            activity.stream_device_activity, activity.DEVICE_ACTIVITY_TABLE
        )
    )
    assert_rows_equal(actual_df, expected)


def test_late_call_merges_session_windows_across_midnight(market, deliver, store):
    def ingest_and_count_calls(*minutes):
        rows = [market.call("s", {}, when=at(minutes=minute)) for minute in minutes]
        deliver(activity.stream_device_activity, pricing_logs=rows)
        return sorted(row.calls for row in activity.activity_spells(store).collect())

    assert ingest_and_count_calls(700, 760, 790.001) == [1, 1, 1]
    assert ingest_and_count_calls() == [1, 1, 1]
    assert ingest_and_count_calls(730) == [1, 3]
    assert ingest_and_count_calls(775) == [5]


def test_funnel_counts_earlier_purchase_once_session_is_treated(market, deliver, store):
    untreated_session = market.session(
        "s",
        (SHOP_PAGE_EVENT, "other"),
        (CHECKOUT_EVENT, "other"),
        (PURCHASE_EVENT, "other"),
    )
    treated_session = market.session("s", (SHOP_PAGE_EVENT, "a"))
    job = partial(daily.stream_funnel, static=market.tables())
    deliver(job, app_sessions=[untreated_session])
    assert "TS" not in collect_as_dict(
        store.read(daily.FUNNEL_TABLE), "target_group", "transactions"
    )
    deliver(job, app_sessions=[treated_session])
    assert collect_as_dict(
        store.read(daily.FUNNEL_TABLE), "target_group", "total_sessions transactions"
    )["TS"] == (1, 1)


@pytest.mark.parametrize("first", ["session_orders", "pricing_logs"])
def test_quote_matches_order_once_across_midnight_in_any_arrival_order(
    market, deliver, store, first
):
    rows = {
        "session_orders": [market.order(1, when=at(minutes=730), dps_sessionid="s")],
        "pricing_logs": [
            market.call("s", {"a": 11}, when=at(minutes=minute))
            for minute in (699, 700)
        ],
    }
    deliver(
        quotes.stream_order_quotes, **dict.fromkeys(rows, []) | {first: rows[first]}
    )
    for _ in range(2):
        deliver(quotes.stream_order_quotes, **rows | {first: []})
        assert collect_as_dict(
            store.read(quotes.ORDER_QUOTES_TABLE),
            "order_id",
            "quoted_scheme_id same_scheme",
        ) == {1: (11, False)}


def test_join_state_deduplicates_quotes_and_matches_month_late_order(
    market, deliver, store
):
    duplicate_calls = [
        market.call(session, {"a": 11}, when=at(minutes=5))
        for session in ("s", "other")
    ] * 50
    latest_call = market.call("newest", {"a": 12}, when=at(days=30))
    deliver(
        quotes.stream_order_quotes,
        session_orders=[],
        pricing_logs=[*duplicate_calls, latest_call],
    )
    multi_session_order_rows = [
        market.order(1, when=at(minutes=20), dps_sessionid=session)
        for session in ("s", "other")
    ]
    query = deliver(
        quotes.stream_order_quotes,
        session_orders=multi_session_order_rows * 3,
        pricing_logs=[],
    )
    (join_state,) = [
        op
        for op in query.lastProgress.stateOperators
        if op.operatorName == "symmetricHashJoin"
    ]
    distinct_quotes, buckets_per_order = 3, 2
    assert (join_state.numRowsTotal, join_state.numRowsDroppedByWatermark) == (
        distinct_quotes + 2 * buckets_per_order,
        0,
    )
    assert [
        (row.order_id, row.quoted_scheme_id)
        for row in store.read(quotes.ORDER_QUOTES_TABLE).collect()
    ] == [(1, 11)]


def test_watermark_evicts_join_state_and_counts_dropped_late_rows(
    spark, market, deliver, store
):
    def make_quote(days):
        return market.call(f"s{days}", {"a": 10}, when=at(days=days))

    def make_order(days):
        return market.order(
            days, when=at(days=days, minutes=30), dps_sessionid=f"s{days}"
        )

    def ingest_and_get_state_metrics(order_days, quote_days):
        job = partial(quotes.stream_order_quotes, max_delay="80 hours")
        with settings(spark, shuffle_partitions="2"):
            query = deliver(
                job,
                session_orders=list(map(make_order, order_days)),
                pricing_logs=list(map(make_quote, quote_days)),
            )
        num_dropped = sum(
            op.numRowsDroppedByWatermark
            for progress in query.recentProgress
            for op in progress.stateOperators
        )
        return (
            sum(op.numRowsTotal for op in query.lastProgress.stateOperators),
            num_dropped,
        )

    # A quote has one state row for deduplication and one for the join. An order has two more:
    # one for its second time bucket and one for the matched pair.
    rows_per_quote, rows_per_order = 2, 4
    assert ingest_and_get_state_metrics([*range(19), 20], range(21)) == (
        4 * rows_per_quote + 3 * rows_per_order,
        0,
    )
    assert ingest_and_get_state_metrics([5, 19, *range(20, 41)], range(20, 41)) == (
        4 * rows_per_quote + 4 * rows_per_order,
        1,
    )
    assert collect_as_dict(
        store.read(quotes.ORDER_QUOTES_TABLE), "order_id", "same_scheme"
    ) == dict.fromkeys(range(41), True)


def test_last_prices_leave_no_stale_row_in_earlier_date_partition(
    market, deliver, store
):
    job = partial(prices.stream_last_price, static=market.tables())
    for days in (0, 5):
        deliver(job, pricing_logs=[market.call("s", {"a": days}, when=at(days=days))])
    assert collect_as_dict(
        prices.last_prices(store), "dps_session_id", "scheme_id"
    ) == {"s": 5}


def test_batch_updates_state_only_for_its_keys_and_keeps_late_calls(
    market, deliver, store
):
    def make_crawler_call(days):
        return market.call("crawler", {"a": days}, when=at(days=days))

    job = partial(prices.stream_last_price, static=market.tables())
    deliver(
        job,
        pricing_logs=[
            make_crawler_call(3),
            market.call("human", {"a": 10}, when=at(days=30)),
        ],
    )
    query = deliver(
        job,
        pricing_logs=[
            make_crawler_call(9),
            make_crawler_call(1),
            market.call("late", {"a": 11}),
        ],
    )
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated,
        state.numRowsTotal,
        state.numRowsDroppedByWatermark,
    ) == (2, 3, 0)
    assert collect_as_dict(
        prices.last_prices(store), "dps_session_id", "scheme_id"
    ) == {"crawler": 9, "human": 10, "late": 11}


@pytest.mark.parametrize(
    ("job", "sources"),
    [
        (prices.stream_last_price, ["pricing_logs"]),
        (activity.stream_device_activity, ["pricing_logs"]),
        (quotes.stream_order_quotes, ["session_orders", "pricing_logs"]),
        (daily.stream_order_totals, ["session_orders"]),
        (daily.stream_funnel, ["app_sessions"]),
    ],
)
def test_small_batch_after_restart_does_not_shuffle_or_rewrite_history_or_static_tables(
    spark, market, deliver, job, sources
):
    for i in range(3000):
        session = market.session(f"s{i}", (SHOP_PAGE_EVENT, "a"), (PURCHASE_EVENT, "a"))
        market.order(i, dps_sessionid=session["ga_dps_session_id"], details={})
    data_dir = market.save()

    def run_job(row_slice):
        job_kwargs = (
            {"static": ExperimentTables.read(spark, data_dir)}
            if "static" in signature(job).parameters
            else {}
        )
        deliver(
            partial(job, **job_kwargs),
            **{name: market.rows[name][row_slice] for name in sources},
        )

    run_job(slice(1, None))
    with rows_moved(spark) as metrics:
        run_job(slice(1))
    is_state_backed = job in (prices.stream_last_price, activity.stream_device_activity)
    assert (
        metrics["written"] == 0 if is_state_backed else 0 < metrics["written"] < 50
    ) and 0 < metrics["shuffled"] < 500


def test_static_lookup_table_is_rebuilt_only_when_fingerprint_changes(spark, store):
    date_expr = f"if(id > 7, DATE '{day(0)}' + int(id % 3), NULL) AS created_date"
    for fingerprint, source_value, expected in [
        ("first", 1, 1),
        ("first", 2, 1),
        ("second", 3, 3),
    ]:
        build_df = partial(
            spark.range(99).selectExpr, "id", f"{source_value} AS x", date_expr
        )
        lookup_table = StaticLookupTable(store, "copy", ["id"], fingerprint, build_df)
        assert sorted(lookup_table.look_up(spark.range(7, 9)).collect()) == [
            (7, expected, None),
            (8, expected, day(2)),
        ]


def test_recent_orders_read_only_matching_finance_and_cost_partitions(
    market, deliver, store
):
    orders = [market.order(i, when=at(days=min(i // 20, 25))) for i in range(1000)]
    job = partial(daily.stream_order_totals, static=market.tables())
    deliver(job, session_orders=orders[:1])
    for lookup_name in ("finance", "costs"):
        assert (
            corrupt_other_partitions(
                f"{store.root}/{daily.ORDER_TOTALS_TABLE}_{lookup_name}", [day(25)]
            )
            == 25
        )
    deliver(job, session_orders=orders[500:])
    assert collect_as_dict(
        store.read(daily.ORDER_TOTALS_TABLE), "created_date", "tot_profit_local"
    ) == {day(0): 5, day(25): 2500}


def test_restart_picks_up_prices_logged_between_runs(market, deliver, store):
    market.folder /= "name with spaces"
    for name in ("first", "second"):
        session = market.session(name, (SHOP_PAGE_EVENT, "a"))
        deliver(
            partial(daily.stream_funnel, static=market.tables()), app_sessions=[session]
        )
    assert (
        collect_as_dict(
            store.read(daily.FUNNEL_TABLE), "target_group", "total_sessions"
        )["TG1"]
        == 2
    )


def test_running_stream_processes_one_file_per_trigger(spark, market, store, tmp_path):
    for i in range(3):
        call = market.call("s", {}, when=at(minutes=20 * i))
        write_source_parquet(
            tmp_path / "landing" / f"{i}.parquet", "pricing_logs", [call]
        )
    calls_df = read_stream(
        spark, "pricing_logs", f"{tmp_path}/landing", files_per_batch=1
    )
    query = activity.stream_device_activity(calls_df, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    ] == [0, 1, 2]
    assert collect_as_dict(activity.activity_spells(store), "user_id", "calls") == {
        "device": 3
    }


def test_restart_with_different_parameters_raises(market, deliver):
    calls = [market.call("s", {"a": 10})]
    deliver(
        partial(prices.stream_scheme_monitor, static=market.tables()),
        pricing_logs=calls,
    )
    with pytest.raises(ValueError, match="other parameters"):
        deliver(
            partial(
                prices.stream_scheme_monitor, static=market.tables(variants=["Control"])
            ),
            pricing_logs=calls,
        )


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, market, deliver, store):
    store.write(prices.SCHEME_MONITOR_TABLE, spark.range(1), labels={"batch": 7})
    with pytest.raises(StreamingQueryException, match="holds batch 7"):
        deliver(
            partial(prices.stream_scheme_monitor, static=market.tables()),
            pricing_logs=[market.call("s", {})],
        )


def test_table_backed_join_matches_batch_join_despite_failures(rough_ride, static):
    job = partial(quotes.stream_order_quotes, wait_in_table=True)
    actual_df = rough_ride(
        job, quotes.ORDER_QUOTES_TABLE, "session_orders", "pricing_logs"
    )
    expected = quotes.match_orders_to_quotes(
        static.sources["session_orders"], static.sources["pricing_logs"]
    ).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(actual_df.toArrow(), expected)


@pytest.mark.parametrize("first", ["session_orders", "pricing_logs"])
def test_table_backed_join_uses_no_state_store_and_matches_across_midnight(
    market, deliver, store, first
):
    job = partial(quotes.stream_order_quotes, wait_in_table=True)
    rows = {
        "session_orders": [
            market.order(days, when=at(days, minutes=730), dps_sessionid="s")
            for days in (0, 30)
        ],
        "pricing_logs": [
            market.call("s", {"a": 11}, when=at(days, minutes=700)) for days in (0, 30)
        ],
    }
    assert not deliver(
        job, **dict.fromkeys(rows, []) | {first: rows[first]}
    ).lastProgress.stateOperators
    assert (
        corrupt_other_partitions(
            f"{store.root}/{quotes.PENDING_TABLE}", [day(0), day(1)]
        )
        == 1
    )
    for _ in range(2):
        deliver(
            job,
            **{
                name: [] if name == first else late_rows[:1]
                for name, late_rows in rows.items()
            },
        )
        assert [
            (row.order_id, row.quoted_scheme_id)
            for row in store.read(quotes.ORDER_QUOTES_TABLE).collect()
        ] == [(0, 11)]
    with pytest.raises(ValueError, match="begun with wait_in_table=True"):
        deliver(quotes.stream_order_quotes, **rows)


def test_ledger_shuffles_large_batch_once_and_appends_only_new_rows(spark, store):
    def append_batch(batch_id, start, end):
        df = spark.range(start, end, 1, 2).selectExpr(
            f"DATE '{day(0)}' AS created_date", "nullif(id, 4950) AS id"
        )
        return append_new_to_ledger(store, "ledger", df, {"batch": batch_id})

    append_batch(0, 0, 5000)
    with settings(spark, autoBroadcastJoinThreshold="-1"), rows_moved(spark) as metrics:
        new_df = append_batch(1, 4900, 9900)
    assert sorted(row.id for row in new_df.collect()) == list(range(5000, 9900))
    # Each entry is shuffled once as a row and once more as a Bloom filter word.
    assert metrics["shuffled"] < 2 * 5000 + 50
