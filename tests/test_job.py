"""Tests for reruns, restarts and failure handling of the batch job."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from feelift import ExperimentConfig
from feelift.operators import orders, sessions
from feelift.plans.job import REPORT_TABLE, DAY_PARTITIONED_TABLES, TABLES, AnalysisJob
from feelift.terms import PURCHASE_EVENT, SHOP_PAGE_EVENT
from tests.marketplace import at, collect_as_dict, day
from tests.metrics import rows_moved, settings


@pytest.fixture
def new_job(market, store):
    for i, variant in enumerate(["Control", "Variation1"] * 2):
        event_time = at(days=i // 2)
        market.order(i, variant=variant, when=event_time, gmv_local=20.0 + i)
        market.session(
            f"s{i}",
            (SHOP_PAGE_EVENT, "a"),
            (PURCHASE_EVENT, "a"),
            variant=variant,
            when=event_time,
        )
    return lambda **overrides: AnalysisJob(
        market.spark, market.save(), ExperimentConfig(**overrides), store.root
    )


def make_failing_operator(operator):
    """Wrap an operator so that its result fails at execution time, simulating an interrupted write."""
    return lambda *inputs: operator(*inputs).filter(
        raise_error("made-up failure").isNull()
    )


def test_config_change_rebuilds_tables_and_overwrites_published_report(
    spark, new_job, store
):
    for overrides, expected_orders in [({}, 2), ({"end_date": day(0)}, 1)]:
        new_job(**overrides).publish_report()
        published_df = spark.read.parquet(f"{store.root}/published/{REPORT_TABLE}")
        for report_df in (store.read(REPORT_TABLE), published_df):
            assert (
                collect_as_dict(report_df, "variable", "ts_control")["tot_orders_adj"]
                == expected_orders
            )


def test_extract_overwrites_previous_run_unless_resuming(new_job, market, store):
    new_job().extract(["clean_orders"])
    del market.rows["session_orders"][1:]
    new_job().extract(["clean_orders"], resume=True)
    assert store.read("clean_orders").count() == 4
    new_job().extract(["clean_orders"])
    assert store.read("clean_orders").count() == 1


def test_resume_after_failed_rebuild_replaces_stale_table(new_job, market, store):
    new_job().extract(["clean_orders"])
    market.order(9)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(orders, "order_fact", make_failing_operator(orders.order_fact))
        new_job().extract(["clean_orders"])
    assert store.read("clean_orders").count() == 4
    new_job().extract(["clean_orders"], resume=True)
    assert store.read("clean_orders").count() == 5


def test_failed_enrichment_preserves_cleaned_sessions_and_rerun_is_idempotent(
    new_job, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            sessions, "enrich_sessions", make_failing_operator(sessions.enrich_sessions)
        )
        new_job().enrich_sessions_in_place()
    cleaned_df = store.read("enriched_sessions")
    assert (cleaned_df.count(), len(cleaned_df.columns)) == (8, 36)
    assert not new_job().is_current("enriched_sessions")
    for _ in range(2):
        enriched_df = new_job().enrich_sessions_in_place()
        assert (enriched_df.count(), len(enriched_df.columns)) == (8, 40)


def test_experiment_without_traffic_produces_empty_tables(market, store):
    AnalysisJob(market.spark, market.save(), output_dir=store.root).run()
    assert [store.read(name).count() for name in (*TABLES, REPORT_TABLE)] == [
        2,
        1,
        1,
    ] + [0] * 15


def test_extract_rejects_unknown_tables(new_job):
    with pytest.raises(ValueError, match="cleen_orders"):
        new_job().extract(["cleen_orders"])


def test_save_partitions_tables_by_date_without_extra_shuffle(spark, new_job, store):
    job = new_job()
    df = spark.range(0, 100, 1, 2).selectExpr(
        "id", f"DATE '{day(0)}' + int(id % 2) AS created_date"
    )
    with rows_moved(spark) as row_counts:
        for name in DAY_PARTITIONED_TABLES:
            job.save(name, df)
    assert (row_counts["shuffled"], row_counts["written"]) == (
        0,
        100 * len(DAY_PARTITIONED_TABLES),
    )
    assert [store.read(name, [day(1)]).count() for name in DAY_PARTITIONED_TABLES] == [
        50
    ] * len(DAY_PARTITIONED_TABLES)


def test_events_from_single_file_and_date_are_sorted_by_multiple_tasks(
    spark, market, store
):
    for i in range(200):
        market.session(f"s{i}", *[(SHOP_PAGE_EVENT, "a")] * 20, priced=False)
    job = AnalysisJob(spark, market.save(), output_dir=store.root)
    small_partition_conf = {
        "adaptive_advisoryPartitionSizeInBytes": "1k",
        "adaptive_coalescePartitions_minPartitionSize": "1",
    }
    with settings(spark, shuffle_partitions="32", **small_partition_conf), rows_moved(
        spark
    ) as row_counts:
        job.extract(["session_events"])
    assert row_counts["written"] == 4000 and row_counts["most_written"] < 1500
    assert row_counts["shuffled"] < 1000


def test_partitioned_events_are_deduplicated_and_keep_null_keys_and_empty_arrays(
    market, store
):
    for session_id in ("twice", "twice", None, None):
        market.session(session_id, (SHOP_PAGE_EVENT, "a"), (PURCHASE_EVENT, None))
    market.session(None, (SHOP_PAGE_EVENT, "b"), when=at(days=1))[
        "ga_dps_session_id"
    ] = None
    market.session("empty")
    market.session("null")["events"] = None
    AnalysisJob(market.spark, market.save(), output_dir=store.root).extract(
        ["session_events"]
    )
    event_counts = Counter(store.read("session_events").collect())
    assert (
        event_counts == dict.fromkeys(market.tables().events.collect(), 1)
        and len(event_counts) == 7
    )
