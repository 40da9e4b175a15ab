"""Tests for publishing tables to the Spark catalog."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from feelift import ExperimentConfig
from feelift.operators import report
from feelift.operators.sessions import sessions_with_price
from feelift.plans.job import REPORT_TABLE, TABLES
from feelift.plans.publishing import CatalogJob, published_rows
from feelift.sources.catalog import BucketSpec, CatalogStore
from feelift.terms import SHOP_PAGE_EVENT
from tests.marketplace import ENTITY_ID, at, collect_as_dict, day
from tests.metrics import rows_moved, settings


@pytest.fixture
def namespace() -> str:
    return f"trial_{uuid.uuid4().hex}"


@pytest.fixture
def catalog(spark, namespace, tmp_path) -> CatalogStore:
    return CatalogStore(spark, namespace, f"{tmp_path}/it's named")


def test_overwrite_is_atomic_for_concurrent_readers(spark, catalog, namespace):
    def publish(version: int) -> None:
        catalog.write(
            "t", spark.range(0, 40, 1, 4).select(lit(version).alias("version"))
        )

    publish(0)
    reader_session = spark.newSession()
    seen_versions = set()
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(publish, version) for version in range(1, 6)]
        while not (
            futures[-1].done() and futures[-1].result() is None and 5 in seen_versions
        ):
            reader_session.catalog.refreshTable(f"{namespace}.t")
            versions = [
                row.version
                for row in reader_session.sql(f"SELECT * FROM {namespace}.t").collect()
            ]
            assert versions == versions[:1] * 40 != []
            seen_versions.add(versions[0])


def test_failed_write_preserves_rows_and_labels_and_layout_change_replaces_them(
    spark, catalog, namespace
):
    catalog.write("t", spark.range(3), labels={"note": "it's \\ odd"})
    with pytest.raises(Exception, match="made-up failure"):
        catalog.write(
            "t",
            spark.range(9).filter("id < 8 OR raise_error('made-up failure') IS NULL"),
        )
    assert (catalog.read("t").count(), catalog.labels("t")) == (
        3,
        {"note": "it's \\ odd"},
    )
    catalog.write("t", spark.range(2).toDF("other"), BucketSpec(["other"], 2))
    assert catalog.read("t").columns == ["other"] and catalog.labels("t") == {}
    assert [
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    ] == ["t"]


def test_write_refuses_to_overwrite_managed_table(spark, catalog, namespace):
    spark.range(3).write.saveAsTable(f"{namespace}.t")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.write("t", spark.range(1))
    assert catalog.read("t").count() == 3


def test_republish_overwrites_all_tables_and_failure_preserves_report(
    spark, market, namespace, tmp_path
):
    def make_job(**config) -> CatalogJob:
        return CatalogJob(
            spark,
            market.save(),
            namespace,
            ExperimentConfig(**config),
            f"{tmp_path}/out",
            buckets=3,
        )

    def get_reported_orders() -> float:
        return spark.sql(
            f"SELECT ts_control FROM {namespace}.{REPORT_TABLE} WHERE variable = 'tot_orders_adj'"
        ).first()[0]

    for i in range(2):
        market.order(i, when=at(days=i))
        market.session(f"s{i}", (SHOP_PAGE_EVENT, "a"), when=at(days=i))
    make_job().run()
    spark.range(7).write.saveAsTable(f"{namespace}.unrelated")
    assert get_reported_orders() == 2

    with settings(spark, autoBroadcastJoinThreshold="-1"), rows_moved(spark) as metrics:
        events_df, prices_df = (
            spark.table(f"{namespace}.{name}")
            for name in ("session_events", "last_price_seen")
        )
        assert collect_as_dict(
            sessions_with_price(events_df, prices_df),
            "events_ga_session_id",
            "scheme_id",
        ) == {"s0": 10, "s1": 10}
    assert metrics["shuffled"] == 0

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            report,
            "published_rows",
            lambda wide_df: wide_df.filter("raise_error('made-up failure') IS NULL"),
        )
        make_job().publish_report()
    assert get_reported_orders() == 2

    no_traffic_job = make_job(start_date=day(5))
    no_traffic_job.run()
    table_stats = collect_as_dict(
        published_rows(no_traffic_job.store),
        "table_name",
        "entity_id row_count column_count",
    )
    assert (
        set(table_stats) == {*TABLES, REPORT_TABLE}
        and spark.table(f"{namespace}.unrelated").count() == 7
    )
    assert table_stats["target_groups"] == (ENTITY_ID, 2, 7)
    assert (table_stats["clean_orders"], table_stats[REPORT_TABLE]) == (
        (None, 0, 85),
        (None, 0, 67),
    )


def test_failed_rename_during_schema_change_preserves_existing_table(
    spark, namespace, tmp_path, monkeypatch
):
    catalog_store = CatalogStore(spark, namespace, str(tmp_path))
    catalog_store.write("report", spark.range(3), labels={"made": "first"})
    original_sql = spark.sql

    def fail_on_staging_table_rename(statement: str):
        if "_draft_" in statement and "RENAME TO" in statement:
            raise ConnectionError("the metastore is unreachable")
        return original_sql(statement)

    new_schema_df = spark.range(5).selectExpr("id", "1 AS added")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", fail_on_staging_table_rename)
        catalog_store.write("report", new_schema_df, labels={"made": "second"})
    assert (catalog_store.read("report").count(), catalog_store.labels("report")) == (
        3,
        {"made": "first"},
    )

    catalog_store.write("report", new_schema_df, labels={"made": "second"})
    assert (
        sorted(catalog_store.read("report").collect()),
        catalog_store.labels("report"),
    ) == (new_schema_df.collect(), {"made": "second"})
    assert [
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    ] == ["report"]


def test_events_of_each_session_are_colocated_in_one_zstd_file(
    spark, market, namespace, tmp_path
):
    for i in range(10):
        market.session(
            f"s{i}",
            *((SHOP_PAGE_EVENT, vendor) for vendor in (None, "a", "b", "other")),
        )
    CatalogJob(
        spark, market.save(), namespace, output_dir=f"{tmp_path}/out", buckets=5
    ).extract(["session_events"])
    session_files = spark.sql(
        f"SELECT events_ga_session_id, input_file_name() FROM {namespace}.session_events"
    ).collect()
    assert (len(session_files), len(set(session_files))) == (40, 10)
    assert all(path.endswith(".zstd.parquet") for _, path in session_files)
