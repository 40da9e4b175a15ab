import pytest

from feelift.cli import main, discover_queries
from feelift.terms import SHOP_PAGE_EVENT
from tests.marketplace import ENTITY_ID, at, collect_as_dict, write_source_parquet


@pytest.fixture
def cli(spark, market, store, capsys):
    market.order(1)
    market.order(2, when=at(days=1))
    market.call("s", {"a": 10})

    def run(command):
        main(
            command.format(
                data=f"--data {market.save()}", output=f"--output {store.root}"
            ).split(),
            spark,
        )
        return capsys.readouterr().out

    return run


def test_list_prints_every_query_with_description(cli):
    lines = cli("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_supports_stop_resume_and_report_export(cli, spark, tmp_path):
    assert cli(
        "run {data} {output} --end-date 2022-05-10 --stop-after order_fact"
    ).endswith("order_fact\n")
    assert cli("run {data} {output} --end-date 2022-05-10 --resume").endswith(
        "full_report\n"
    )
    cli(
        f"show full_report {{output}} --order-by counter --export {tmp_path}/report --format csv"
    )
    exported_df = spark.read.csv(f"{tmp_path}/report", header=True)
    assert collect_as_dict(exported_df, "variable", "counter ts_control")[
        "avg_gmv_local"
    ] == ("17", "23.0")


def test_query_applies_config_options(cli):
    stdout = cli("query delivery_costs {data} --start-date 2022-05-11")
    assert "code-2" in stdout and "code-1" not in stdout


@pytest.mark.parametrize(
    ("command", "option"),
    [
        ("query active_entities {data} --entities x", "--entities"),
        ("query delivery_costs {data} --entities x --test-ids 1 2", "--test-ids"),
        ("query delivery_costs {data} {output}", "--output"),
        ("query delivery_costs {data} --range 2022-05-01 2022-05-02", "--range"),
        ("run {data} {output} --buckets 4", "--buckets"),
        ("merge-costs {data} {output} --load 1 --variants x", "--variants"),
        (
            "stream live_device_activity {data} {output} --landing unused --entities x",
            "--entities",
        ),
        (
            "stream live_funnel {data} {output} --landing unused --max-delay 1day",
            "--max-delay",
        ),
    ],
)
def test_rejects_inapplicable_option(cli, command, option):
    with pytest.raises(SystemExit, match=f"cannot use {option}$"):
        cli(command)


def test_order_by_target_group_uses_scope_order(cli):
    stdout = cli("query order_kpis {data} --test-ids 1 2 --order-by target_group")
    assert stdout.index("|TG1") < stdout.index("|TS") < stdout.index("|TGx_Non_TG")


def test_incremental_and_streaming_commands_update_stored_tables(cli, market, tmp_path):
    assert cli("merge-costs {data} {output} --load 1") == "load 1 merged\n"
    assert cli("merge-costs {data} {output} --load 1") == "load 1 was merged before\n"
    assert cli("refresh-kpis {data} {output}") == "kpi_per_day holds 2 days\n"

    write_source_parquet(
        tmp_path / "landing" / "pricing_logs" / "0.parquet",
        "pricing_logs",
        market.rows["pricing_logs"],
    )
    for table in ("live_last_price", "live_device_activity"):
        cli(f"stream {table} {{data}} {{output}} --landing {tmp_path}/landing")
        assert cli(f"show {table} {{output}}").count(ENTITY_ID) == 1


def test_funnel_computes_date_ranges_from_stored_summaries(cli, market):
    market.session("s", (SHOP_PAGE_EVENT, "a"))
    assert (
        cli("summarise-funnel {data} {output} --geodesic-edges")
        == "funnel_bitmaps holds 1 days\n"
    )
    assert (
        cli(
            "funnel {output} --range 2022-05-01 2022-05-31 --range 2022-06-01 2022-06-30"
        ).count(ENTITY_ID)
        == 3
    )
