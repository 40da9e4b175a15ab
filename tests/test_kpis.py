import pytest

from feelift import ExperimentConfig
from feelift.operators.kpis import KPIS
from feelift.queries import breakdowns, kpis, reports
from feelift.terms import SHOP_PAGE_EVENT
from tests.marketplace import SCHEME_IDS, collect_as_dict, make_setup_row


def add_users(market, **users_per_variant):
    for variant, user_count in users_per_variant.items():
        for i in range(user_count):
            market.session(f"{variant}-{i}", (SHOP_PAGE_EVENT, "a"), variant=variant)


def test_totals_are_scaled_to_control_user_count_using_untruncated_order_count(market):
    add_users(market, Control=5, Variation1=2)
    market.order(1)
    for order_id in (2, 3, 4):
        market.order(
            order_id, variant="Variation1", cost=None if order_id == 4 else 3.0
        )
    market.order(5, variant="Variation2")
    result_df = market.run(kpis.kpi_overall)
    assert result_df.columns[4:] == KPIS and len(KPIS) == 40
    value_columns = "corr_factor tot_orders_adj tot_profit_local tot_profit_local_adj avg_profit_local"
    assert collect_as_dict(
        result_df.filter("target_group = 'TG1'"), "variant", value_columns
    ) == {
        "Control": (0.0, 1, 5.0, 5.0, 5.0),
        "Variation1": (1.5, 7, 10.0, 25.0, 3.3333),
        "Variation2": (None, None, 5.0, None, 5.0),
    }


def test_kpis_round_half_to_even(market):
    add_users(market, Control=1, Variation1=8)
    for order_id in range(8):
        amount = 0.01 if order_id == 0 else 0.0
        market.order(
            order_id,
            variant="Variation1",
            gmv_local=amount,
            gfv_local=3 * amount,
            service_fee=57 * amount,
        )
    value_columns = (
        "avg_gmv_local avg_gfv_local avg_service_fee_local tot_service_fee_local_adj"
    )
    assert collect_as_dict(market.run(kpis.kpi_overall), "target_group", value_columns)[
        "TG1"
    ] == (0.0012, 0.0038, 0.0712, 0.0712)


def test_relative_delta_is_positive_for_smaller_loss_and_null_for_zero_baseline(market):
    market.order(1, cost=12.0)
    market.order(2, variant="Variation1", cost=9.0, dps_surge_fee_local=0.5)
    deltas = collect_as_dict(
        market.run(reports.variant_deltas),
        "target_group variable",
        "delta_abs delta_pct",
    )
    assert deltas["TG1", "avg_profit_local"] == (3.0, 0.75)
    assert deltas["TG1", "avg_surge_fee_local"] == (0.5, None)
    assert deltas["TG1", "avg_travel_time"] == (None, None)


def test_profit_bridge_separates_volume_and_fee_effects(market):
    add_users(market, Control=4, Variation1=2)
    for order_id in range(4):
        market.order(order_id)
    market.order(9, variant="Variation1", dps_delivery_fee_local=3.5)
    effects = collect_as_dict(
        market.run(breakdowns.profit_bridge).filter("target_group = 'TG1'"),
        "component",
        "effect",
    )
    assert {
        component: effect for component, effect in effects.items() if effect
    } == pytest.approx({"order_volume": -10.0, "delivery_fee": 3.0})


def test_profit_bridge_separates_missing_costs_from_volume_effect_even_with_zero_orders(
    market,
):
    add_users(market, Control=2, Variation1=2, Variation2=2)
    for i in range(4):
        market.order(i)
        market.order(10 + i, variant="Variation1", cost=3.0 if i < 2 else None)
    effects = collect_as_dict(
        market.run(breakdowns.profit_bridge).filter("target_group = 'TG1'"),
        "variant component",
        "effect",
    )
    assert {key: effect for key, effect in effects.items() if effect} == pytest.approx(
        {("Variation1", "unknown_profit"): -10.0, ("Variation2", "order_volume"): -20.0}
    )


def test_profit_bridge_reconciles_with_reported_profit_delta(spark, messy_dir):
    key_columns = "entity_id experiment_id target_group variant"
    total_effects = collect_as_dict(
        breakdowns.profit_bridge(spark, messy_dir)
        .groupBy(*key_columns.split())
        .sum("effect"),
        key_columns,
        "sum(effect)",
    )
    deltas_df = reports.variant_deltas(spark, messy_dir).filter(
        "variable = 'tot_profit_local_adj'"
    )
    reported_deltas = collect_as_dict(
        deltas_df.dropna(subset="delta_abs"), key_columns, "delta_abs"
    )
    assert reported_deltas and {
        key: total_effects[key] for key in reported_deltas
    } == pytest.approx(reported_deltas, abs=2e-4)


def test_combined_scopes_include_only_selected_groups_and_follow_scope_order(
    spark, market, store
):
    market.rows["experiment_setups"] = [
        make_setup_row(i, [f"v{i}"], SCHEME_IDS["a"]) for i in range(1, 11)
    ]
    for order_id, vendor in enumerate(["v2", "v10", "v10", "other"]):
        market.order(order_id, vendor, scheme_id=10)

    def get_order_counts_by_scope(config):
        totals_df = market.run(
            reports.chosen_group_analysis, config, store.root
        ).filter("variable = 'tot_orders'")
        scope_counts = [
            scope_count
            for _, scope_count in sorted(
                collect_as_dict(
                    totals_df, "scope_position", "target_group kpi_value"
                ).items()
            )
        ]
        daily_df = spark.read.parquet(
            f"{store.root}/published/{reports.SELECTED_GROUP_DAILY_KPI_TABLE}"
        )
        assert daily_df.select("target_group", "tot_orders").collect() == scope_counts
        return scope_counts

    expected_default = [
        ("Non_TG", 1),
        ("TG2", 1),
        ("TG10", 2),
        ("TS", 1),
        ("TGx_Non_TG", 2),
    ]
    assert get_order_counts_by_scope(reports.REPORT_GROUPS_CONFIG) == expected_default
    custom_config = ExperimentConfig(
        treated_groups=["TG10", "TG99"],
        whole_test_groups=[],
        scope_order=["TS", "TG10", "TG*"],
    )
    assert get_order_counts_by_scope(custom_config) == [
        ("TS", 2),
        ("TG10", 2),
        ("TG2", 1),
        ("Non_TG", 1),
    ]
