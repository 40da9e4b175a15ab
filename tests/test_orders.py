import pytest

from feelift.queries import audits, kpis, orders
from tests.marketplace import (
    ENTITY_ID,
    at,
    make_box,
    collect_as_dict,
    day,
    make_setup_row,
    zone,
)

VOUCHER_FLAG_COL = "is_delivery_fee_covered_by_voucher"


def test_paid_fee_and_null_voucher_flag_handling_depend_on_region(market):
    market.rows["entities"] += [
        {
            "country_iso": "YY",
            "region": "Africa",
            "platforms": [{"entity_id": "south"}],
        },
        {"country_iso": "XX", "region": None, "platforms": [{"entity_id": "nowhere"}]},
    ]
    for entity in (ENTITY_ID, "south", "nowhere"):
        market.order(1, entity_id=entity)
        market.order(2, entity_id=entity, **{VOUCHER_FLAG_COL: True})
        market.order(3, entity_id=entity, **{VOUCHER_FLAG_COL: None})
        market.order(
            4,
            entity_id=entity,
            details={"delivery_fee_local": 0.7},
            **{VOUCHER_FLAG_COL: True}
        )
    result_df = market.run(orders.order_fees)
    paid_fees = collect_as_dict(
        result_df, "entity_id order_id", "actual_df_paid_by_customer"
    )
    assert [paid_fees[ENTITY_ID, order_id] for order_id in (1, 2, 3, 4)] == [
        2.0,
        0.0,
        2.0,
        0.7,
    ]
    assert [paid_fees["south", order_id] for order_id in (1, 2, 3, 4)] == [
        1.5,
        0.0,
        0.0,
        0.0,
    ]
    assert [paid_fees["nowhere", order_id] for order_id in (1, 2, 3, 4)] == [None] * 4
    voucher_flags = collect_as_dict(result_df, "entity_id order_id", "df_voucher_flag")
    assert [voucher_flags[ENTITY_ID, order_id] for order_id in (1, 2, 3)] == [
        "No DF Voucher",
        "DF Voucher",
        "DF Voucher",
    ]


def test_fee_on_order_above_minimum_value_counts_as_revenue_but_not_small_order_fee(
    market,
):
    market.order(1, finance={"mov_customer_fee_local": 4.0})
    market.order(2, gfv_local=7.0)
    market.order(3, gfv_local=7.0, finance={"mov_customer_fee_local": 1.0})
    market.order(4, gfv_local=None)
    assert collect_as_dict(market.run(orders.order_fees), "order_id", "sof_local") == {
        1: 0,
        2: 3,
        3: 1,
        4: None,
    }
    assert collect_as_dict(
        market.run(orders.order_profit), "order_id", "revenue_local"
    ) == {1: 12, 2: 11, 3: 9, 4: 8}


def test_profit_requires_commission_and_cost_and_eur_profit_requires_exchange_rate(
    market,
):
    market.order(1)
    market.order(2, cost=None)
    market.order(3, commission_local=None)
    market.order(4, exchange_rate=0.0)
    assert collect_as_dict(
        market.run(orders.order_profit),
        "order_id",
        "gross_profit_local revenue_eur gross_profit_eur",
    ) == {
        1: (5.0, 4.0, 2.5),
        2: (None, 4.0, None),
        3: (None, 4.0, 2.5),
        4: (5.0, 3.5, None),
    }


def test_commission_rate_rounds_half_away_from_zero(market):
    for order_id, (commission, commission_base) in enumerate(
        [(0.57, 2.4), (1.23, 8.0), (-1.23, 8.0), (0.21, 5.6), (1.0, 0.0)]
    ):
        market.order(
            order_id, commission_local=commission, commission_base_local=commission_base
        )
    rates = collect_as_dict(
        market.run(orders.order_fees), "order_id", "commission_rate"
    )
    assert rates == {0: 0.2375, 1: 0.1538, 2: -0.1538, 3: 0.0375, 4: None}


def test_delivery_costs_count_each_leg_once_per_logistics_row_within_date_range(market):
    market.order(1, cost=3.0)
    market.leg(1, -1.0, day(2))
    market.leg(1, 50.0, day(60))
    market.link(1, "code-1", day(0))
    market.link(1, None, day(1))
    market.link(2, "unpriced", day(0))
    market.leg(2, None, day(0))
    market.leg(3, 9.0, day(0))
    costs = collect_as_dict(
        market.run(orders.delivery_costs), "platform_order_code", "delivery_costs_local"
    )
    assert costs == {"code-1": 4.0, None: 2.0, "unpriced": None}


def test_order_attrition_reports_first_failed_filter(market):
    market.order(1)
    market.order(2, "other", scheme_id=None)
    overrides_by_reason = {
        "outside_window": {"when": at(days=-5), "variant": "Original"},
        "other_variant": {"variant": None},
        "other_vertical": {"vendor_vertical_parent": "SHOP"},
        "not_completed": {"delivery_status": "cancelled"},
        "inactive_entity": {"entity_id": "unlisted"},
        "zone_not_in_test": {"zone_id": 2},
        "no_location": {"place": (None, 0.25)},
        "outside_zone": {"place": (0.6, 0.6)},
        "invalid_scheme": {"scheme_id": 11},
    }
    for order_id, overrides in enumerate(overrides_by_reason.values(), start=10):
        market.order(order_id, **overrides)
    assert collect_as_dict(
        market.run(orders.clean_orders), "order_id", "target_group"
    ) == {1: "TG1", 2: "Non_TG"}
    assert collect_as_dict(
        market.run(audits.order_attrition), "outcome", "order_rows"
    ) == dict.fromkeys(overrides_by_reason, 1) | {"kept": 2}


def test_join_fanout_inflates_sums_but_not_order_counts_and_is_reported(market):
    market.zones.append(zone(1, make_box(0, 0, 2, 2)))
    market.rows["experiment_setups"].append(make_setup_row(12, ["a"], {"Control": 10}))
    market.order(1)
    market.link(1, "second code", day(0))
    totals = collect_as_dict(
        market.run(kpis.order_kpis), "target_group", "tot_orders tot_profit_local"
    )
    assert totals == {
        "TG1": (1, 20.0),
        "TG3": (1, 20.0),
        "TS": (1, 40.0),
        "TGx_Non_TG": (1, 40.0),
    }
    checks = collect_as_dict(
        market.run(audits.join_fanout_checks), "check_name", "key_value matches"
    )
    assert checks == {
        "zone_polygon": ("1", 2),
        "vendor_group": ("a", 2),
        "order_cost": ("1", 2),
    }


def test_histogram_bins_are_right_closed_and_first_bin_includes_zero(market):
    for order_id, fee in enumerate([0.0, 0.25, 0.26, 0.5, -0.01, -0.5, 99.0, None]):
        market.order(order_id, dps_delivery_fee_local=fee)
    assert collect_as_dict(
        market.run(kpis.fee_histogram), "bin", "bin_low order_rows"
    ) == {
        0: (0.0, 2),
        1: (0.25, 2),
        -1: (-0.25, 1),
        -3: (-0.75, 1),
        395: (98.75, 1),
    }


@pytest.mark.parametrize(
    ("config", "kept"),
    [
        ({"start_date": day(1), "end_date": day(1)}, 2),
        ({"verticals": ["pets"]}, 3),
        ({"parent_verticals": ["restaurant"]}, 4),
        ({"variants": ["Original"]}, 5),
    ],
)
def test_config_filters_orders(market, config, kept):
    market.order(1)
    market.order(2, when=at(days=1))
    market.order(3, vertical_type="pets")
    market.order(4, vendor_vertical_parent="restaurant")
    market.order(5, variant="Original")
    assert [
        row.order_id for row in market.tables(**config).orders_in_test_zones.collect()
    ] == [kept]
