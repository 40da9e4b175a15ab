"""Tests for breakdown queries, using examples small enough to verify by hand."""

import math

import numpy as np
import pytest

from feelift.operators.significance import compute_sequential_pvalues
from feelift.queries import breakdowns, conversion
from feelift.terms import (
    LIST_PAGE_ENDPOINT,
    PURCHASE_EVENT,
    SHOP_LIST_EVENT,
    SHOP_PAGE_EVENT,
)
from tests.marketplace import at, collect_as_dict, day

CUMULATIVE_SCHEMA = """
    entity_id string, experiment_id bigint, variant string, as_of_date date, transactions bigint,
    shop_menu_sessions bigint, p_value double
"""


def test_upper_funnel_counts_session_once_overall_and_once_per_day(market):
    market.session(
        "buys", (SHOP_LIST_EVENT, None), (SHOP_PAGE_EVENT, "a"), (PURCHASE_EVENT, "a")
    )
    market.session("buys", (SHOP_PAGE_EVENT, "other"), when=at(days=1))
    market.session("direct", (SHOP_PAGE_EVENT, "a"))
    market.session("elsewhere", (SHOP_LIST_EVENT, None), (SHOP_PAGE_EVENT, "other"))
    market.session("meets no vendor", (SHOP_LIST_EVENT, None))
    metric_cols = "total_sessions shop_list_sessions transactions cvr cvr2"
    expected_first_day = {
        "TS": (2, 1, 1, 0.5, 1.0),
        "TGx_Non_TG": (3, 2, 1, 0.3333, 0.5),
    }
    assert (
        collect_as_dict(
            market.run(conversion.cvr2_overall), "target_group", metric_cols
        )
        == expected_first_day
    )
    assert collect_as_dict(
        market.run(conversion.cvr2_per_day), "created_date target_group", metric_cols
    ) == {
        **{(day(0), scope): values for scope, values in expected_first_day.items()},
        (day(1), "TGx_Non_TG"): (1, 0, 0, 0.0, None),
    }


def test_kpi_by_segment_keeps_null_as_a_segment(market):
    for order_id, (tag, gmv) in enumerate([("New", 10.0), ("New", 30.0), (None, 7.0)]):
        market.order(
            order_id,
            dps_customer_tag=tag,
            gmv_local=gmv,
            cost=None if order_id else 3.0,
        )
    tags_df = market.run(breakdowns.kpi_by_segment).filter(
        "dimension = 'dps_customer_tag'"
    )
    assert collect_as_dict(
        tags_df, "segment", "tot_orders tot_gmv_local avg_profit_local"
    ) == {"New": (2, 40, 2.5), None: (1, 7, None)}


def test_conversion_subtotals_deduplicate_users_across_platforms(market):
    market.session("phone", (SHOP_PAGE_EVENT, "a"), (PURCHASE_EVENT, "a"), device="d")
    market.session("unknown", (SHOP_PAGE_EVENT, "a"), device="d", platform=None)
    market.session("untreated", (SHOP_PAGE_EVENT, "other"))
    platforms_df = market.run(breakdowns.cvr_by_segment).filter(
        "customer_status IS NULL"
    )
    assert collect_as_dict(platforms_df, "platform", "users cvr3") == {
        "iOS": (1, 1.0),
        "none": (1, 0.0),
        None: (1, 0.5),
    }


def test_vendors_are_ranked_by_absolute_adjusted_profit_change(market):
    for i, variant in enumerate(["Control", "Control", "Variation1"]):
        market.session(f"s{i}", (SHOP_PAGE_EVENT, "a"), variant=variant)
    for i in range(3):
        market.order(i, "b")
    market.order(3, "a")
    market.order(4, "a", "Variation1")
    assert collect_as_dict(
        market.run(breakdowns.top_vendor_movers),
        "mover_rank",
        "vendor_id profit_variant_adj profit_change",
    ) == {
        1: ("b", 0.0, -15.0),
        2: ("a", 10.0, 5.0),
    }


def test_cohort_uses_week_and_variant_of_first_order(market):
    market.order(1, perseus_client_id="loyal")
    market.order(2, perseus_client_id="loyal", variant="Variation1", when=at(days=6))
    market.order(3, perseus_client_id="once", when=at(days=5))
    cohorts = collect_as_dict(
        market.run(breakdowns.reorder_cohorts),
        "variant cohort_week week_offset",
        "active_devices retention",
    )
    assert cohorts == {
        ("Control", day(-1), 0): (2, 1.0),
        ("Control", day(-1), 1): (1, 0.5),
    }


def test_click_through_ignores_events_before_first_impression(market):
    events = [
        (SHOP_PAGE_EVENT, "a", 10),
        (SHOP_PAGE_EVENT, "b", 9),
        (PURCHASE_EVENT, "b", 11),
    ]
    session_id = market.session("s", *events, priced=False)["ga_dps_session_id"]
    for offset_seconds in (10, 10, 50):
        market.call(
            session_id,
            {"a": 1, "b": 1, "other": 1},
            when=at(seconds=offset_seconds),
            endpoint=LIST_PAGE_ENDPOINT,
        )
    market.call("never listed", {"a": 1})
    assert collect_as_dict(
        market.run(breakdowns.listing_click_through),
        "target_group",
        "impressions opened bought",
    ) == {
        "TG1": (1, 1, 0),
        "TG2": (1, 0, 1),
        "Non_TG": (1, 0, 0),
    }


def test_sequential_p_value_is_non_increasing_and_null_without_control(spark):
    counts = {
        "Control": [(100, 1000), (250, 2000)],
        "Variation1": [(150, 1000), (250, 2000)],
    }
    rows = [
        ("e", 1, variant, day(n), *pair, None)
        for variant in counts
        for n, pair in enumerate(counts[variant])
    ]
    cumulative_df = spark.createDataFrame(
        [*rows, ("e", 2, "Variation1", day(0), 5, 10, None)], CUMULATIVE_SCHEMA
    )
    variance = 0.125 * 0.875 * 2 / 1000
    prior_variance = 0.02**2
    likelihood_ratio = math.sqrt(variance / (variance + prior_variance)) * math.exp(
        prior_variance * 0.05**2 / (2 * variance * (variance + prior_variance))
    )
    assert collect_as_dict(
        compute_sequential_pvalues(cumulative_df),
        "experiment_id as_of_date",
        "sequential_p_value",
    ) == {
        **dict.fromkeys(
            [(1, day(0)), (1, day(1))], pytest.approx(1 / likelihood_ratio, abs=1e-4)
        ),
        (2, day(0)): None,
    }


def test_sequential_p_value_controls_false_positive_rate_under_daily_peeking(spark):
    cumulative_purchases = (
        np.random.default_rng(0).binomial(500, 0.2, (300, 2, 30)).cumsum(axis=2)
    )
    rows = [
        (
            "e",
            experiment_id,
            ("Control", "Variation1")[arm],
            day(n),
            int(purchases),
            500 * (n + 1),
            None,
        )
        for (experiment_id, arm, n), purchases in np.ndenumerate(cumulative_purchases)
    ]
    false_positives_df = compute_sequential_pvalues(
        spark.createDataFrame(rows, CUMULATIVE_SCHEMA)
    ).filter("sequential_p_value < 0.05")
    assert false_positives_df.select("experiment_id").distinct().count() <= 0.05 * 300
