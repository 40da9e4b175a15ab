from feelift.queries import breakdowns, conversion
from feelift.terms import (
    CHECKOUT_EVENT,
    PURCHASE_EVENT,
    SHOP_LIST_EVENT,
    SHOP_PAGE_EVENT,
)
from tests.marketplace import at, collect_as_dict, day, make_point


def make_purchase_events(vendor):
    return (SHOP_PAGE_EVENT, vendor), (CHECKOUT_EVENT, vendor), (PURCHASE_EVENT, vendor)


def test_treatment_scope_includes_treated_session_purchases_from_other_vendors(market):
    market.session(
        "switcher",
        (SHOP_LIST_EVENT, None),
        (SHOP_PAGE_EVENT, "a"),
        *make_purchase_events("other")
    )
    market.session("outsider", (SHOP_LIST_EVENT, None), (SHOP_PAGE_EVENT, "other"))
    market.session("direct", (SHOP_PAGE_EVENT, "a"))
    market.session("browser", (SHOP_LIST_EVENT, None))
    assert collect_as_dict(
        market.run(conversion.cvr_overall),
        "target_group",
        "total_sessions transactions cvr3 cvr2",
    ) == {
        "TG1": (2, 0, 0.0, None),
        "Non_TG": (2, 1, 0.5, None),
        "TS": (2, 1, 0.5, 1.0),
        "TGx_Non_TG": (3, 1, 0.3333, 0.5),
    }


def test_checkout_conversion_requires_same_target_group_and_day(market):
    market.session("whole", *make_purchase_events("a"))
    market.session("two groups", (CHECKOUT_EVENT, "a"), (PURCHASE_EVENT, "b"))
    market.session("two days", (CHECKOUT_EVENT, "a"))
    market.session("two days", (PURCHASE_EVENT, "a"), when=at(days=1))
    market.session("two rows", (CHECKOUT_EVENT, "a"))
    market.session("two rows", (PURCHASE_EVENT, "a"), device="second device")
    metric_cols = "checkout_sessions checkout_transaction_sessions users mcvr4"
    assert collect_as_dict(
        market.run(conversion.cvr3_overall), "target_group", metric_cols
    )["TS"] == (4, 2, 5, 0.5)


def test_multi_day_session_counts_once_per_day_and_once_overall(market):
    for offset in (0, 2):
        market.session("s", *make_purchase_events("a"), when=at(days=offset))
    tables = market.tables()
    assert (
        collect_as_dict(tables.cvr_overall, "target_group", "total_sessions")["TS"] == 1
    )
    daily_sessions = collect_as_dict(
        tables.cvr_per_day.filter("target_group = 'TS'"),
        "created_date",
        "total_sessions",
    )
    assert daily_sessions == {day(0): 1, day(2): 1}
    cumulative_transactions = collect_as_dict(
        market.run(breakdowns.cumulative_conversion), "as_of_date", "transactions"
    )
    assert [cumulative_transactions[day(offset)] for offset in (-1, 0, 1, 2, 34)] == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_events_with_null_session_id_count_users_only_in_own_target_group(market):
    market.session(None, *make_purchase_events("a"))
    assert collect_as_dict(
        market.run(conversion.cvr3_overall), "target_group", "total_sessions users cvr3"
    ) == {"TG1": (0, 1, None)}


def test_cvr_by_location_excludes_sessions_tagged_with_zone_but_not_located_in_it(
    market,
):
    market.session("inside", *make_purchase_events("a"))
    market.session(
        "neighbour", (SHOP_PAGE_EVENT, "a"), ga_location=make_point(1.5, 0.5)
    )
    market.session("unplaced", (SHOP_PAGE_EVENT, "a"), ga_location=None)
    assert collect_as_dict(
        market.run(conversion.cvr_by_location), "target_group", "total_sessions cvr3"
    )["TG1"] == (1, 1.0)


def test_ordered_funnel_requires_chronological_steps_and_allows_ties(market):
    market.session(
        "at once",
        (SHOP_PAGE_EVENT, "a", 5),
        (CHECKOUT_EVENT, "a", 5),
        (PURCHASE_EVENT, "a", 5),
    )
    market.session(
        "early buy",
        (SHOP_PAGE_EVENT, "a", 0),
        (PURCHASE_EVENT, "a", 1),
        (CHECKOUT_EVENT, "a", 2),
        (PURCHASE_EVENT, "a", 8.5),
    )
    market.session(
        "backwards",
        (CHECKOUT_EVENT, "a", 0),
        (SHOP_PAGE_EVENT, "a", 1),
        (PURCHASE_EVENT, "a", 2),
    )
    market.session("no page", (CHECKOUT_EVENT, "a"), (PURCHASE_EVENT, "a"))
    metric_cols = "page_visits checkout_visits purchase_visits median_seconds"
    assert collect_as_dict(
        market.run(breakdowns.ordered_funnel), "target_group", metric_cols
    ) == {"TG1": (3, 2, 2, 4.25)}
