from collections import Counter

from feelift.operators.sessions import MAX_EVENTS_COMPARED
from feelift.queries import audits, sessions
from feelift.terms import (
    CHECKOUT_EVENT,
    PURCHASE_EVENT,
    SHOP_LIST_EVENT,
    SHOP_PAGE_EVENT,
)
from tests.marketplace import at, make_box, collect_as_dict, zone
from tests.metrics import rows_moved


def test_last_price_keeps_latest_even_if_null_and_breaks_ties_by_highest_scheme_id(
    market,
):
    market.call("late null", {"a": 10})
    market.call("late null", {"a": None}, when=at(seconds=1))
    for scheme_id in (12, None, 11):
        market.call("tie", {"a": scheme_id})
    market.call("left the zone", {"a": 10})
    market.call("left the zone", {"a": 11}, when=at(seconds=1), place=(5.0, 5.0))
    market.call(None, {"a": 10})
    assert collect_as_dict(
        market.run(sessions.last_price_seen), "dps_session_id", "scheme_id"
    ) == {
        "late null": None,
        "tie": 12,
        "left the zone": 10,
    }


def test_pricing_log_deduplicates_repeated_calls_and_overlapping_zones(market):
    market.zones.append(zone(1, make_box(0, 0, 2, 2)))
    for country in ("zz", "ZZ"):
        market.call("s", {"a": 10, "unlisted": 10}, country_code=country)
    assert collect_as_dict(
        market.run(sessions.pricing_log_rows), "vendor_code", "scheme_id"
    ) == {"a": 10}


def test_keeps_sessions_without_events_and_drops_sessions_with_only_other_verticals(
    market,
):
    market.session("empty")
    market.session("null")["events"] = None
    market.session("pets", (SHOP_PAGE_EVENT, "a"))["events"][0][
        "vertical_type"
    ] = "pets"
    assert collect_as_dict(
        market.run(sessions.session_events),
        "events_ga_session_id",
        "target_group ga_location",
    ) == {
        "empty": ("Unknown", "POINT(0.25 0.25)"),
        "null": ("Unknown", "POINT(0.25 0.25)"),
    }
    assert set(
        collect_as_dict(market.tables().exposures, "perseus_client_id", "variant")
    ) == {"device-empty", "device-null"}


def test_last_price_from_different_date_drops_only_target_group_event(market):
    session = market.session(
        "s",
        (SHOP_LIST_EVENT, None),
        (SHOP_PAGE_EVENT, "a"),
        (SHOP_PAGE_EVENT, "b"),
        (SHOP_PAGE_EVENT, "other"),
    )
    market.call(session["ga_dps_session_id"], {"a": 10, "other": 90}, when=at(days=1))
    scheme_by_group = collect_as_dict(
        market.run(sessions.clean_sessions), "target_group", "scheme_id"
    )
    assert scheme_by_group == {"Unknown": None, "TG2": 20, "Non_TG": None}


def test_session_tags_apply_to_all_events_and_are_null_without_session_id_or_vendor(
    market,
):
    market.session(
        "treated",
        (SHOP_LIST_EVENT, None),
        (SHOP_PAGE_EVENT, "other"),
        (PURCHASE_EVENT, "a"),
        (CHECKOUT_EVENT, "a"),
    )
    market.session("untreated", (SHOP_PAGE_EVENT, "other"))
    market.session("browsing", (SHOP_LIST_EVENT, None))
    market.session(None, (SHOP_PAGE_EVENT, "a"))
    tag_cols = (
        "all_events_per_ga_session all_tgs_per_ga_session session_in_treatment_flag"
    )
    enriched_df = market.run(sessions.enriched_sessions).filter(
        f"event_action != '{CHECKOUT_EVENT}'"
    )
    assert collect_as_dict(
        enriched_df, "events_ga_session_id target_group", tag_cols
    ) == {
        ("treated", "Unknown"): (SHOP_LIST_EVENT, "Non_TG, TG1", "Y"),
        ("treated", "Non_TG"): (SHOP_PAGE_EVENT, "Non_TG, TG1", "Y"),
        ("treated", "TG1"): (f"{CHECKOUT_EVENT}, {PURCHASE_EVENT}", "Non_TG, TG1", "Y"),
        ("untreated", "Non_TG"): (SHOP_PAGE_EVENT, "Non_TG", "N"),
        ("browsing", "Unknown"): (SHOP_LIST_EVENT, None, None),
        (None, "TG1"): (None, None, None),
    }


def test_scheme_switches_are_counted_within_and_across_time_buckets(market):
    for seconds, scheme_id in [
        (0, 11),
        (0, 10),
        (0, 10),
        (1, 10),
        (15, 10),
        (16, None),
        (3600, 12),
    ]:
        market.call("s", {"a": scheme_id, "b": 20}, when=at(seconds=seconds))
    summary_cols = "quotes scheme_count switches first_scheme_id last_scheme_id"
    assert collect_as_dict(
        market.run(audits.scheme_switches), "vendor_code", summary_cols
    ) == {"a": (5, 3, 3, 10, 12)}


def test_deduplicates_events_without_shuffling_unique_sessions(spark, market):
    for i in range(50):
        market.session(f"s{i}", *[(SHOP_PAGE_EVENT, "a")] * 40)
    market.session(
        "within its list",
        (SHOP_PAGE_EVENT, "a", 0),
        (CHECKOUT_EVENT, "a", 0),
        (SHOP_PAGE_EVENT, "a", 0),
    )
    market.session(
        "long list", *[(SHOP_PAGE_EVENT, "a", 0)] * (MAX_EVENTS_COMPARED + 1)
    )
    market.session("zone twice", (SHOP_PAGE_EVENT, "a"), zones=(1, 1))
    market.session("empty events")["events"] = [None, {}]
    for session_id in ("two rows", None):
        market.session(session_id, (SHOP_PAGE_EVENT, "a"))
        market.session(session_id, (SHOP_PAGE_EVENT, "a"), (CHECKOUT_EVENT, "a"))
    market.rows["experiment_setups"] += [
        row | {"test_name": "renamed"} for row in market.rows["experiment_setups"]
    ]
    tables = market.tables()
    with rows_moved(spark) as row_metrics:
        event_counts = Counter(tables.session_events.collect())
    assert (
        event_counts == dict.fromkeys(tables.events.collect(), 1)
        and len(event_counts) == 2009
    )
    assert row_metrics["shuffled"] < 200
