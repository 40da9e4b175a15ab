"""Generate a random marketplace dataset that is far dirtier than real data. All values are synthetic.

IDs are sampled from small sets to force key collisions, points lie on a coarse grid so that many
fall on zone boundaries, and every nullable source field is occasionally null.
"""

from __future__ import annotations

import copy
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from feelift.terms import (
    CHECKOUT_EVENT,
    PURCHASE_EVENT,
    SHOP_LIST_EVENT,
    SHOP_PAGE_EVENT,
)
from tests.marketplace import (
    ENTITY_ID,
    VARIANTS,
    MarketplaceBuilder,
    at,
    make_box,
    day,
    make_point,
    ring,
    make_setup_row,
    zone,
)

# The last two sort differently by code point than by UTF-16 code unit.
VENDORS = [
    "a",
    "b",
    "other",
    "",
    "A",
    *(f"v{i}" for i in range(10)),
    "～",
    "\U0001f6d2",
]
ENTITIES = [ENTITY_ID, "BB_ZZ", "CC_ZZ", "DNX_ZZ"]

NON_NULLABLE_COLUMNS = {
    "pricing_logs": {"created_at", "created_date", "entity_id"},
    "app_sessions": {"created_date", "entity_id"},
    "session_orders": {"created_date", "entity_id", "order_id", "order_placed_at"},
    "warehouse_orders": {"global_entity_id", "order_id"},
    "order_details": {"code", "created_date_utc", "global_entity_id", "uuid"},
    "order_subscriptions": {"created_date_utc", "uuid"},
    "logistics_orders": {"created_date", "order_id"},
    "delivery_timings": {"created_date", "entity_id", "order_id"},
}


class _DirtyDataGenerator(Random):
    def mostly(self, default, *alternatives):
        return default if self.random() < 0.9 else self.choice(alternatives)

    def money(self, max_amount: float) -> float:
        return round(self.uniform(0, max_amount), 2)

    def place(self) -> tuple[float, float]:
        return self.randint(0, 17) / 16, self.randint(0, 17) / 16

    def damaged(self, value):
        if self.random() < 0.02:
            return None
        if isinstance(value, dict):
            return {name: self.damaged(field) for name, field in value.items()}
        if isinstance(value, list):
            return [
                self.damaged(item)
                for item in self.mostly(value, [], value + value[:1], value[::-1])
            ]
        return value


def _get_scheme_id(vendor: str, variant: str) -> int:
    return 100 * VENDORS.index(vendor) + (
        VARIANTS.index(variant) if variant in VARIANTS else 9
    )


def _add_setups(market: MarketplaceBuilder) -> None:
    market.platforms += [{"entity_id": "DNX_ZZ"}, {"entity_id": None}, None]
    market.rows["countries"][0]["platforms"] = [
        *({"entity_id": entity_id} for entity_id in ENTITIES),
        None,
    ]
    market.rows["countries"] += [
        {
            "country_code": "yy",
            "platforms": [{"entity_id": ENTITY_ID}],
            "cities": [None],
        }
    ]
    market.rows["entities"] += [
        {
            "country_iso": "YY",
            "region": "Africa",
            "platforms": [{"entity_id": "BB_ZZ"}, {"entity_id": "CC_ZZ"}],
        },
        {"country_iso": "XX", "region": None, "platforms": [{"entity_id": "CC_ZZ"}]},
    ]
    market.zones += [
        zone(
            2,
            ring((0.5, -0.25), (1.25, 0.5), (0.5, 1.25), (-0.25, 0.5)),
            make_box(0, 0.25, 0.25, 0.5),
        ),
        zone(2, ring((0, 0), (1, 0), (0.25, 0.25), (0, 1))),
        zone(3, make_box(0, 0, 2, 2), active=None),
        zone(4),
        zone(None, make_box(0, 0, 1, 1)),
        None,
    ]
    market.rows["vendor_directory"] = [
        {
            "vendor_code": vendor,
            "entity_id": entity_id,
            "vertical_type": "pets" if vendor == "v3" else "groceries",
        }
        for vendor in VENDORS
        for entity_id in ENTITIES
        if vendor != "v4"
    ]

    def make_group(vendor: str, *extra_vendors: str | None, **overrides) -> dict:
        schemes = {variant: _get_scheme_id(vendor, variant) for variant in VARIANTS}
        zone_ids = [1, 2, 2, 3, 4, None]
        return make_setup_row(
            3 * VENDORS.index(vendor),
            [vendor, *extra_vendors],
            schemes,
            zone_ids=zone_ids,
            **overrides,
        )

    group_with_duplicates = make_group("b", "a", "a", None)
    group_with_duplicates["variations"] += [
        *make_group("a")["variations"][:2],
        None,
        {"variant": "Control", "share": 0.5},
    ]
    market.rows["experiment_setups"] = [
        *(
            make_group(vendor)
            for vendor in VENDORS
            if vendor not in ("b", "other", "A")
        ),
        make_group("a"),
        group_with_duplicates,
        make_setup_row(1, [None], {"Control": 1}),
        make_setup_row(2, None, {}, zone_ids=None, variations=None),
        make_group("b", test_id=2),
        *(make_group("a", entity_id=entity_id) for entity_id in ENTITIES[1:]),
        make_group("a", entity_id="BB_ZZ", test_name="renamed"),
    ]


def _add_order(
    market: MarketplaceBuilder,
    rng: _DirtyDataGenerator,
    session: dict,
    vendor: str,
    common_fields: dict,
) -> str:
    pricing_session = session["sessions"]
    order_id = len(market.rows["warehouse_orders"])
    variant = pricing_session["variant"]
    session_time = pricing_session["dps_session_timestamp"]
    fee = 0.25 * rng.randint(-1, 6) + 0.5 * VARIANTS.count(variant) * (
        _get_scheme_id(vendor, variant) % 10
    )
    small_order_fee = rng.choice([None, None, rng.money(3)])
    order = market.order(
        order_id,
        vendor,
        variant,
        session_time + (at(minutes=rng.choice([0, 1, 30, 30.5, 31])) - at()),
        rng.place(),
        cost=rng.mostly(rng.money(6), None),
        finance={
            "delivery_fee_local": fee + 0.01,
            "gbv_local": 20.0,
            "mov_customer_fee_local": small_order_fee,
        },
        details=rng.choice(
            [
                None,
                {
                    "delivery_fee_local": fee,
                    "delivery_fee_original_local": rng.money(3),
                },
            ]
        ),
        experiment_id=pricing_session["experiment_id"],
        perseus_client_id=pricing_session["perseus_client_id"],
        dps_sessionid=session["ga_dps_session_id"],
        dps_customer_tag=pricing_session["customer_status"],
        zone_id=rng.mostly(rng.randint(1, 2), 3, 4, 5),
        scheme_id=rng.mostly(_get_scheme_id(vendor, variant), 7),
        delivery_status=rng.mostly("completed", "completed", "cancelled"),
        exchange_rate=rng.mostly(1.25, 0.0),
        dps_delivery_fee_local=fee,
        gmv_local=rng.money(40),
        gfv_local=rng.mostly(rng.money(25), 10.0),
        commission_local=rng.money(6),
        commission_base_local=rng.choice([0.0, 8.0, 16.0, -8.0, 21.3]),
        is_delivery_fee_covered_by_voucher=rng.mostly(False, True, None),
        is_delivery_fee_covered_by_discount=rng.mostly(False, True, None),
        delivery_distance_m=float(rng.randint(100, 5000)),
        dps_travel_time=rng.money(20),
        dps_mean_delay=rng.money(9),
        **common_fields,
    )
    entity_id = order["entity_id"]
    order_code = order["platform_order_code"]
    created_date = order["created_date"]
    market.rows["order_subscriptions"].append(
        {
            "uuid": f"{entity_id}-{order_code}",
            "created_date_utc": rng.mostly(created_date, day(0)),
            "is_free_delivery_subscription_order": rng.random() < 0.5,
        }
    )
    if rng.random() < 0.2:
        market.leg(order_id, -rng.money(1), day(rng.choice([0, 12, 25, 40])), entity_id)
    if rng.random() < 0.05:
        market.link(
            order_id, f"{order_code}-again", day(rng.choice([0, 12, 25])), entity_id
        )
    if rng.random() < 0.05:
        market.rows["session_orders"].append(
            order | {"variant": rng.choice(VARIANTS), "gmv_local": 9.99}
        )
    return order_code


def _add_visit(market: MarketplaceBuilder, rng: _DirtyDataGenerator) -> None:
    user_index = rng.randrange(240)
    device = rng.mostly(f"d{user_index}", "crawler", "", f"d{user_index + 1}")
    variant = rng.mostly(VARIANTS[user_index % 3], *VARIANTS, "Original", "control")
    session_time = at(
        days=rng.choice([-2, -1, 0, 1, 8, 14, 21, 22, 34, 35]),
        minutes=rng.choice([0, 29, 60, 719]),
    )
    common_fields = {
        "entity_id": rng.choices(ENTITIES, [15, 3, 1, 1])[0],
        "country_code": rng.mostly("zz", "zz", "ZZ"),
    }
    test_id = rng.mostly(1, 2, 3)
    pricing_session_id = rng.mostly(f"p{rng.random()}", "endless")

    events = [(SHOP_LIST_EVENT, None, 0)][: rng.mostly(1, 0)]
    purchases = []
    for vendor in rng.choices(VENDORS, [12, 6, 6, *[1] * 14], k=rng.randint(0, 3)):
        for action in (SHOP_PAGE_EVENT, CHECKOUT_EVENT, PURCHASE_EVENT)[
            : rng.choice([1, 2, 3, 3])
        ]:
            action = rng.mostly(
                action, action, "checkout.failed", "transaction.failed", ""
            )
            events.append(
                (
                    action,
                    rng.mostly(vendor, vendor, None),
                    rng.mostly(len(events) * 1.5, 0, 3, 99.25),
                )
            )
            purchases += [(len(events) - 1, vendor)] * (action == PURCHASE_EVENT)
        for offset_seconds in rng.choices([0, 0, 4, 11, 60, 1800], k=rng.randint(1, 3)):
            schemes = {
                priced_vendor: rng.mostly(
                    _get_scheme_id(priced_vendor, variant), 7, None
                )
                for priced_vendor in (vendor, "b")
            }
            call_time = session_time + (at(seconds=offset_seconds) - at())
            pricing_log = market.call(
                pricing_session_id,
                schemes,
                variant,
                call_time,
                rng.place(),
                device,
                **common_fields,
            )
            pricing_log["endpoint"] = "MultipleFee" if len(schemes) > 1 else "SingleFee"
            pricing_log["customer"]["experiments"] = [
                {"id": test_id, "variant": variant},
                {"id": rng.randint(1, 4), "variant": rng.choice(VARIANTS)},
            ]

    session = market.session(
        rng.mostly(f"s{rng.randrange(3000)}", "shared", ""),
        *events,
        variant=variant,
        when=session_time,
        zones=rng.choice([(1,), (1,), (2,), (1, 2), (2, 5), (5, 3, 1)]),
        priced=False,
        ga_dps_session_id=pricing_session_id,
        ga_location=make_point(*rng.place()),
        fullvisitor_id=(
            f"c{rng.random()}" if device in ("crawler", "") else f"d{user_index}"
        ),
        platform=rng.choice(
            ["iOS", "Web", "none", "TV" if variant == "Variation1" else "Web"]
        ),
        has_transaction=bool(purchases),
        **common_fields,
    )
    customer_status = rng.choice(["New", "Existing"])
    session["sessions"] |= {
        "perseus_client_id": device,
        "experiment_id": test_id,
        "customer_status": customer_status,
    }
    for event_index, vendor in purchases:
        order_code = _add_order(market, rng, session, vendor, common_fields)
        session["events"][event_index]["transaction_id"] = rng.mostly(
            order_code, "never booked"
        )


def generate_dirty_marketplace(
    spark: SparkSession, output_dir: Path, seed: int, num_visits: int = 1500
) -> MarketplaceBuilder:
    market = MarketplaceBuilder(spark, output_dir)
    rng = _DirtyDataGenerator(seed)
    _add_setups(market)
    for _ in range(num_visits):
        _add_visit(market, rng)
    for table_name, required_columns in NON_NULLABLE_COLUMNS.items():
        rows = [
            {
                column: value if column in required_columns else rng.damaged(value)
                for column, value in row.items()
            }
            for row in market.rows[table_name]
        ]
        rows += copy.deepcopy(rng.sample(rows, len(rows) // 20))
        rng.shuffle(rows)
        market.rows[table_name] = rows
    return market
