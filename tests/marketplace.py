"""Builder for a minimal marketplace dataset; tests add only the rows they need. All names and IDs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feelift import ExperimentConfig, ExperimentTables
from feelift.sources.schemas import SCHEMAS

ENTITY_ID = "AA_ZZ"
EXPERIMENT_ID = 1
START_TIME = datetime(2022, 5, 10, 12, tzinfo=timezone.utc)
VARIANTS = ("Control", "Variation1", "Variation2")
POINT_IN_ZONE = (0.25, 0.25)

# Vendor "a" is in TG1 and "b" in TG2; "other" is in no group.
SCHEME_IDS = {
    "a": dict(zip(VARIANTS, (10, 11, 12))),
    "b": dict(zip(VARIANTS, (20, 21, 20))),
    "other": dict.fromkeys(VARIANTS, 90),
}


def at(days: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return START_TIME + timedelta(days=days, minutes=minutes, seconds=seconds)


def day(offset: int) -> date:
    return at(days=offset).date()


def make_point(lon: float | None, lat: float | None) -> dict:
    return {"lon": lon, "lat": lat}


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [make_point(*map(float, vertex)) for vertex in (*vertices, vertices[0])]


def make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring((west, south), (east, south), (east, north), (west, north))


def zone(zone_id: int, *rings: list[dict], active: bool | None = True) -> dict:
    return {
        "id": zone_id,
        "name": f"zone {zone_id}",
        "is_active": active,
        "shape": list(rings) or None,
    }


def make_setup_row(
    group_id: int, vendors: list | None, schemes: dict[str, int], **overrides
) -> dict:
    return {
        "test_id": EXPERIMENT_ID,
        "entity_id": ENTITY_ID,
        "country_code": "zz",
        "test_name": "trial",
        "vendor_group_id": group_id,
        "matching_vendor_ids": vendors,
        "zone_ids": [1],
        "variations": [
            {"variant": variant, "scheme_id": scheme_id, "share": 0.3}
            for variant, scheme_id in schemes.items()
        ],
    } | overrides


def write_source_parquet(path: Path, name: str, rows: list[dict]) -> None:
    """Write a source table's rows to a single Parquet file. Missing fields are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def collect_as_dict(df: DataFrame, key_columns: str, value_columns: str) -> dict:
    """Collect a DataFrame into a dict. Multiple space-separated column names produce tuple keys or values."""

    def get_values(row, columns: str):
        values = tuple(row[column] for column in columns.split())
        return values if len(values) > 1 else values[0]

    rows = df.collect()
    result = {
        get_values(row, key_columns): get_values(row, value_columns) for row in rows
    }
    assert len(result) == len(rows), f"{key_columns} is not a key"
    return result


class MarketplaceBuilder:
    """Build source tables for a test. Rows added with default values pass all analysis filters."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self.zones = [zone(1, make_box(0, 0, 1, 1), make_box(0.5, 0.5, 0.75, 0.75))]
        city = {"id": 1, "name": "city", "is_active": True, "zones": self.zones}
        self.platforms = [{"entity_id": ENTITY_ID}]
        self.rows["countries"] = [
            {"country_code": "zz", "platforms": self.platforms, "cities": [city]}
        ]
        self.rows["entities"] = [
            {
                "country_iso": "ZZ",
                "country_name": "Zed",
                "region": "Asia",
                "platforms": self.platforms,
            }
        ]
        self.rows["experiment_setups"] = [
            make_setup_row(5, ["a"], SCHEME_IDS["a"]),
            make_setup_row(9, ["b"], SCHEME_IDS["b"]),
        ]
        self.rows["vendor_directory"] = [
            {
                "vendor_code": vendor,
                "entity_id": ENTITY_ID,
                "vertical_type": "groceries",
            }
            for vendor in SCHEME_IDS
        ]

    def order(
        self,
        order_id: int,
        vendor: str = "a",
        variant: str = "Control",
        when: datetime = START_TIME,
        place: tuple = POINT_IN_ZONE,
        cost: float | None = 3.0,
        finance: dict | None = None,
        details: dict | None = None,
        **overrides,
    ) -> dict:
        """Add an order with its finance and delivery records. The defaults give a revenue of 8 and a profit of 5."""
        row = {
            "order_id": order_id,
            "entity_id": ENTITY_ID,
            "platform_order_code": f"code-{order_id}",
            "created_date": when.date(),
            "order_placed_at": when,
            "country_code": "zz",
            "zone_id": 1,
            "variant": variant,
            "experiment_id": EXPERIMENT_ID,
            "perseus_client_id": f"device-{order_id}",
            "scheme_id": SCHEME_IDS.get(vendor, {}).get(variant),
            "vendor_id": vendor,
            "vertical_type": "groceries",
            "vendor_vertical_parent": "shop",
            "delivery_status": "completed",
            "exchange_rate": 2.0,
            "delivery_fee_local": 1.5,
            "dps_delivery_fee_local": 2.0,
            "dps_delivery_fee_eur": 1.0,
            "dps_minimum_order_value_local": 10.0,
            "dps_surge_fee_local": 0.0,
            "service_fee": 1.0,
            "gmv_local": 23.0,
            "gfv_local": 20.0,
            "commission_local": 5.0,
            "commission_eur": 2.5,
            "commission_base_local": 20.0,
            "joker_vendor_fee_local": 0.0,
            "joker_vendor_fee_eur": 0.0,
            "is_delivery_fee_covered_by_discount": False,
            "is_delivery_fee_covered_by_voucher": False,
        } | overrides
        entity_id = row["entity_id"]
        order_code = row["platform_order_code"]
        created_date = row["created_date"]
        self.rows["session_orders"].append(row)
        location = dict(zip(("longitude", "latitude"), place))
        self.rows["warehouse_orders"].append(
            {
                "order_id": order_code,
                "global_entity_id": entity_id,
                "delivery_location": location,
                "value": finance,
            }
        )
        if details is not None:
            record = {
                "uuid": f"{entity_id}-{order_code}",
                "global_entity_id": entity_id,
                "code": order_code,
            }
            self.rows["order_details"].append(
                record | {"created_date_utc": created_date} | details
            )
        self.link(order_id, order_code, created_date, entity_id)
        if cost is not None:
            self.leg(order_id, cost, created_date, entity_id)
        return row

    def link(
        self,
        order_id: int,
        order_code: str | None,
        created_date: date,
        entity_id: str = ENTITY_ID,
    ) -> None:
        self.rows["logistics_orders"].append(
            {
                "order_id": order_id,
                "entity": {"id": entity_id},
                "platform_order_code": order_code,
                "created_date": created_date,
            }
        )

    def leg(
        self,
        order_id: int,
        cost: float | None,
        created_date: date,
        entity_id: str = ENTITY_ID,
    ) -> None:
        costs = {"costs": cost, "costs_eur": cost and cost / 2}
        self.rows["delivery_timings"].append(
            {
                "order_id": order_id,
                "entity_id": entity_id,
                "created_date": created_date,
                **costs,
            }
        )

    def call(
        self,
        session: str | None,
        schemes: dict[str, int | None],
        variant: str = "Control",
        when: datetime = START_TIME,
        place: tuple = POINT_IN_ZONE,
        device: str | None = "device",
        **overrides,
    ) -> dict:
        """Add a pricing log entry with the given price scheme for each vendor."""
        row = {
            "entity_id": ENTITY_ID,
            "country_code": "zz",
            "endpoint": "SingleFee",
            "created_date": when.date(),
            "created_at": when,
            "vendors": [
                {
                    "id": vendor,
                    "vertical_parent": "shop",
                    "meta_data": {
                        "vendor_price_scheme_type": "Manual",
                        "scheme_id": scheme_id,
                    },
                }
                for vendor, scheme_id in schemes.items()
            ],
            "customer": {
                "user_id": device,
                "location": make_point(*place),
                "session": {"id": session, "timestamp": when},
                "experiments": [{"id": EXPERIMENT_ID, "variant": variant}],
            },
        } | overrides
        self.rows["pricing_logs"].append(row)
        return row

    def session(
        self,
        name: str | None,
        *events: tuple,
        variant: str = "Control",
        device: str | None = None,
        when: datetime = START_TIME,
        zones: tuple = (1,),
        priced: bool = True,
        **overrides,
    ) -> dict:
        """Add an app session of ``(action, vendor)`` events a second apart, or ``(action, vendor, offset_seconds)``."""
        device = device or f"device-{name}"
        pricing_session_id = f"pricing-{name}-{when.date()}-{variant}"
        timed_events = [
            (*event, offset_seconds)[:3] for offset_seconds, event in enumerate(events)
        ]
        row = {
            "events_ga_session_id": name,
            "created_date": when.date(),
            "entity_id": ENTITY_ID,
            "country_code": "zz",
            "platform": "iOS",
            "fullvisitor_id": f"cookie-{device}",
            "ga_dps_session_id": pricing_session_id,
            "ga_location": make_point(*POINT_IN_ZONE),
            "sessions": {
                "dps_session_timestamp": when,
                "perseus_client_id": device,
                "variant": variant,
                "experiment_id": EXPERIMENT_ID,
                "vertical_parent": "shop",
                "customer_status": "New",
            },
            "events": [
                {
                    "event_action": action,
                    "vendor_code": vendor,
                    "vertical_type": None if vendor is None else "groceries",
                    "event_time": when + timedelta(seconds=offset_seconds),
                }
                for action, vendor, offset_seconds in timed_events
            ],
            "dps_zone": [
                {"id": zone_id, "name": f"zone {zone_id}"} for zone_id in zones
            ],
        } | overrides
        self.rows["app_sessions"].append(row)
        if priced:
            schemes = {
                vendor: SCHEME_IDS[vendor][variant]
                for _, vendor, _ in timed_events
                if vendor
            }
            self.call(pricing_session_id, schemes, variant, when, device=device)
        return row

    def save(self) -> str:
        for name, rows in self.rows.items():
            write_source_parquet(self.folder / f"{name}.parquet", name, rows)
        return str(self.folder)

    def tables(self, **config) -> ExperimentTables:
        return ExperimentTables.read(
            self.spark, self.save(), ExperimentConfig(**config)
        )

    def run(self, query, *args) -> DataFrame:
        return query(self.spark, self.save(), *args)
