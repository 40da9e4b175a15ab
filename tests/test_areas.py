"""Tests for multipolygons and WKT parsing and serialization. All WKT is synthetic, and some is deliberately malformed."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from feelift import ExperimentTables, RawSources
from feelift.cli import main
from feelift.functions.wkt import parse_wkt_polygons, polygons_to_wkt
from feelift.queries.setup import multipart_area_import
from feelift.sources.schemas import POLYGON
from feelift.sources.validation import validate_schemas
from tests.marketplace import (
    ENTITY_ID,
    SCHEME_IDS,
    make_box,
    collect_as_dict,
    ring,
    make_setup_row,
    zone,
)
from tests.test_spatial import holds

TRIANGLE = ring((0, 0), (1, 0), (0, 1))


def parse_areas(spark, wkt_strings, strict=True) -> list:
    df = spark.createDataFrame([(wkt,) for wkt in wkt_strings], "text string")
    return df.select(parse_wkt_polygons(col("text"), strict)).toArrow()[0].to_pylist()


def test_parses_warehouse_wkt_dialects(spark):
    expected = {
        "POLYGON((0 0,1 0,0 1,0 0))": [[TRIANGLE]],
        " srid=4326; Polygon Z (\n( 0 -0. 9 , +1.0\t0 9, .0 10e-1 9, 0 0 9 ) ) ": [
            [TRIANGLE]
        ],
        "MULTIPOLYGON M (((0 0 5, 1 0 5, 0 1 5, 0 0 5)), EMPTY, ((0 0, 1 0, 0 1, 0 0), (0 0, 1 0, 0 1, 0 0)))": [
            [TRIANGLE],
            [TRIANGLE, TRIANGLE],
        ],
        "GEOMETRYCOLLECTION (POLYGON EMPTY, MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0))))": [
            [TRIANGLE]
        ],
        **dict.fromkeys(
            ["POLYGON EMPTY", "MULTIPOLYGON ZM EMPTY", "MULTIPOLYGON (EMPTY)"], []
        ),
        "GEOMETRYCOLLECTION EMPTY": [],
        None: None,
    }
    assert parse_areas(spark, expected) == list(expected.values())


def test_invalid_wkt_raises_in_strict_mode_and_is_null_otherwise(spark):
    invalid_wkt = [
        "",
        "POINT(1 2)",
        "POLYGON((0 0, 1 0)",
        "POLYGON((0 0, 1))",
        "MULTIPOLYGON((0 0, 1 1))",
        "POLYGON((a b))",
    ]
    assert parse_areas(spark, invalid_wkt, strict=False) == [None] * len(invalid_wkt)
    with pytest.raises(Exception, match="not an area in well-known text: POINT"):
        parse_areas(spark, invalid_wkt[1:2])


def test_wkt_round_trip_preserves_arbitrary_coordinates_and_long_rings(spark):
    rng = Random(2)
    long_ring = ring(
        *(
            (rng.uniform(-180, 180), rng.uniform(-1, 1) * 10.0 ** -rng.randrange(20))
            for _ in range(20_000)
        )
    )
    areas = [[[TRIANGLE]], [[long_ring, TRIANGLE], [TRIANGLE], [[]]], [[[]]], [], None]
    df = spark.createDataFrame([(area,) for area in areas], f"parts array<{POLYGON}>")
    wkts = df.select(polygons_to_wkt(col("parts")))
    wkts = [row[0] for row in wkts.collect()]
    assert wkts[0] == "POLYGON ((0.0 0.0, 1.0 0.0, 0.0 1.0, 0.0 0.0))" and wkts[
        1
    ].startswith("MULTIPOLYGON (((")
    assert parse_areas(spark, wkts) == areas


def test_imported_multipolygon_zone_matches_orders_in_both_parts(
    spark, market, tmp_path
):
    zone_wkt = "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1)), ((7 0, 9 0, 9 2, 7 2, 7 0)))"
    cities_schema_template = "array<struct<id long, name string, is_active boolean, zones array<struct<{}>>>>"
    export_df = spark.createDataFrame(
        [
            (
                "zz",
                [(ENTITY_ID,)],
                [
                    (
                        1,
                        "city",
                        True,
                        [(1, "isles", True, zone_wkt), (2, "blank", True, None), None],
                    ),
                    None,
                ],
            )
        ],
        "country_code string, platforms array<struct<entity_id string>>, cities "
        + cities_schema_template.format(
            "id long, name string, is_active boolean, shape string"
        ),
    )
    export_df.write.parquet(f"{tmp_path}/export")
    main(["import-maps", f"{tmp_path}/export", "--data", f"{tmp_path}/imported"], spark)
    imported_sources = RawSources(spark, f"{tmp_path}/imported")
    validate_schemas(imported_sources, ["countries"])

    for order_id, location in enumerate(
        [(3.0, 3.0), (8.0, 1.0), (1.5, 1.5), (5.0, 1.0)]
    ):
        market.order(order_id, place=location)
    matched_df = (
        market.tables()
        .with_sources(countries=imported_sources["countries"])
        .orders_in_test_zones
    )
    assert sorted(row.order_id for row in matched_df.collect()) == [0, 1]


def test_overlapping_polygons_count_calls_once_and_holes_apply_per_polygon(market):
    market.zones += [
        zone(2, make_box(0.6, 0.6, 2, 2)),
        zone(3, make_box(0.6, 0.6, 2, 2)),
        zone(4, make_box(5, 5, 6, 6)),
        zone(5),
    ]
    market.rows["experiment_setups"] = [
        make_setup_row(5, ["a"], SCHEME_IDS["a"], test_id=test_id, zone_ids=zone_ids)
        for test_id, zone_ids in {1: [1, 2, 3, 4, 5], 2: [1], 3: [5]}.items()
    ]
    for location in [
        (0.9, 0.9),
        (0.9, 0.9),
        (0.7, 0.7),
        (5.5, 5.5),
        (0.55, 0.55),
        (3.0, 3.0),
        (None, 0.2),
    ]:
        market.call("s", {}, place=location)
    count_cols = "part_count hole_count point_count calls calls_inside"
    assert collect_as_dict(
        market.run(multipart_area_import), "experiment_id", count_cols
    ) == {1: (3, 1, 20, 7, 4), 2: (1, 1, 10, 7, 2)}


def test_calls_inside_matches_brute_force_on_messy_data(spark, messy_dir):
    polygons = (
        ExperimentTables.read(spark, messy_dir)
        .zone_polygons.filter("size(zone_shape) > 0")
        .toArrow()
        .to_pylist()
    )
    calls = (
        pq.read_table(f"{messy_dir}/pricing_logs.parquet")
        .flatten()
        .flatten()
        .to_pylist()
    )
    matches_by_test = {}
    for polygon in polygons:
        matched_indices = matches_by_test.setdefault(
            (polygon["entity_id"], polygon["test_id"]), set()
        )
        for i, call in enumerate(calls):
            location = call["customer.location.lon"], call["customer.location.lat"]
            if (
                call["entity_id"] == polygon["entity_id"]
                and None not in location
                and holds(polygon["zone_shape"], *location)
            ):
                matched_indices.add(i)
    actual = collect_as_dict(
        multipart_area_import(spark, messy_dir),
        "entity_id experiment_id",
        "calls_inside",
    )
    assert actual == {
        test_key: len(indices) for test_key, indices in matches_by_test.items()
    } and any(actual.values())
