"""Validate great-circle edges against hand-computed cases and a gnomonic projection reference."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from feelift import ExperimentTables
from feelift.functions.sphere import EARTH_RADIUS_M, GeodesicEdgeModel
from feelift.operators.spatial import with_containing_zones
from feelift.queries.audits import geodesic_zone_audit
from tests.marketplace import make_box, collect_as_dict, ring, zone
from tests.test_spatial import create_point_and_zone_dfs

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def get_zones_by_point(spark, polygons, points):
    zones_by_point = collect_as_dict(
        with_containing_zones(
            *create_point_and_zone_dfs(spark, polygons, points), GeodesicEdgeModel()
        ),
        "lon lat",
        "containing_zones",
    )
    return {point: sorted(zone_ids) for point, zone_ids in zones_by_point.items()}


def to_unit_vectors(points) -> np.ndarray:
    lon, lat = np.radians(np.reshape(points, (-1, 2))).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def interior_distance_metres(polygon, points) -> np.ndarray:
    """Return each point's distance to the nearest edge in metres, or 0 if it is outside the polygon.

    Containment is tested in the gnomonic projection, which maps great-circle arcs to straight lines.
    """
    point_vectors = to_unit_vectors(points)
    is_inside = True
    min_distance = np.inf
    for ring_index, vertices in enumerate(polygon):
        vertices = to_unit_vectors(
            [(vertex["lon"], vertex["lat"]) for vertex in vertices]
        )
        axes = np.linalg.svd(vertices.mean(axis=0, keepdims=True))[2]
        same_hemisphere = (point_vectors @ axes[0]) * (vertices[0] @ axes[0]) > 0
        (x, y), (xs, ys) = (
            axes[1:] @ vectors.T / (axes[0] @ vectors.T)
            for vectors in (point_vectors, vertices)
        )
        odd_crossings = np.zeros(len(point_vectors), bool)
        for a, b, x1, y1, x2, y2 in zip(vertices, vertices[1:], xs, ys, xs[1:], ys[1:]):
            if (a == b).all():
                continue
            odd_crossings ^= ((y1 > y) != (y2 > y)) & (
                ((x - x1) * (y2 - y1) < (x2 - x1) * (y - y1)) == (y2 > y1)
            )
            weights = np.maximum(point_vectors @ np.linalg.pinv([a, b]), 1e-30)
            projection = weights @ [a, b]
            min_distance = np.minimum(
                min_distance,
                np.linalg.norm(
                    point_vectors
                    - projection / np.linalg.norm(projection, axis=1)[:, None],
                    axis=1,
                ),
            )
        is_inside &= (odd_crossings & same_hemisphere) == (ring_index == 0)
    return np.where(is_inside, min_distance * EARTH_RADIUS_M, 0)


def test_handles_long_edges_antimeridian_and_poles(spark):
    # An arc between two points at 40 degrees north, 60 degrees of longitude apart, peaks at atan(tan 40 / cos 30) = 44.0953.
    polygons = [
        [make_box(0, 10, 60, 40)],
        [
            ring((170, -10), (-170, -10), (-170, 10), (170, 10))[::-1],
            ring((179, -1), (-179, -1), (180, 1)),
        ],
        [ring((0, -70), (120, -70), (-120, -70))],
        [ring((-90, 0), (-10, 0), (-10, 0), (33, 90))],
    ]
    expected = {
        (30.0, 44.09): [0],
        (30.0, 44.1): [],
        (30.0, 11.4): [],
        (30.0, 11.6): [0],
        (-150.0, -30.0): [],
    }
    expected |= {
        (180.0, 5.0): [1],
        (-180.0, 5.0): [1],
        (-171.0, 0.0): [1],
        (179.9, 0.0): [],
        (0.0, 0.0): [],
    }
    expected |= {
        (77.0, -90.0): [2],
        (60.0, -80.0): [2],
        (60.0, -79.0): [],
        (-50.0, 89.9): [3],
        (-50.0, 90.0): [],
    }
    expected |= {
        (185.0, 5.0): [],
        (0.0, -90.5): [],
        (None, 20.0): [],
        (30.0, math.inf): [],
    }
    assert (
        get_zones_by_point(spark, [*polygons, None, [], [[]]], list(expected))
        == expected
    )


@pytest.mark.parametrize("lon, lat, size", [(179.99, 60, 0.05), (-20, 65, 24)])
def test_random_polygons_with_holes_match_brute_force(spark, lon, lat, size):
    rng = Random(size)

    def polar_to_lon_lat(radius: float, angle: float) -> tuple[float, float]:
        return (
            lon + size * radius * math.cos(angle) + 180
        ) % 360 - 180, lat + size * radius * math.sin(angle)

    def make_star_ring(num_vertices: int, max_radius: float) -> list[dict]:
        return ring(
            *(
                polar_to_lon_lat(
                    rng.uniform(0.3, 1) * max_radius, math.tau * i / num_vertices
                )
                for i in range(num_vertices)
            )
        )

    polygons = [
        [make_star_ring(rng.randint(5, 40), 1)[:: (-1) ** i], make_star_ring(4, 0.5)]
        for i in range(6)
    ]
    points = [
        polar_to_lon_lat(rng.random(), rng.uniform(0, math.tau)) for _ in range(2000)
    ]
    distance_matrix = np.array(
        [interior_distance_metres(polygon, points) for polygon in polygons]
    ).T
    expected = {
        point: np.flatnonzero(distances > 0.01).tolist()
        for point, distances in zip(points, distance_matrix)
    }
    assert get_zones_by_point(spark, polygons, points) == expected


def test_geodesic_audit_and_order_filter_on_zone_with_long_edges(market):
    market.zones[:] = [
        zone(1, make_box(0, 10, 60, 40)),
        zone(1, make_box(0, 10, 60, 40)),
        zone(1),
    ]
    lon_degrees_per_metre = DEGREES_PER_METRE / math.cos(math.radians(20))
    points = [(30.0, 42.0), (30.0, 11.0), (30.0, 20.0)]
    points += [
        (metres * lon_degrees_per_metre, 20.0) for metres in (0.009, 0.011, 49.9, 50.1)
    ]
    for order_id, point in enumerate(points):
        market.order(order_id, place=point)
    audit = collect_as_dict(
        market.run(geodesic_zone_audit),
        "source",
        "inside_rows border_rows gained_rows lost_rows",
    )
    assert audit == {"orders": (5, 2, 1, 2), "calls": (0, 0, 0, 0)}
    for geodesic_edges, expected_ids in [
        (False, [1, 2, 3, 4, 5, 6]),
        (True, [0, 2, 4, 5, 6]),
    ]:
        in_zone_df = market.tables(geodesic_edges=geodesic_edges).orders_in_test_zones
        assert sorted(row.order_id for row in in_zone_df.collect()) == sorted(
            2 * expected_ids
        )


def test_geodesic_audit_matches_brute_force_on_sample_orders(spark, sample_dir):
    tables = ExperimentTables.read(spark, sample_dir)
    inside_masks = {}
    border_masks = {}
    orders = (
        tables.sources["warehouse_orders"]
        .select("global_entity_id", "delivery_location.*")
        .dropna()
        .collect()
    )
    entity = Counter(order[0] for order in orders).most_common(1)[0][0]
    points = [
        order[1:]
        for order in orders
        if order[0] == entity and abs(order.latitude) <= 90
    ]
    polygons_df = (
        tables.zone_polygons.filter(f"entity_id = '{entity}'")
        .select("zone_id", "zone_shape")
        .distinct()
    )
    for polygon in polygons_df.collect():
        distances = (
            interior_distance_metres(polygon.zone_shape, points)
            if polygon.zone_shape
            else np.zeros(len(points))
        )
        inside_masks[polygon.zone_id] = inside_masks.get(polygon.zone_id, False) | (
            distances > 0.01
        )
        border_masks[polygon.zone_id] = border_masks.get(polygon.zone_id, False) | (
            distances > 0.01
        ) & (distances <= 50)
    audit_df = geodesic_zone_audit(spark, sample_dir).filter(
        f"source = 'orders' AND entity_id = '{entity}'"
    )
    actual = {
        tuple(row)
        for row in audit_df.select("zone_id", "inside_rows", "border_rows").collect()
    }
    assert actual == {
        (zone_id, inside_masks[zone_id].sum(), border_masks[zone_id].sum())
        for zone_id in inside_masks
    }
    assert any(border_rows for *_, border_rows in actual)
