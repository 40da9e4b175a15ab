"""Validate the spatial join against a brute-force point-in-polygon check of every point and full polygon."""

import math
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from feelift.operators.spatial import ZoneCover, with_containing_zones
from feelift.sources.schemas import POLYGON
from tests.marketplace import make_box, collect_as_dict, ring


def classify_point(vertices, lon, lat):
    """Classify a point as 'on', 'in' or 'out' of a ring, using northward ray casting in exact arithmetic."""
    x, y, crossings = Fraction(lon), Fraction(lat), 0
    for (x1, y1), (x2, y2) in pairwise(
        (Fraction(p["lon"]), Fraction(p["lat"])) for p in vertices
    ):
        if (
            (x1 - x) * (y2 - y) == (x2 - x) * (y1 - y)
            and (x1 - x) * (x2 - x) <= 0
            and (y1 - y) * (y2 - y) <= 0
        ):
            return "on"
        crossings += (x1 > x) != (x2 > x) and y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)
    return "in" if crossings % 2 else "out"


def holds(polygon, lon, lat):
    return classify_point(polygon[0], lon, lat) == "in" and all(
        classify_point(hole, lon, lat) == "out" for hole in polygon[1:]
    )


def create_point_and_zone_dfs(spark, polygons, points):
    zone_rows = [("e", zone_id, polygon) for zone_id, polygon in enumerate(polygons)]
    return (
        spark.createDataFrame(
            [("e", *point) for point in points],
            "entity_id string, lon double, lat double",
        ),
        spark.createDataFrame(
            zone_rows, f"entity_id string, zone_id bigint, zone_shape {POLYGON}"
        ),
        ["entity_id"],
        "lon",
        "lat",
    )


def get_zones_by_point(spark, polygons, points):
    zones_by_point = collect_as_dict(
        with_containing_zones(*create_point_and_zone_dfs(spark, polygons, points)),
        "lon lat",
        "containing_zones",
    )
    return {point: sorted(zone_ids) for point, zone_ids in zones_by_point.items()}


def test_points_on_edges_on_vertices_or_in_holes_are_outside(spark):
    polygon = [make_box(-1, -1, 1, 1), make_box(0, 0, 0.5, 0.5)]
    inside = [(-0.5, 0.0), (-0.5, 0.5), (0.75, 0.25), (0.999999, -0.999999)]
    outside = [
        (1.0, 0.0),
        (0.0, -1.0),
        (-1.0, 1.0),
        (0.25, 0.25),
        (0.0, 0.25),
        (0.25, 0.5),
        (-2.0, 1.0),
    ]
    invalid = [(None, 0.0), (-0.5, None), (math.inf, 0.0), (-0.5, 1e300)]
    expected = dict.fromkeys(inside, [0]) | dict.fromkeys(outside + invalid, [])
    assert (
        get_zones_by_point(spark, [polygon, None, [], [[]]], list(expected)) == expected
    )


def test_inner_join_returns_one_row_per_match_and_semi_join_one_per_point(spark):
    polygons = [[make_box(0, 0, 1, 1)], [make_box(0, 0, 2, 2)]]
    points_df, zones_df, join_keys, *coord_cols = create_point_and_zone_dfs(
        spark, polygons, [(0.5, 0.5), (1.5, 1.5), (0.5, math.nan)]
    )
    cover = ZoneCover(zones_df, join_keys)
    assert sorted(
        row.lon
        for row in cover.join(points_df, join_keys, *coord_cols, "inner").collect()
    ) == [0.5, 0.5, 1.5]
    assert sorted(
        row.lon for row in cover.join(points_df, join_keys, *coord_cols).collect()
    ) == [0.5, 1.5]


@pytest.mark.parametrize("step", [1 / 1024, 1 / 256, 1 / 8])
def test_random_grid_polygons_match_brute_force(spark, step):
    """Cover self-intersecting and overlapping rings, with many points on edges and cell boundaries."""
    rng = Random(step)

    def make_random_ring(num_vertices):
        return ring(
            *(
                (rng.randint(-8, 8) * step, rng.randint(-8, 8) * step)
                for _ in range(num_vertices)
            )
        )

    polygons = [
        [
            make_random_ring(rng.randint(3, 9)),
            *(make_random_ring(3) for _ in range(n % 3)),
        ]
        for n in range(15)
    ]
    points = [(x * step, y * step / 2) for x in range(-9, 10) for y in range(-17, 18)]
    expected = {
        point: [
            zone_id
            for zone_id, polygon in enumerate(polygons)
            if holds(polygon, *point)
        ]
        for point in points
    }
    assert get_zones_by_point(spark, polygons, points) == expected


def test_cover_has_large_interior_cells_and_small_boundary_cells_with_few_edges(spark):
    circle = ring(
        *(
            (math.cos(i * math.tau / 400), math.sin(i * math.tau / 400))
            for i in range(400)
        )
    )
    cover = ZoneCover(create_point_and_zone_dfs(spark, [[circle]], [])[1], [])
    cells = cover.cells.collect()
    interior_cells, boundary_cells = (
        [cell for cell in cells if (cell.cell_rings is None) == is_interior]
        for is_interior in (True, False)
    )
    assert (
        {cell.cell_side for cell in boundary_cells}
        == {cover.tile_side / 8}
        < {cell.cell_side for cell in interior_cells}
    )
    assert (
        0.7 * math.pi
        < sum(cell.cell_side**2 for cell in interior_cells)
        < math.pi
        < sum(cell.cell_side**2 for cell in cells)
    )
    assert sum(len(cell.cell_rings[0]) for cell in boundary_cells) < 30 * len(
        boundary_cells
    )


def test_candidate_cells_per_point_stay_constant_as_zones_are_added_eastward(spark):
    candidates = []
    for num_zones in (3, 150):
        polygons = [[make_box(i + 0.1, 0.1, i + 0.9, 0.9)] for i in range(num_zones)]
        points_df, zones_df, join_keys, *coord_cols = create_point_and_zone_dfs(
            spark, polygons, [(1.3, 0.3), (1.88, 0.6)]
        )
        cover = ZoneCover(zones_df, [*join_keys, "zone_id"])
        tiles_df = points_df.selectExpr(
            f"{cover.tile_of('lon')} AS tile_x", f"{cover.tile_of('lat')} AS tile_y"
        )
        candidates.append(
            sorted(
                row.zone_id
                for row in tiles_df.join(cover.cells, tiles_df.columns).collect()
            )
        )
    assert candidates[0] == candidates[1] and set(candidates[0]) == {1}
