"""Planar geometry on longitude and latitude, as SQL expressions over named columns.

A ring is an array of ``struct<lon, lat>`` points. A polygon is an array of rings: its exterior ring,
then its holes. Edges are straight lines in degrees, which is accurate for city-sized zones.
"""

from __future__ import annotations

from typing import Protocol

_INSIDE, _ON_BORDER, _OUTSIDE = -1, 0, 1


def point_to_wkt(point: str) -> str:
    """Format the point as well-known text (WKT), returning null if either coordinate is null."""
    return f"concat('POINT(', {point}.lon, ' ', {point}.lat, ')')"


class EdgeModel(Protocol):
    """Geometry operations that the zone index requires of an edge model. All arguments and results are SQL.

    A grid cell is a square defined by its ``west`` and ``south`` bounds and its ``cell_size``, in degrees.
    """

    def is_place(self, lon: str, lat: str) -> str:
        """Check whether the coordinates are in the valid range for this model."""

    def extent(self, exterior_ring: str) -> str:
        """Return the bounds of a ring's interior: ``south``, ``north`` and ``spans`` from ``west`` to ``east``."""

    def rings(self, polygon: str) -> str:
        """Convert a polygon's rings to the representation that the other methods expect."""

    def narrowed(self, rings: str, west: str, south: str, cell_size: str) -> str:
        """Prune the rings to the edges needed to test points in the cell."""

    def meets_cell(self, rings: str, west: str, south: str, cell_size: str) -> str:
        """Check whether a pruned ring's edge may intersect the cell. If not, the cell is fully inside or outside."""

    def contains(self, rings: str, lon: str, lat: str) -> str:
        """Check whether a point is strictly inside the exterior ring and neither in a hole nor on its boundary."""


class PlanarEdgeModel:
    """An ``EdgeModel`` with straight edges in degrees. Point-in-polygon tests use eastward ray casting."""

    def is_place(self, lon: str, lat: str) -> str:
        return f"abs({lat}) <= 90"

    def extent(self, exterior_ring: str) -> str:
        span = f"named_struct('west', array_min({exterior_ring}.lon), 'east', array_max({exterior_ring}.lon))"
        south = f"array_min({exterior_ring}.lat)"
        north = f"array_max({exterior_ring}.lat)"
        return (
            f"named_struct('south', {south}, 'north', {north}, 'spans', array({span}))"
        )

    def rings(self, polygon: str) -> str:
        return f"transform({polygon}, ring -> {_ring_edges('ring')})"

    def narrowed(self, rings: str, west: str, south: str, cell_size: str) -> str:
        may_cross_ray = f"e.y2 >= {south} AND e.y1 <= {south} + {cell_size} AND greatest(e.x1, e.x2) >= {west}"
        return f"transform({rings}, ring -> filter(ring, e -> {may_cross_ray}))"

    def meets_cell(self, rings: str, west: str, south: str, cell_size: str) -> str:
        center_orientation = _orientation(
            f"({west} + {cell_size} / 2)", f"({south} + {cell_size} / 2)"
        )
        line_intersects = f"abs({center_orientation}) <= (abs(e.x2 - e.x1) + e.y2 - e.y1) * {cell_size} * 0.501D"
        return f"exists(flatten({rings}), e -> least(e.x1, e.x2) <= {west} + {cell_size} AND {line_intersects})"

    def contains(self, rings: str, lon: str, lat: str) -> str:
        is_on_interior_side = f"{_locate_point_in_ring('ring', lon, lat)} = if(number = 0, {_INSIDE}, {_OUTSIDE})"
        return f"array_min(transform({rings}, (ring, number) -> {is_on_interior_side}))"


def _ring_edges(ring: str) -> str:
    """Return a ring's edges, each directed from its southern endpoint ``(x1, y1)`` to its northern ``(x2, y2)``."""
    return f"""zip_with({ring}, array_append(slice({ring}, 2, size({ring})), get({ring}, 0)), (a, b) ->
        if(a.lat <= b.lat,
            named_struct('x1', a.lon, 'y1', a.lat, 'x2', b.lon, 'y2', b.lat),
            named_struct('x1', b.lon, 'y1', b.lat, 'x2', a.lon, 'y2', a.lat)))"""


def _orientation(x: str, y: str) -> str:
    """Return a cross product that is positive if the point is left of edge ``e`` and zero if collinear with it."""
    return f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"


def _locate_point_in_ring(edges: str, x: str, y: str) -> str:
    """Classify a point as inside, outside or on a ring, using the even-odd rule with an eastward ray."""
    return f"""aggregate({edges}, {_OUTSIDE}, (side, e) -> if({y} >= e.y1 AND {y} <= e.y2,
        CASE signum({_orientation(x, y)})
            WHEN 1 THEN if({y} < e.y2, -side, side)
            WHEN -1 THEN side
            ELSE if({x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2), {_ON_BORDER}, side)
        END,
        side))"""
