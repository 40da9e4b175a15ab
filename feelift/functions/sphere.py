"""Spherical polygons with geodesic (shortest great-circle) edges, as SQL expressions over named columns.

Points are unit vectors, so the poles and the antimeridian need no special handling. A ring is stored as its ``edges``,
an ``anchor`` point and an ``inside`` flag for that anchor. Another point is on the same side as the anchor if and only
if the arc between them crosses an even number of edges, so only the edges near that arc are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

EARTH_RADIUS_M = 6_371_008.8  # mean radius
EDGE_TOLERANCE_M = (
    0.01  # points this close to an edge are on the boundary and count as outside
)

Vector = tuple[str, str, str]

# Anchors avoid round coordinates, because the edges of hand-drawn zones often pass through them.
_FIRST_ANCHOR = "-31.41592653D", "-27.18281828D"
_ANCHOR_IN_CELL = 0.48726831, 0.51319473
_CELL_RADIUS = 0.74  # distance from the cell's anchor to its farthest corner, as a fraction of the cell size


@dataclass(frozen=True)
class GeodesicEdgeModel:
    """An ``EdgeModel`` with great-circle edges. A ring encloses the smaller region, regardless of winding order.

    ``near_border`` checks whether a point is within ``border_m`` metres of an edge.
    """

    border_m: float = EDGE_TOLERANCE_M

    def is_place(self, lon: str, lat: str) -> str:
        return f"abs({lon}) <= 180 AND abs({lat}) <= 90"

    def extent(self, exterior_ring: str) -> str:
        """Return the bounds of the vertices' bounding cap. A cap smaller than a hemisphere also contains the edges and interior."""
        vertex_sum = tuple(
            f"aggregate(corners.{axis}, 0D, (sum, term) -> sum + term)"
            for axis in "xyz"
        )
        center = "named_struct('lon', degrees(atan2(t.y, t.x)), 'lat', degrees(atan2(t.z, hypot(t.x, t.y))))"
        squared_chord = _squared_chord(
            _struct_to_vector("corner"), _to_unit_vector("middle.lon", "middle.lat")
        )
        radius = f"degrees(2 * asin(least(sqrt(array_max(transform(corners, corner -> {squared_chord}))) / 2, 1))) + 1e-9"
        lon_offset = "degrees(asin(sin(radians(radius)) / cos(radians(middle.lat))))"
        lon_half_width = f"if(abs(middle.lat) + radius < 89.9, {lon_offset}, 180)"
        span = "named_struct('west', greatest(lon - reach, -180), 'east', least(lon + reach, 180))"
        bounds = f"""named_struct(
            'south', if(radius < 89.9, greatest(middle.lat - radius, -90), -90),
            'north', if(radius < 89.9, least(middle.lat + radius, 90), 90),
            'spans', filter(transform(array(middle.lon - 360, middle.lon, middle.lon + 360), lon -> {span}),
                span -> span.west <= span.east))"""
        return _bind_variables(
            bounds,
            corners=_ring_to_unit_vectors(exterior_ring),
            t=_vector_to_struct(vertex_sum),
            middle=center,
            radius=radius,
            reach=lon_half_width,
        )

    def rings(self, polygon: str) -> str:
        """Build the anchored rings. Each edge runs from ``a`` to ``b`` on the great circle with unit normal ``n``."""
        a = _struct_to_vector("a")
        b = _struct_to_vector("b")
        normal = _struct_to_vector("e.n")
        next_vertices = (
            "array_append(slice(corners, 2, size(corners)), get(corners, 0))"
        )
        edges = f"""transform(
            filter(zip_with(corners, {next_vertices},
                (a, b) -> named_struct('a', a, 'b', b, 'n', {_vector_to_struct(_cross(a, _subtract(b, a)))})),
                e -> {_dot(normal, normal)} > 0),
            e -> named_struct('a', e.a, 'b', e.b,
                'n', {_vector_to_struct(tuple(f"{component} / sqrt({_dot(normal, normal)})" for component in normal))}))"""
        ring = f"named_struct('edges', edges, 'anchor', p, 'inside', {_ring_encloses_point('edges', _struct_to_vector('p'))})"
        ring = _bind_variables(
            ring,
            corners=_ring_to_unit_vectors("ring"),
            edges=edges,
            p=_vector_to_struct(_to_unit_vector(*_FIRST_ANCHOR)),
        )
        return f"transform({polygon}, ring -> {ring})"

    def narrowed(self, rings: str, west: str, south: str, cell_size: str) -> str:
        anchor = _to_unit_vector(
            *(
                f"{origin} + {fraction}D * {cell_size}"
                for origin, fraction in zip((west, south), _ANCHOR_IN_CELL)
            )
        )
        search_radius = f"radians({cell_size}) * {_CELL_RADIUS}D + {max(self.border_m, EDGE_TOLERANCE_M) / EARTH_RADIUS_M}D"
        pruned_rings = f"""transform({rings}, ring -> named_struct(
            'edges', filter(ring.edges, e -> {_is_near_edge(_struct_to_vector("p"), "reach")}),
            'anchor', p, 'inside', {_is_inside_ring(_struct_to_vector("p"))}))"""
        return _bind_variables(
            pruned_rings, p=_vector_to_struct(anchor), reach=search_radius
        )

    def meets_cell(self, rings: str, west: str, south: str, cell_size: str) -> str:
        return f"exists({rings}, ring -> size(ring.edges) > 0)"

    def contains(self, rings: str, lon: str, lat: str) -> str:
        ring_checks = f"transform({rings}, (ring, number) -> {_is_inside_ring(_struct_to_vector('p'))} = (number = 0))"
        return _bind_variables(
            f"array_min({ring_checks}) AND NOT {_is_near_any_edge(rings, EDGE_TOLERANCE_M)}",
            p=_vector_to_struct(_to_unit_vector(lon, lat)),
        )

    def near_border(self, rings: str, lon: str, lat: str) -> str:
        return _bind_variables(
            _is_near_any_edge(rings, self.border_m),
            p=_vector_to_struct(_to_unit_vector(lon, lat)),
        )


def _ring_encloses_point(edges: str, p: Vector) -> str:
    """Check whether the ring encloses ``p`` by summing the signed triangles from the antipode of ``p`` to each edge.
    The sum is the ring's signed area (under a hemisphere), plus or minus a full sphere if ``p`` is enclosed.
    """
    a = _subtract(_struct_to_vector("e.a"), p)
    b = _subtract(_struct_to_vector("e.b"), p)
    area = f"aggregate({edges}, 0D, (area, e) -> area + 2 * atan2({_dot(p, _cross(a, b))}, {_dot(a, b)}))"
    return f"pmod(rint({area} / (4 * pi())), 2) = 1"


def _is_inside_ring(p: Vector) -> str:
    """Check whether ``p`` is inside ``ring`` by counting edge crossings from the anchor. Two arcs cross if each
    one's endpoints straddle the other's great circle and the arcs share an intersection point, not antipodal ones.
    """
    anchor = _struct_to_vector("ring.anchor")
    normal = _struct_to_vector("e.n")
    arc_normal = _cross(anchor, _subtract(p, anchor))
    anchor_side, point_side = (f"({_dot(normal, point)} > 0)" for point in (anchor, p))
    a_side, b_side = (
        f"({_dot(arc_normal, _struct_to_vector(vertex))} > 0)"
        for vertex in ("e.a", "e.b")
    )
    crosses = f"{anchor_side} != {point_side} AND {a_side} = {point_side} AND {b_side} = {anchor_side}"
    return f"(ring.inside != (size(filter(ring.edges, e -> {crosses})) % 2 = 1))"


def _is_near_edge(p: Vector, angle: str) -> str:
    """Check whether ``p`` is within ``angle`` radians of edge ``e``: of an endpoint or of the arc between them."""
    a = _struct_to_vector("e.a")
    b = _struct_to_vector("e.b")
    normal = _struct_to_vector("e.n")
    between_endpoints = (
        f"{_dot(p, _cross(normal, a))} > 0 AND {_dot(p, _cross(b, normal))} > 0"
    )
    near_endpoint = f"least({_squared_chord(p, a)}, {_squared_chord(p, b)}) <= pow(2 * sin({angle} / 2), 2)"
    return f"(abs({_dot(p, normal)}) <= sin({angle}) AND ({between_endpoints} OR {near_endpoint}))"


def _is_near_any_edge(rings: str, distance_m: float) -> str:
    return f"exists({rings}, ring -> exists(ring.edges, e -> {_is_near_edge(_struct_to_vector('p'), f'{distance_m / EARTH_RADIUS_M}D')}))"


def _bind_variables(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let-style bindings so each is evaluated once. Later bindings can reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _ring_to_unit_vectors(ring: str) -> str:
    return f"transform({ring}, corner -> {_vector_to_struct(_to_unit_vector('corner.lon', 'corner.lat'))})"


def _to_unit_vector(lon: str, lat: str) -> Vector:
    lon_rad = f"radians({lon})"
    lat_rad = f"radians({lat})"
    return (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )


def _struct_to_vector(name: str) -> Vector:
    return f"{name}.x", f"{name}.y", f"{name}.z"


def _vector_to_struct(vector: Vector) -> str:
    return "named_struct('x', {}, 'y', {}, 'z', {})".format(*vector)


def _subtract(a: Vector, b: Vector) -> Vector:
    return tuple(f"({left} - {right})" for left, right in zip(a, b))


def _dot(a: Vector, b: Vector) -> str:
    return "(" + " + ".join(f"{left} * {right}" for left, right in zip(a, b)) + ")"


def _cross(a: Vector, b: Vector) -> Vector:
    return tuple(
        f"({a[i]} * {b[j]} - {a[j]} * {b[i]})" for i, j in ((1, 2), (2, 0), (0, 1))
    )


def _squared_chord(a: Vector, b: Vector) -> str:
    return _dot(_subtract(a, b), _subtract(a, b))
