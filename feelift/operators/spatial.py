"""Point-in-polygon joins between points and zones, using a quadtree cover of each polygon.

The map is divided into square tiles, somewhat smaller than a typical polygon. Tiles that an edge intersects are
recursively split into quadrants for a few levels. This yields interior cells, as large as possible, and small boundary
cells that store only their relevant edges; cells outside the polygon are dropped. Points are equi-joined on their tile,
so each is compared only with nearby zones regardless of the total zone count. A point lies in at most one cell per
polygon, so there are no duplicate matches, and edges are tested only in boundary cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, collect_list, desc, expr, struct

from feelift.functions.geometry import EdgeModel, PlanarEdgeModel
from feelift.operators.joins import broadcast_if_small

SUBDIVISION_LEVELS = 3

_SMALLEST_TILE, _LARGEST_TILE = 2**-10, 32  # in degrees, about 100 m and 3,500 km
_SHAPE_SAMPLE_SIZE = 10_000
_HAS_EXTERIOR_RING = "size(get(zone_shape, 0)) > 0"
_TILE_KEYS = ["tile_x", "tile_y"]
_CELL_BOUNDS_COLUMNS = ["cell_west", "cell_south", "cell_side"]
_CELL_COLUMNS = [*_CELL_BOUNDS_COLUMNS, "cell_rings"]


class ZoneCover:
    """Quadtree cells covering each ``zone_shape``, with the zone's ``keep`` columns. Construction triggers Spark jobs.

    Interior cells have null ``cell_rings``. Null and empty polygons produce no cells. The cells are broadcast if their
    measured size is small. Any ``tile_side`` that is a power of two gives the same matches.
    """

    def __init__(
        self,
        zones: DataFrame,
        keep: Sequence[str],
        edges: EdgeModel = PlanarEdgeModel(),
        tile_side: float | None = None,
    ) -> None:
        self.edges, self._keep = edges, list(keep)
        self.tile_side = tile_side or choose_tile_size(zones, edges)
        polygons_df = zones.filter(_HAS_EXTERIOR_RING).selectExpr(
            *keep,
            f"{edges.extent('zone_shape[0]')} AS extent",
            f"{edges.rings('zone_shape')} AS cell_rings",
        )
        self.cells = broadcast_if_small(self._cover(polygons_df))

    def join(
        self,
        points: DataFrame,
        keys: Sequence[str],
        lon: str,
        lat: str,
        how: str = "semi",
        also: str = "true",
    ) -> DataFrame:
        """Join points to the polygons that contain them, matching on ``keys`` and the extra SQL predicate ``also``.

        A ``semi`` join returns each matching row once. An ``inner`` join returns it once per containing polygon, and
        adds that zone's other columns.
        """
        key_aliases = {key: f"{key}_of_zone" for key in keys}
        join_condition = f"{self._same_tile(key_aliases, lon, lat)} AND {self._holds('', lon, lat, also)}"
        joined_df = points.join(
            self.cells.withColumnsRenamed(key_aliases), expr(join_condition), how
        )
        return joined_df.drop(*key_aliases.values(), *_TILE_KEYS, *_CELL_COLUMNS)

    def with_hits(
        self,
        points: DataFrame,
        keys: Sequence[str],
        lon: str,
        lat: str,
        output_col: str,
    ) -> DataFrame:
        """Add an array column of the cells containing each point, one per containing polygon with matching keys."""
        key_aliases = {key: f"{key}_of_zone" for key in keys}
        cell = struct(
            *(column for column in self._keep if column not in keys), *_CELL_COLUMNS
        )
        tiles_df = broadcast_if_small(
            self.cells.groupBy(*keys, *_TILE_KEYS).agg(
                collect_list(cell).alias(output_col)
            )
        )
        return (
            points.join(
                tiles_df.withColumnsRenamed(key_aliases),
                expr(self._same_tile(key_aliases, lon, lat)),
                "left",
            )
            .withColumn(
                output_col,
                expr(
                    f"ifnull(filter({output_col}, cell -> {self._holds('cell.', lon, lat)}), array())"
                ),
            )
            .drop(*key_aliases.values(), *_TILE_KEYS)
        )

    def tile_of(self, degrees: str) -> str:
        """Return a SQL expression for the tile index of a longitude or latitude."""
        return f"floor(greatest(least({degrees}, 720D), -720D) / {self.tile_side}D)"

    def _same_tile(self, key_aliases: dict[str, str], lon: str, lat: str) -> str:
        key_pairs = [
            *key_aliases.items(),
            *zip(map(self.tile_of, (lon, lat)), _TILE_KEYS),
        ]
        return " AND ".join(f"{left} = {right}" for left, right in key_pairs)

    def _holds(self, prefix: str, lon: str, lat: str, also: str = "true") -> str:
        west, south, side, rings = (prefix + column for column in _CELL_COLUMNS)
        return f"""{lon} >= {west} AND {lon} < {west} + {side} AND {lat} >= {south} AND {lat} < {south} + {side}
            AND {also} AND {self.edges.is_place(lon, lat)}
            AND ({rings} IS NULL OR {self.edges.contains(rings, lon, lat)})"""

    def _cover(self, polygons_df: DataFrame) -> DataFrame:
        def tile_range(low: str, high: str) -> str:
            return f"sequence({self.tile_of(low)}, {self.tile_of(high)})"

        x_indices = f"array_distinct(flatten(transform(extent.spans, span -> {tile_range('span.west', 'span.east')})))"
        tile = (
            f"struct(x * {self.tile_side}D, y * {self.tile_side}D, {self.tile_side}D)"
        )
        tiles = f"flatten(transform({x_indices}, x -> transform({tile_range('extent.south', 'extent.north')}, y -> {tile})))"
        quadrants = """transform(if(border, array(0, 1, 2, 3), array(0)), quarter -> struct(
            cell_west + (quarter & 1) * cell_side / 2,
            cell_south + (quarter & 2) * cell_side / 4,
            cell_side / if(border, 2, 1)))"""
        cells_df = polygons_df
        for bounds_expr in [tiles] + [quadrants] * SUBDIVISION_LEVELS:
            cells_df = (
                cells_df.selectExpr(
                    *self._keep,
                    f"inline({bounds_expr}) AS ({', '.join(_CELL_BOUNDS_COLUMNS)})",
                    "cell_rings",
                )
                .withColumn(
                    "cell_rings",
                    expr(self.edges.narrowed("cell_rings", *_CELL_BOUNDS_COLUMNS)),
                )
                .withColumn(
                    "border",
                    expr(self.edges.meets_cell("cell_rings", *_CELL_BOUNDS_COLUMNS)),
                )
            )
        is_interior = self.edges.contains(
            "cell_rings", "(cell_west + cell_side / 2)", "(cell_south + cell_side / 2)"
        )
        return cells_df.selectExpr(
            *self._keep,
            *(
                f"{self.tile_of(corner)} AS {name}"
                for corner, name in zip(_CELL_BOUNDS_COLUMNS, _TILE_KEYS)
            ),
            *_CELL_BOUNDS_COLUMNS,
            f"explode(CASE WHEN border THEN array(cell_rings) WHEN {is_interior} THEN array(NULL) END) AS cell_rings",
        )


def choose_tile_size(zones: DataFrame, edges: EdgeModel) -> float:
    """Return a tile size of about half a typical polygon, so the cell count tracks the polygon count at any map scale."""
    width = (
        "aggregate(extent.spans, 0D, (width, span) -> width + span.east - span.west)"
    )
    extents_df = zones.filter(_HAS_EXTERIOR_RING).selectExpr(
        f"{edges.extent('zone_shape[0]')} AS extent"
    )
    sizes_df = extents_df.selectExpr(
        f"least(({width} + extent.north - extent.south) / 4, {_LARGEST_TILE}D) AS size"
    )
    largest_sizes = [
        row.size for row in sizes_df.orderBy(desc("size")).take(_SHAPE_SAMPLE_SIZE)
    ]
    rms_size = math.hypot(*largest_sizes) / math.sqrt(len(largest_sizes) or 1)
    return 2.0 ** round(math.log2(max(rms_size, _SMALLEST_TILE)))


def with_containing_zones(
    points: DataFrame,
    zones: DataFrame,
    keys: Sequence[str],
    lon: str,
    lat: str,
    edges: EdgeModel = PlanarEdgeModel(),
) -> DataFrame:
    """Add ``containing_zones``: the distinct ids of the zones that match on ``keys`` and contain the point."""
    cover = ZoneCover(
        zones.withColumn("id", col("zone_id")).filter("id IS NOT NULL"),
        [*keys, "id"],
        edges,
    )
    located_df = cover.with_hits(points, keys, lon, lat, "containing_zones")
    return located_df.withColumn(
        "containing_zones", array_distinct("containing_zones.id")
    )
