"""Audit of how zone membership differs between planar and geodesic (great-circle) polygon edges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, collect_set, explode, expr, lit, struct

from feelift.functions.geometry import PlanarEdgeModel
from feelift.functions.sphere import GeodesicEdgeModel
from feelift.operators.setup import rename_to_experiment_id
from feelift.operators.spatial import ZoneCover
from feelift.parallel import run_in_parallel
from feelift.sources.raw import Sources
from feelift.terms import EXPERIMENT_KEYS

BORDER_M = 50.0

_ZONE_COUNT_CONDITIONS = {
    "inside_rows": "array_contains(on_sphere, zone)",
    "border_rows": "array_contains(near_border, zone)",
    "gained_rows": "NOT array_contains(on_plane, zone)",
    "lost_rows": "NOT array_contains(on_sphere, zone)",
}


def geodesic_zone_audit(
    sources: Sources, polygons: DataFrame, border_m: float = BORDER_M
) -> DataFrame:
    """Count an entity's orders and pricing calls inside each zone using geodesic edges, by experiment and source.

    ``border_rows`` counts the subset within ``border_m`` metres of an edge of a containing polygon.
    ``gained_rows`` are inside only with geodesic edges, and ``lost_rows`` only with planar edges. Each source is
    scanned once, and only its aggregated counts are shuffled.
    """
    zones = rename_to_experiment_id(polygons)
    geodesic_model = GeodesicEdgeModel(border_m)
    zones_agg = collect_set(struct("experiment_id", "zone_id")).alias("zones")
    shapes = zones.groupBy("entity_id", "zone_shape").agg(zones_agg)
    keep_cols = ["entity_id", "zones"]
    cover_builders = (
        partial(ZoneCover, shapes, keep_cols, edge_model)
        for edge_model in (geodesic_model, PlanarEdgeModel())
    )
    geodesic_cover, planar_cover = run_in_parallel(zones.sparkSession, *cover_builders)

    def flatten_zones_sql(cells_sql: str) -> str:
        return f"flatten(transform({cells_sql}, cell -> cell.zones))"

    border_cells_sql = f"filter(by_arcs, cell -> {geodesic_model.near_border('cell.cell_rings', 'lon', 'lat')})"
    counts = (
        _get_call_and_order_locations(sources)
        .transform(geodesic_cover.with_hits, ["entity_id"], "lon", "lat", "by_arcs")
        .transform(planar_cover.with_hits, ["entity_id"], "lon", "lat", "by_lines")
        .selectExpr(
            "entity_id",
            "source",
            f"{flatten_zones_sql('by_arcs')} AS on_sphere",
            f"{flatten_zones_sql(border_cells_sql)} AS near_border",
            f"{flatten_zones_sql('by_lines')} AS on_plane",
        )
        .withColumn("zone", explode(array_union("on_sphere", "on_plane")))
        .groupBy("entity_id", "zone.experiment_id", "zone.zone_id", "source")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _ZONE_COUNT_CONDITIONS.items()
            )
        )
    )
    zone_sources = (
        zones.select(*EXPERIMENT_KEYS, "zone_id")
        .distinct()
        .withColumn("source", explode(lit(["orders", "calls"])))
    )
    return zone_sources.join(counts, zone_sources.columns, "left").fillna(
        0, list(_ZONE_COUNT_CONDITIONS)
    )


def _get_call_and_order_locations(sources: Sources) -> DataFrame:
    calls = sources["pricing_logs"].selectExpr(
        "entity_id", "'calls' AS source", "customer.location.*"
    )
    return calls.union(
        sources["warehouse_orders"].selectExpr(
            "global_entity_id", "'orders'", "delivery_location.*"
        )
    )
