"""Convert multipolygon areas to and from well-known text (WKT), the warehouse's export format for geography."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from feelift.functions.geometry import EdgeModel, PlanarEdgeModel
from feelift.functions.wkt import parse_wkt_polygons, polygons_to_wkt
from feelift.operators.setup import rename_to_experiment_id
from feelift.operators.spatial import ZoneCover
from feelift.sources.scratch import materialize
from feelift.terms import EXPERIMENT_KEYS


def zones_to_wkt(polygons: DataFrame) -> DataFrame:
    """Serialize each experiment's distinct zone shapes as one ``area_wkt``. Experiments with no shapes are omitted."""
    shapes = (
        rename_to_experiment_id(polygons)
        .filter("size(zone_shape) > 0")
        .select(*EXPERIMENT_KEYS, "zone_shape")
        .distinct()
    )
    areas = shapes.groupBy(*EXPERIMENT_KEYS).agg(
        sort_array(collect_list("zone_shape")).alias("parts")
    )
    return areas.select(
        *EXPERIMENT_KEYS, polygons_to_wkt(col("parts")).alias("area_wkt")
    )


def parse_countries_wkt(countries: DataFrame) -> DataFrame:
    """Parse an export in which each zone's ``shape`` is WKT into the ``countries`` source schema.

    A zone gets one entry per polygon, so it contains the points of all its polygons and a hole applies only
    to its own polygon. A zone with no polygons is kept with a null shape.
    """

    def split_zone_by_polygon(zone: Column) -> Column:
        zone_parts = transform(
            parse_wkt_polygons(zone["shape"]),
            lambda polygon: zone.withField("shape", polygon),
        )
        return when(size(zone_parts) > 0, zone_parts).otherwise(
            array(zone.withField("shape", lit(None)))
        )

    def parse_city_zones(city: Column) -> Column:
        return city.withField(
            "zones", flatten(transform(city["zones"], split_zone_by_polygon))
        )

    return countries.withColumn("cities", transform("cities", parse_city_zones))


def count_calls_in_areas(
    wkt_areas: DataFrame,
    pricing_logs: DataFrame,
    edge_model: EdgeModel = PlanarEdgeModel(),
) -> DataFrame:
    """Return geometry stats for each experiment's ``area_wkt`` and its entity's total and in-area pricing call counts.

    A call is counted once even if multiple polygons contain it. Calls with no location are treated as outside.
    """
    areas = materialize(
        wkt_areas.withColumn("parts", parse_wkt_polygons(col("area_wkt")))
    )
    grouped_polygons = areas.select(
        *EXPERIMENT_KEYS, explode("parts").alias("zone_shape")
    ).groupBy("entity_id", "zone_shape")
    zone_cover = ZoneCover(
        grouped_polygons.agg(collect_set("experiment_id").alias("tests")),
        ["entity_id", "tests"],
        edge_model,
    )
    calls = pricing_logs.select("entity_id", "customer.location.*")
    in_area_counts = (
        zone_cover.with_hits(calls, ["entity_id"], "lon", "lat", "hits")
        .select(
            "entity_id",
            explode(array_distinct(flatten("hits.tests"))).alias("experiment_id"),
        )
        .groupBy(*EXPERIMENT_KEYS)
        .agg(count("*").alias("calls_inside"))
    )
    return (
        areas.join(
            calls.groupBy("entity_id").agg(count("*").alias("calls")),
            "entity_id",
            "left",
        )
        .join(in_area_counts, EXPERIMENT_KEYS, "left")
        .selectExpr(
            *EXPERIMENT_KEYS,
            "area_wkt",
            "bigint(size(parts)) AS part_count",
            "bigint(size(flatten(parts)) - size(parts)) AS hole_count",
            "bigint(size(flatten(flatten(parts)))) AS point_count",
            "zeroifnull(calls) AS calls",
            "zeroifnull(calls_inside) AS calls_inside",
        )
    )
