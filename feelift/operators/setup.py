"""Build the setup tables for each test: vendors, zones, price schemes and entities."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    dense_rank,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    split_part,
)

from feelift.config import ExperimentConfig
from feelift.functions.geometry import EdgeModel
from feelift.operators.spatial import ZoneCover, choose_tile_size
from feelift.terms import (
    GROUP_VARIANT_KEYS,
    UNKNOWN_VENDOR_GROUP,
    NON_TARGET_GROUP,
    EXPERIMENT_KEYS,
)

# Excluded entity ids: non-marketplaces (as LIKE patterns), closed markets and mistyped ids.
NON_MARKETPLACE_PATTERNS = ("ODR%", "DN_%")
EXCLUDED_ENTITIES = ("FP_DE", "FP_JP", "TB_SA", "HS_BH")

COMBINATION_SEPARATOR = " | "

ZONE_KEYS = ["entity_id", "country_code", "zone_id"]

_SETUP_KEYS = ["entity_id", "country_code", "test_name", "test_id"]
_SCHEME_KEYS = [*GROUP_VARIANT_KEYS, "scheme_id"]


def filter_selected_setups(setups: DataFrame, config: ExperimentConfig) -> DataFrame:
    """Keep the setup rows of the tests selected in the config.

    Setups are entered manually, a few rows per test. Coalescing to one partition avoids shuffles in the derived tables.
    """
    filter_values = (
        config.entities,
        config.countries,
        config.test_names,
        config.test_ids,
    )
    for column, allowed_values in zip(_SETUP_KEYS, filter_values):
        if allowed_values is not None:
            setups = setups.filter(col(column).isin(*allowed_values))
    return setups.coalesce(1)


def rename_to_experiment_id(setup_table: DataFrame) -> DataFrame:
    """Rename ``test_id`` to ``experiment_id`` to match the order and session schemas."""
    return setup_table.withColumnRenamed("test_id", "experiment_id")


def target_groups(setups: DataFrame) -> DataFrame:
    """Return each test's vendors by target group. Non-empty groups are named TG1, TG2, ... by ascending id."""
    group_rank = dense_rank().over(
        Window.partitionBy("entity_id", "test_name").orderBy("vendor_group_id")
    )
    return (
        setups.filter(array_max("matching_vendor_ids").isNotNull())
        .withColumn("tg_name", concat(lit("TG"), group_rank))
        .select(
            *_SETUP_KEYS,
            "vendor_group_id",
            explode("matching_vendor_ids").alias("vendor_code"),
            "tg_name",
        )
        .filter("vendor_code IS NOT NULL")
        .distinct()
    )


def experiment_zones(setups: DataFrame) -> DataFrame:
    """Return the distinct zones included in each test."""
    zones = setups.select(*_SETUP_KEYS, explode("zone_ids").alias("zone_id"))
    return zones.filter("zone_id IS NOT NULL").distinct()


def get_active_zones(countries: DataFrame) -> DataFrame:
    """Return the active zones of active cities, with one row per zone and entity operating in the country."""
    return (
        countries.selectExpr("country_code", "platforms", "explode(cities) AS city")
        .filter("city.is_active")
        .selectExpr(
            "country_code",
            "platforms",
            "city.name AS city_name",
            "city.id AS city_id",
            "explode(city.zones) AS zone",
        )
        .filter("zone.is_active")
        .selectExpr(
            "explode(platforms.entity_id) AS entity_id",
            "country_code",
            "city_name",
            "city_id",
            "zone.shape AS zone_shape",
            "zone.name AS zone_name",
            "zone.id AS zone_id",
        )
    )


def zone_polygons(countries: DataFrame, test_zones: DataFrame) -> DataFrame:
    """Return the polygons of each test's active zones. A zone that is defined twice yields two rows."""
    zones = get_active_zones(countries)
    return zones.join(test_zones, ZONE_KEYS).select(
        *zones.columns, "test_name", "test_id"
    )


def build_test_zone_cover(polygons: DataFrame, edge_model: EdgeModel) -> ZoneCover:
    """Tile each distinct zone shape into cells once, collecting the tests that use it in ``tests``."""
    # Shapes are small but expensive to tile, so adaptive query execution would coalesce them into too few partitions.
    repartitioned = polygons.repartition(
        polygons.sparkSession.sparkContext.defaultParallelism, *ZONE_KEYS
    )
    shapes = repartitioned.groupBy(*ZONE_KEYS, "zone_shape").agg(
        collect_list("test_id").alias("tests")
    )
    return ZoneCover(
        shapes,
        [*ZONE_KEYS, "tests"],
        edge_model,
        choose_tile_size(polygons, edge_model),
    )


def inside_tested_zones(
    points: DataFrame,
    cover: ZoneCover,
    keys: Sequence[str],
    lon: str,
    lat: str,
    how: str = "semi",
) -> DataFrame:
    """Keep the rows whose point lies in one of their test's zones. A semi join returns each row at most once.

    An inner join returns one row per distinct matching shape and adds ``polygon_rows``, how often the test lists it.
    """
    matched = cover.join(
        points, keys, lon, lat, how, also="array_contains(tests, experiment_id)"
    )
    if how == "semi":
        return matched
    polygon_row_count = expr("size(tests) - size(array_remove(tests, experiment_id))")
    return matched.withColumn("polygon_rows", polygon_row_count).drop("tests")


def explode_polygon_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``polygon_rows`` times and drop that column."""
    return df.withColumn(
        "polygon_rows", explode(sequence(lit(1), "polygon_rows"))
    ).drop("polygon_rows")


def valid_schemes(
    setups: DataFrame, groups: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Return the allowed price schemes for each target group and variant.

    They are derived from the setups unless ``config.scheme_combinations`` overrides them.
    """
    if config.scheme_combinations is None:
        group_keys = ["entity_id", "test_name", "test_id", "vendor_group_id"]
        group_names = groups.selectExpr(
            *group_keys, "tg_name AS target_group"
        ).distinct()
        allowed_schemes = setups.select(*group_keys, inline("variations")).join(
            group_names, group_keys
        )
    else:
        combination = explode(
            lit(list(config.scheme_combinations)).cast("array<string>")
        )
        parts = [
            split_part("listed", lit(COMBINATION_SEPARATOR), lit(n)) for n in (1, 2, 3)
        ]
        allowed_schemes = setups.withColumn("listed", combination).withColumns(
            {
                "target_group": parts[0],
                "variant": parts[1],
                "scheme_id": parts[2].cast("bigint"),
            }
        )
    return (
        rename_to_experiment_id(allowed_schemes)
        .filter("variant IS NOT NULL AND scheme_id IS NOT NULL")
        .select(*_SCHEME_KEYS)
        .distinct()
        .withColumn(
            "combination",
            concat_ws(COMBINATION_SEPARATOR, "target_group", "variant", "scheme_id"),
        )
    )


def get_marketplace_entities(entities: DataFrame) -> DataFrame:
    """Return the entities that are open marketplaces, with their region and country.

    The ids are filtered inside the array, before exploding. Spark would propagate a row-level filter to every large
    table joined with the result, and it does not build a runtime Bloom filter from a scan with a LIKE predicate.
    """

    def is_open_marketplace(entity_id: Column) -> Column:
        return ~reduce(
            operator.or_,
            map(entity_id.like, NON_MARKETPLACE_PATTERNS),
            entity_id.isin(*EXCLUDED_ENTITIES),
        )

    marketplace_id = explode(
        F.filter("platforms.entity_id", is_open_marketplace)
    ).alias("entity_id")
    return entities.select("region", marketplace_id, "country_iso", "country_name")


def active_entities(entities: DataFrame, session_orders: DataFrame) -> DataFrame:
    """Return the marketplace entities that have at least one order."""
    marketplaces = get_marketplace_entities(entities)
    entities_with_orders = session_orders.select("entity_id").distinct()
    return marketplaces.join(entities_with_orders, "entity_id").select(
        *marketplaces.columns
    )


def with_target_group(rows: DataFrame, groups: DataFrame, vendor: str) -> DataFrame:
    """Add ``target_group`` by joining on the column named by ``vendor``. A vendor in two groups yields two rows."""
    target_vendors = rename_to_experiment_id(groups).selectExpr(
        *EXPERIMENT_KEYS, f"vendor_code AS {vendor}", "tg_name AS target_group"
    )
    return rows.join(target_vendors, [*EXPERIMENT_KEYS, vendor], "left").withColumn(
        "target_group", coalesce("target_group", lit(NON_TARGET_GROUP))
    )


def with_scheme_check(rows: DataFrame, schemes: DataFrame) -> DataFrame:
    """Add ``scheme_ok``, which is false when a target-group vendor was served a scheme not allowed for its variant."""
    is_non_target = col("target_group").isin(NON_TARGET_GROUP, UNKNOWN_VENDOR_GROUP)
    allowed_schemes = schemes.select(*_SCHEME_KEYS, lit(True).alias("scheme_ok"))
    return rows.join(allowed_schemes, _SCHEME_KEYS, "left").withColumn(
        "scheme_ok", isnotnull("scheme_ok") | is_non_target
    )


def drop_invalid_schemes(rows: DataFrame, schemes: DataFrame) -> DataFrame:
    """Drop the orders or events whose price scheme is not allowed for their target group and variant."""
    return (
        with_scheme_check(rows, schemes).filter("scheme_ok").selectExpr(*rows.columns)
    )
