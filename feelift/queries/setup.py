"""Queries for experiment setup: target groups, zones, price schemes and entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.operators import areas, setup
from feelift.plans.job import AnalysisJob
from feelift.plans.tables import ExperimentTables
from feelift.sources.raw import RawSources


def target_groups(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each experiment's vendors with their target group name (TG1, TG2, ...)."""
    return ExperimentTables.read(spark, data_dir, config).target_groups


def experiment_zones(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the zones included in each experiment."""
    return ExperimentTables.read(spark, data_dir, config).experiment_zones


def zone_polygons(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the polygons of each experiment's active zones from the countries source."""
    return ExperimentTables.read(spark, data_dir, config).zone_polygons


def valid_schemes(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the valid combinations of target group, variant and price scheme for each experiment."""
    return ExperimentTables.read(spark, data_dir, config).valid_schemes


def active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active marketplaces that have orders, with their region."""
    sources = RawSources(spark, data_dir)
    return setup.active_entities(sources["entities"], sources["session_orders"])


def multipart_area_import(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Save each experiment's area as well-known text (WKT), read it back and count the pricing calls inside it."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    pricing_calls = config.restrict(job.sources["pricing_logs"], day=None)
    wkt_areas = job.save("test_areas", areas.zones_to_wkt(job.tables.zone_polygons))
    return areas.count_calls_in_areas(wkt_areas, pricing_calls, config.edges)
