"""Queries for pricing logs and app events, from the raw logs to the enriched session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.plans.job import AnalysisJob
from feelift.plans.tables import ExperimentTables


def pricing_log_rows(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the pricing calls in each experiment's zones as distinct (call, vendor, experiment) rows."""
    return ExperimentTables.read(spark, data_dir, config).pricing_log_rows


def last_price_seen(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest price scheme shown for each pricing session and vendor."""
    return ExperimentTables.read(spark, data_dir, config).last_price_seen


def session_events(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the deduplicated app events in each experiment's zones, with the vendor's target group."""
    return ExperimentTables.read(spark, data_dir, config).session_events


def sessions_with_price(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return session events joined to the latest price scheme shown for their vendor."""
    return ExperimentTables.read(spark, data_dir, config).sessions_with_price


def clean_sessions(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return session events, excluding those where a target-group vendor was shown with an invalid scheme."""
    return ExperimentTables.read(spark, data_dir, config).clean_sessions


def session_event_strings(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the event types recorded for each session and target group."""
    return ExperimentTables.read(spark, data_dir, config).session_event_strings


def treatment_scope(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the groups and vendors each session was exposed to, and whether it counts as treated."""
    return ExperimentTables.read(spark, data_dir, config).treatment_scope


def enriched_sessions(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and return the cleaned session events, enriched with session-level exposure."""
    return AnalysisJob(spark, data_dir, config, output_dir).enrich_sessions_in_place()
