"""Approximate queries for exploratory analysis of very large tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.operators import pricing, sketches
from feelift.plans.job import AnalysisJob
from feelift.plans.tables import ExperimentTables


def approx_conversion_counts(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate session, purchase and user counts per scope and variant."""
    tables = ExperimentTables.read(spark, data_dir, config)
    quotes = pricing.filter_target_vendor_quotes(
        tables.quotes, tables.lookups["groups"]
    )
    return sketches.estimate_conversion_counts(
        tables.events, quotes, tables.lookups["schemes"]
    )


def approx_user_reach(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and total reach."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    daily_sketches = sketches.daily_user_sketches(job.tables.exposed_sessions)
    return sketches.estimate_user_reach(job.save("daily_user_sketches", daily_sketches))


def approx_order_quantiles(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate percentiles of fee paid, basket value, profit and delivery time per group and variant."""
    return sketches.estimate_order_quantiles(
        ExperimentTables.read(spark, data_dir, config).clean_orders
    )
