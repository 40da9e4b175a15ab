"""Funnel counts and conversion rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, DateRange, ExperimentConfig
from feelift.incremental.daily_funnel import compute_funnel_for_ranges, summarise_funnel
from feelift.operators import conversion, sessions
from feelift.operators.grain import Grain
from feelift.plans.job import AnalysisJob
from feelift.plans.tables import ExperimentTables
from feelift.sources.store import TableStore


def cvr3_overall(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the funnel from vendor page to purchase per target group, treatment scope and whole test."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return conversion.compute_lower_funnel(
        tables.funnel_counts(Grain.OVERALL, upper_funnel=False)
    )


def cvr3_per_day(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the funnel from vendor page to purchase per day, scope and variant."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return conversion.compute_lower_funnel(
        tables.funnel_counts(Grain.PER_DAY, upper_funnel=False)
    )


def cvr2_overall(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the funnel from session start and vendor list to purchase, for the treatment scope and whole test."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return conversion.compute_upper_funnel(tables.funnel_counts(Grain.OVERALL))


def cvr2_per_day(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the funnel from session start and vendor list to purchase per day."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return conversion.compute_upper_funnel(tables.funnel_counts(Grain.PER_DAY))


def cvr_overall(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the funnel counts and all four conversion rates per scope and variant."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    return job.save(
        "cvr_overall",
        conversion.build_conversion_table(job.tables.funnel_counts(Grain.OVERALL)),
    )


def cvr_per_day(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the funnel counts and all four conversion rates per day, scope and variant."""
    job = AnalysisJob(spark, data_dir, config, output_dir)
    return job.save(
        "cvr_per_day",
        conversion.build_conversion_table(job.tables.funnel_counts(Grain.PER_DAY)),
    )


def cvr_by_location(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the conversion table using only sessions located inside the test's zones.

    Where zones overlap, a session is tagged with both, which lets out-of-zone traffic leak into a test.
    """
    tables = ExperimentTables.read(spark, data_dir, config)
    in_zone_sessions = sessions.filter_sessions_in_tagged_zone(
        tables.test_sessions, tables.lookups["cover"]
    )
    return conversion.build_conversion_table(
        tables.using(test_sessions=in_zone_sessions).funnel_counts(Grain.OVERALL)
    )


def conversion_for_date_ranges(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    ranges: Sequence[DateRange] | None = None,
) -> DataFrame:
    """Write mergeable daily aggregates and roll them up into the exact lower funnel for each date range.

    ``ranges`` defaults to every span of consecutive calendar weeks in the test.
    """
    store = TableStore(spark, output_dir)
    summarise_funnel(store, ExperimentTables.read(spark, data_dir, config))
    return compute_funnel_for_ranges(
        store, config.runs_of_weeks if ranges is None else ranges
    )
