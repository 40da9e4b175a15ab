"""Statistical tests and weighting with the device as the unit of analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.inference import (
    calibration,
    clustered_rates,
    devices,
    identity,
    means,
    raking,
    resampling,
)
from feelift.plans.tables import ExperimentTables
from feelift.sources.raw import RawSources
from feelift.sources.scratch import materialize
from feelift.terms import CONTROL


def test_exposures(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each device's first exposure to a test, flagging devices exposed to multiple variants."""
    return ExperimentTables.read(spark, data_dir, config).exposures


def device_outcomes(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each exposed device's orders, order value and profit during the test, plus its pre-period order value."""
    return ExperimentTables.read(spark, data_dir, config).device_outcomes


def device_mean_test(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test mean orders, order value and profit per device against Control."""
    return means.device_mean_test(device_outcomes(spark, data_dir, config))


def ratio_metric_test(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test value and profit per order against Control, accounting for multiple orders per device."""
    return means.ratio_metric_test(device_outcomes(spark, data_dir, config))


def pre_period_adjusted_lift(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the lift in order value, using each device's pre-period spend as a covariate to reduce variance."""
    return means.pre_period_adjusted_lift(device_outcomes(spark, data_dir, config))


def bootstrap_profit_interval(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the change in profit per device, without assuming normality."""
    return resampling.bootstrap_profit_interval(
        device_outcomes(spark, data_dir, config)
    )


def permutation_profit_test(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute a permutation test p-value for the change in profit per device."""
    return resampling.permutation_profit_test(device_outcomes(spark, data_dir, config))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve devices to persons through shared cookies, so that reinstalls do not count as new users."""
    return identity.stitch_identities(RawSources(spark, data_dir)["app_sessions"])


def person_contamination(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count persons exposed to multiple variants of a test after identity stitching."""
    tables = ExperimentTables.read(spark, data_dir, config)
    identities = identity.stitch_identities(
        config.restrict(tables.sources["app_sessions"], day=None)
    )
    return identity.person_contamination(tables.exposed_sessions, identities)


def raking_weights(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute raking weights that match each variant's sessions to Control's platform and customer status marginals."""
    return raking.compute_raking_weights(
        ExperimentTables.read(spark, data_dir, config).exposed_sessions
    )


def pre_period_balance(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test whether pre-period spend per device is balanced across variants."""
    return means.device_mean_test(
        device_outcomes(spark, data_dir, config), metrics=["pre_gmv_local"]
    )


def detectable_effects(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each test's minimum detectable effect (MDE) per device and the sample size needed to detect a 2% lift."""
    return means.detectable_effects(device_outcomes(spark, data_dir, config))


def novelty_effects(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test orders and profit per device by week since first exposure to detect novelty effects."""
    tables = ExperimentTables.read(spark, data_dir, config)
    weekly_outcomes = devices.compute_weekly_outcomes(
        tables.exposures, tables.clean_orders, config
    )
    return means.device_mean_test(
        weekly_outcomes,
        ["order_count", "profit_local"],
        by=["exposure_week", "complete_week"],
    )


def winsorized_mean_test(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the per-device tests on winsorized outcomes to check whether outliers drive the result."""
    return means.device_mean_test(
        means.winsorize(materialize(device_outcomes(spark, data_dir, config)))
    )


def false_positive_calibration(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the false positive rate of the conversion tests over 256 A/A splits of Control's devices."""
    tables = ExperimentTables.read(spark, data_dir, config)
    control_tables = tables.with_sources(
        app_sessions=tables.sources["app_sessions"].filter(
            f"sessions.variant = '{CONTROL}'"
        )
    )
    return calibration.compute_false_positive_rates(
        calibration.count_sessions_by_split(
            control_tables.flagged_visits(upper_funnel=True)
        )
    )


def clustered_conversion_test(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the report's conversion tests with standard errors clustered by device."""
    visits = ExperimentTables.read(spark, data_dir, config).flagged_visits(
        upper_funnel=True
    )
    rates = clustered_rates.compute_rates_with_variance(
        clustered_rates.count_sessions_per_device(visits)
    )
    return clustered_rates.run_clustered_tests(rates)
