"""Model fitting, predictions and recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.models import clustering, costs, elasticity, propensity, rollout, traffic
from feelift.operators.conversion import build_conversion_table
from feelift.operators.grain import Grain
from feelift.operators.kpis import order_kpis, compute_scope_totals
from feelift.plans.tables import ExperimentTables
from feelift.sources.raw import RawSources

# Predictive models train on data before this date; data from this date onwards is held out for evaluation.
HOLDOUT_START_DATE = date(2022, 6, 6)


def fee_elasticity(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the elasticity of purchase probability with respect to the delivery fee, per target group."""
    tables = ExperimentTables.read(spark, data_dir, config)
    priced_events = tables.using(session_events=tables.events).clean_sessions
    return elasticity.estimate_fee_elasticity(priced_events, tables.clean_orders)


def delivery_cost_model(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict delivery cost from distance, travel time and delay, for imputing missing costs."""
    sources = RawSources(spark, data_dir)
    return costs.predict_delivery_costs(
        sources["session_orders"], sources["delivery_timings"], holdout_from
    )


def conversion_propensity(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each session's conversion probability using only features available at session start."""
    return propensity.predict_conversion_propensity(
        RawSources(spark, data_dir)["app_sessions"], holdout_from
    )


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into four segments by basket value, commission and minimum order value."""
    return clustering.cluster_vendors(RawSources(spark, data_dir)["session_orders"])


def best_variant_per_vendor(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the most profitable variant for each target-group vendor, with a rollout recommendation."""
    tables = ExperimentTables.read(spark, data_dir, config)
    return rollout.select_best_variant_per_vendor(
        tables.clean_events,
        tables.clean_orders,
        tables.target_groups,
        tables.valid_schemes,
    )


def automated_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device a bot score from 0 to 1 based on its behaviour, with the contributing reasons."""
    sources = RawSources(spark, data_dir)
    device_features = traffic.compute_device_features(
        sources["pricing_logs"], sources["app_sessions"]
    )
    return traffic.score_bot_traffic(device_features)


def cvr_without_automated_traffic(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the conversion table with bot traffic excluded from the session and user counts."""
    tables = ExperimentTables.read(spark, data_dir, config)
    bot_scores = automated_traffic_scores(spark, data_dir)
    human_sessions = traffic.exclude_bot_sessions(
        tables.sources["app_sessions"], bot_scores
    )
    return build_conversion_table(
        tables.with_sources(app_sessions=human_sessions).funnel_counts(Grain.OVERALL)
    )


def order_kpis_with_filled_costs(
    spark: SparkSession, data_dir: str, config: ExperimentConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute order KPIs with missing delivery costs imputed, so that profit is also available for those orders."""
    tables = ExperimentTables.read(spark, data_dir, config)
    predictions = delivery_cost_model(spark, data_dir)
    imputed_costs = costs.impute_costs(
        tables.delivery_costs, predictions, tables.sources["session_orders"]
    )
    return order_kpis(
        compute_scope_totals(
            tables.using(delivery_costs=imputed_costs).clean_orders,
            Grain.OVERALL,
            config,
        )
    )
