"""Per-device exposure and outcome tables used as input to unit-level tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
    zeroifnull,
)

from feelift.config import ExperimentConfig
from feelift.functions.decimals import decimal_sum
from feelift.sources.scratch import materialize
from feelift.terms import (
    COMPLETED_STATUS,
    DATE_COL,
    DEVICE_ID_COL,
    SESSION_ID_COL,
    EXPERIMENT_KEYS,
)

TEST_DEVICE_KEYS = [DEVICE_ID_COL, *EXPERIMENT_KEYS]


def exposures(sessions: DataFrame) -> DataFrame:
    """Return each device's first variant and exposure date per test, flagging devices that saw multiple variants."""
    session_start = col("dps_session_timestamp")
    exposure_sort_key = struct(
        DATE_COL,
        session_start.isNull().alias("start_unknown"),
        session_start,
        "variant",
    )
    return (
        sessions.filter(isnotnull(DEVICE_ID_COL))
        .groupBy(*TEST_DEVICE_KEYS)
        .agg(
            F.min(exposure_sort_key).alias("first"),
            count_distinct(SESSION_ID_COL).alias("session_count"),
            size(collect_set("variant")).cast("bigint").alias("variant_count"),
        )
        .selectExpr(
            *EXPERIMENT_KEYS,
            DEVICE_ID_COL,
            "first.variant",
            f"first.{DATE_COL} AS first_date",
            "session_count",
            "variant_count",
            "variant_count > 1 AS contaminated",
        )
    )


def _aggregate_spend_by_buyer(
    orders: DataFrame, buyer_keys: Sequence[str], amount_cols: Mapping[str, str]
) -> DataFrame:
    """Count orders and sum amounts per buyer, deduplicating each order by taking the maximum of each amount."""
    return (
        orders.filter(isnotnull(DEVICE_ID_COL))
        .groupBy(*buyer_keys, "order_id")
        .agg(*(F.max(column).alias(name) for name, column in amount_cols.items()))
        .groupBy(*buyer_keys)
        .agg(
            count("*").alias("order_count"),
            *(decimal_sum(name).cast("double").alias(name) for name in amount_cols),
        )
    )


def device_outcomes(
    exposed_devices: DataFrame,
    clean_orders: DataFrame,
    session_orders: DataFrame,
    config: ExperimentConfig,
) -> DataFrame:
    """Return each exposed device's test-period and pre-period order totals, or zero if it has no orders.

    All of a device's orders are attributed to its first variant (intention to treat), which keeps the
    comparison randomised even if the device later changed variant.
    """
    device_keys = [DEVICE_ID_COL, "entity_id"]
    pre_period_orders = config.restrict(session_orders, day=None).filter(
        (col("delivery_status") == COMPLETED_STATUS)
        & (col(DATE_COL) < config.start_date)
    )
    pre_period_spend = _aggregate_spend_by_buyer(
        pre_period_orders, device_keys, {"pre_gmv_local": "gmv_local"}
    ).drop("order_count")
    test_spend = _aggregate_spend_by_buyer(
        clean_orders,
        TEST_DEVICE_KEYS,
        {"gmv_local": "gmv_local", "profit_local": "gross_profit_local"},
    )
    outcome_cols = ("order_count", "gmv_local", "profit_local", "pre_gmv_local")
    return (
        exposed_devices.join(test_spend, TEST_DEVICE_KEYS, "left")
        .join(pre_period_spend, device_keys, "left")
        .select(
            *EXPERIMENT_KEYS,
            DEVICE_ID_COL,
            "variant",
            *(zeroifnull(name).alias(name) for name in outcome_cols),
        )
    )


def compute_weekly_outcomes(
    exposed_devices: DataFrame, clean_orders: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Compute each device's order count and profit per ``exposure_week``, numbered from 0 at its first exposure.

    A device's last week may be truncated by the end of the analysis period. ``complete_week`` is false for such
    weeks, so that recently exposed devices are not mistaken for churned buyers.
    """
    week_keys = [*TEST_DEVICE_KEYS, "exposure_week"]
    exposed_devices = materialize(
        exposed_devices.select(*TEST_DEVICE_KEYS, "variant", "first_date")
    )
    daily_spend = _aggregate_spend_by_buyer(
        clean_orders,
        [*TEST_DEVICE_KEYS, DATE_COL],
        {"profit_local": "gross_profit_local"},
    )
    weekly_spend = (
        daily_spend.join(exposed_devices, TEST_DEVICE_KEYS)
        .withColumn("exposure_week", floor(datediff(DATE_COL, "first_date") / 7))
        .groupBy(*week_keys)
        .agg(
            F.sum("order_count").alias("order_count"),
            decimal_sum("profit_local").cast("double").alias("profit_local"),
        )
    )
    days_observed = datediff(lit(config.end_date), "first_date") + 1
    return (
        exposed_devices.withColumn(
            "exposure_week", explode(sequence(lit(0), ceil(days_observed / 7) - 1))
        )
        .withColumn("complete_week", 7 * (col("exposure_week") + 1) <= days_observed)
        .join(weekly_spend, week_keys, "left")
        .fillna(0, ["order_count", "profit_local"])
    )
