"""Tests for device-level statistical inference, using examples small enough to verify by hand."""

import math

import pytest

from feelift.inference import means
from feelift.queries import inference
from tests.marketplace import at, collect_as_dict

OUTCOMES_SCHEMA = (
    "order_count bigint, gmv_local double, profit_local double, pre_gmv_local double"
)


def create_outcomes_df(spark, **devices_by_variant):
    """Create device outcomes from (order count, GMV, pre-period GMV) tuples. Profit is 10% of GMV."""
    rows = [
        ("e", 1, variant, order_count, float(gmv), gmv / 10, float(pre_gmv))
        for variant, devices in devices_by_variant.items()
        for order_count, gmv, pre_gmv in devices
    ]
    return spark.createDataFrame(
        rows,
        f"entity_id string, experiment_id bigint, variant string, {OUTCOMES_SCHEMA}",
    )


def two_sided_p_value(z):
    return math.erfc(abs(z) / math.sqrt(2))


def approx_values(*values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture
def small(spark):
    return create_outcomes_df(
        spark,
        Control=[(0, 0, 0), (1, 10, 0), (2, 20, 6)],
        Variation1=[(1, 20, 0), (3, 40, 4)],
        Variation2=[(1, 18, 2)],
    )


def test_means_are_compared_with_unequal_variances(small):
    # Control has mean 10 and variance 100; Variation1 has mean 30 and variance 200.
    std_error = math.sqrt(100 / 3 + 200 / 2)
    actual = collect_as_dict(
        means.device_mean_test(small),
        "variant metric",
        "difference std_error ci_low ci_high p_value",
    )
    margin = 1.96 * std_error
    assert actual["Variation1", "gmv_local"] == approx_values(
        20, std_error, 20 - margin, 20 + margin, two_sided_p_value(20 / std_error)
    )
    assert actual["Variation2", "gmv_local"] == (8, None, None, None, None)


def test_minimum_detectable_effect_is_2_8_standard_errors(small):
    mde = 2.8016 * math.sqrt(100 / 3 + 200 / 2)
    actual = collect_as_dict(
        means.detectable_effects(small),
        "variant metric",
        "detectable_change detectable_lift devices_needed",
    )
    assert actual["Variation1", "gmv_local"] == approx_values(
        mde, mde / 10, math.ceil(5 * (mde / 10 / 0.02) ** 2)
    )


def test_ratio_metric_std_error_uses_delta_method(small):
    # Control has a GMV of exactly 10 per order. Variation1 averages 15, with residuals of 5 and -5 and a mean of 2 orders.
    std_error = math.sqrt(50 / 2) / 2
    actual = collect_as_dict(
        means.ratio_metric_test(small),
        "variant metric",
        "ratio_variant ratio_control std_error p_value",
    )
    assert actual["Variation1", "gmv_per_order"] == approx_values(
        15, 10, std_error, two_sided_p_value(2)
    )
    assert actual["Variation1", "profit_per_order"] == approx_values(
        1.5, 1, std_error / 10, two_sided_p_value(2)
    )


def test_cuped_adjusts_lift_for_pre_period_gmv(spark):
    outcomes_df = create_outcomes_df(
        spark, Control=[(1, 1, 0), (1, 3, 2)], Variation1=[(1, 4, 2), (1, 8, 4)]
    )
    # Pooled over all devices, the centered sums are Sxy = 14, Sxx = 8 and Syy = 26. The adjusted values are 4.5, 3 and 4, 4.5.
    std_error = math.sqrt(1.125 / 2 + 0.125 / 2)
    lift = means.pre_period_adjusted_lift(outcomes_df).first()
    assert tuple(lift)[3:] == approx_values(
        1.75, 4, 0.5, std_error, two_sided_p_value(0.5 / std_error), 1.75 * 14 / 26
    )


def test_single_outlier_does_not_raise_winsorization_cap(spark):
    control_devices = [(1, 20 + i % 11, 0) for i in range(1000)]
    variant_devices = [(1, gmv - 3, 0) for _, gmv, _ in control_devices[1:]]
    outcomes_df = create_outcomes_df(
        spark, Control=control_devices, Variation1=[*variant_devices, (1, 1_000_000, 0)]
    )
    actual = collect_as_dict(
        means.device_mean_test(means.winsorize(outcomes_df)),
        "metric",
        "n_variant difference p_value",
    )
    assert actual["gmv_local"] == approx_values(1000, -3 + (30 - 17) / 1000, 0)


def test_detects_pre_period_imbalance(market):
    for i, (variant, pre_gmv) in enumerate(
        [("Control", 1), ("Control", 3), ("Variation1", 5), ("Variation1", 7)]
    ):
        market.session(f"s{i}", variant=variant, device=f"device-{i}")
        market.order(i, when=at(days=-3), gmv_local=float(pre_gmv))
    actual = collect_as_dict(
        market.run(inference.pre_period_balance),
        "metric",
        "difference std_error p_value",
    )
    assert actual == {
        "pre_gmv_local": approx_values(
            4, math.sqrt(2), two_sided_p_value(4 / math.sqrt(2))
        )
    }
