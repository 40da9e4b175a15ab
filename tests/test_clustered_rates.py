"""Tests for device-clustered conversion significance, compared with a pure-Python reference and the session-level p-value."""

import math
from random import Random

import pytest

from feelift.queries.inference import clustered_conversion_test
from feelift.terms import PURCHASE_EVENT, SHOP_PAGE_EVENT

KEY_COLUMNS = "entity_id experiment_id target_group variant variable"


def rate_and_variance(devices: list[tuple[int, int]]) -> tuple[float, float]:
    conversions, sessions = map(sum, zip(*devices))
    residual_sum_of_squares = sum(
        (x - n * conversions / sessions) ** 2 for x, n in devices
    )
    return conversions / sessions, residual_sum_of_squares / sessions**2 * len(
        devices
    ) / (len(devices) - 1)


def test_within_device_correlation_increases_standard_error(market):
    rng = Random(2)
    counts_by_variant = {"Control": [], "Variation1": []}
    for variant, device_counts in counts_by_variant.items():
        for i in range(40):
            device_converts = rng.random() < 0.4
            num_sessions = rng.randint(3, 9)
            device = f"{variant}-{i}"
            device_counts.append((device_converts * num_sessions, num_sessions))
            for session in [*range(num_sessions), 0]:
                events = [
                    (SHOP_PAGE_EVENT, "a"),
                    *[(PURCHASE_EVENT, "a")] * device_converts,
                ]
                market.session(
                    f"{device}-{session}", *events, variant=variant, device=device
                )
    for device in ("first", "second"):
        market.session(
            "shared", (SHOP_PAGE_EVENT, "a"), (PURCHASE_EVENT, "a"), device=device
        )
    for session in ("no device", "none either"):
        market.session(session, (SHOP_PAGE_EVENT, "a"))["sessions"][
            "perseus_client_id"
        ] = None
    counts_by_variant["Control"] += [(1, 1), (0, 1), (0, 1)]
    market.session("alone", (SHOP_PAGE_EVENT, "other"), variant="Variation1")

    (control_rate, control_variance), (variant_rate, variant_variance) = map(
        rate_and_variance, counts_by_variant.values()
    )
    standard_error = math.sqrt(control_variance + variant_variance)
    actual = {
        (row.target_group, row.variable): row
        for row in market.run(clustered_conversion_test).collect()
    }
    tg1_row = actual["TG1", "CVR3"]
    no_control_row = actual["Non_TG", "CVR3"]
    assert (tg1_row.devices_variant, tg1_row.devices_control) == (40, 43)
    assert (
        tg1_row.rate_variant,
        tg1_row.rate_control,
        tg1_row.standard_error,
    ) == pytest.approx((variant_rate, control_rate, standard_error))
    assert tg1_row.p_value == pytest.approx(
        math.erfc(abs(variant_rate - control_rate) / standard_error / math.sqrt(2)),
        abs=1e-4,
    )
    assert tg1_row.design_effect > 5 and tg1_row.p_value > tg1_row.session_p_value
    assert (
        no_control_row.rate_variant,
        no_control_row.rate_control,
        no_control_row.p_value,
    ) == (0, None, None) and ("TG1", "CVR") not in actual
