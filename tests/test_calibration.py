"""Tests for A/A splits of control-group devices, checked against a pure-Python reference."""

import hashlib
import math
from random import Random
from statistics import mean

import pytest

from feelift.queries.inference import false_positive_calibration
from feelift.terms import PURCHASE_EVENT, SHOP_PAGE_EVENT
from tests.marketplace import collect_as_dict

METRIC_COLUMNS = (
    "tested_splits significant_splits false_positive_rate variance_inflation"
)


def reference_z_score(visits: list[tuple], split: int) -> float:
    def assign_arm(device: str) -> int:
        return int.from_bytes(hashlib.sha256(device.encode()).digest()) >> split & 1

    n0, n1 = (
        len({session for session, device, _ in visits if assign_arm(device) == arm})
        for arm in (0, 1)
    )
    purchases = [visit for visit in visits if visit[2]]
    x0, x1 = (
        len({session for session, device, _ in purchases if assign_arm(device) == arm})
        for arm in (0, 1)
    )
    pooled_rate = (x0 + x1) / (n0 + n1)
    return (x1 / n1 - x0 / n0) / math.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n0 + 1 / n1)
    )


def test_within_device_correlation_inflates_variance(market):
    rng, visits = Random(1), []
    for device in range(60):
        device_converts = rng.random() < 0.4
        visits += [
            (f"s{device}-{i}", f"appareil é{device}", device_converts) for i in range(5)
        ]
        visits.append(
            (f"shared{device // 3}", f"appareil é{device}", rng.random() < 0.5)
        )
    for session, device, converted in visits + visits[:9]:
        market.session(
            session,
            (SHOP_PAGE_EVENT, "a"),
            *[(PURCHASE_EVENT, "a")] * converted,
            device=device,
        )
    market.session("varied", (PURCHASE_EVENT, "b"), variant="Variation1")
    market.session("no device", (PURCHASE_EVENT, "b"))["sessions"][
        "perseus_client_id"
    ] = None
    market.session(None, (PURCHASE_EVENT, "other"), device="no session id")

    z_scores = [reference_z_score(visits, split) for split in range(256)]
    significant_splits = sum(abs(z) > 1.96 for z in z_scores)
    variance_inflation = mean(z**2 for z in z_scores)
    actual = collect_as_dict(
        market.run(false_positive_calibration), "target_group variable", METRIC_COLUMNS
    )
    for key in [("TG1", "CVR3"), ("TS", "CVR")]:
        assert actual[key] == pytest.approx(
            (256, significant_splits, significant_splits / 256, variance_inflation)
        )
    assert variance_inflation > 3 and {scope for scope, _ in actual} == {
        "TG1",
        "Non_TG",
        "TS",
        "TGx_Non_TG",
    }
    assert (
        actual["TG1", "CVR"]
        == actual["TS", "mCVR4"]
        == actual["Non_TG", "CVR3"]
        == (0, 0, None, None)
    )
