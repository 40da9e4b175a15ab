"""Tests for resampling, raking and identity stitching against brute-force reference implementations."""

from collections import defaultdict
from math import comb

import numpy as np
import pytest

from feelift.inference.resampling import (
    bootstrap_profit_interval,
    permutation_profit_test,
    split_without_replacement,
)
from feelift.queries import inference
from tests.marketplace import at, collect_as_dict
from tests.sql_check import SqlReferenceResults


def create_outcomes_df(spark, experiments, num_partitions=3):
    rows = [
        ("e", experiment_id, variant, float(profit))
        for experiment_id, profits_by_variant in enumerate(experiments)
        for variant, profits in profits_by_variant.items()
        for profit in profits
    ]
    schema = (
        "entity_id string, experiment_id bigint, variant string, profit_local double"
    )
    return spark.createDataFrame(rows, schema).repartition(num_partitions)


def generate_skewed_profits(seed, size, scale):
    """Generate realistic profits: zero-inflated, long-tailed and occasionally negative."""
    rng = np.random.default_rng(seed)
    return np.round(
        (rng.lognormal(0, 1.3, size) * scale - 1) * (rng.random(size) < 0.6), 2
    )


def test_bootstrap_interval_matches_naive_resampling(spark):
    profits_by_variant = {
        "Control": generate_skewed_profits(1, 1500, 5),
        "Variation1": generate_skewed_profits(2, 90, 9),
        "Variation2": [1.0] * 29 + [0.0] * 99,
    }
    result_df = bootstrap_profit_interval(
        create_outcomes_df(
            spark,
            [profits_by_variant, {"Variation1": profits_by_variant["Variation1"]}],
        )
    )
    actual = collect_as_dict(
        result_df, "experiment_id variant", "n_control difference ci_low ci_high"
    )

    rng = np.random.default_rng(0)
    bootstrap_means = {
        variant: rng.choice(profits, (10_000, len(profits))).mean(1)
        for variant, profits in profits_by_variant.items()
    }
    bootstrap_diffs = bootstrap_means["Variation1"] - bootstrap_means["Control"]
    observed_diff = round(
        profits_by_variant["Variation1"].mean() - profits_by_variant["Control"].mean(),
        6,
    )
    assert actual[0, "Variation1"][:2] == (1500, observed_diff)
    assert actual[0, "Variation1"][2:] == pytest.approx(
        np.quantile(bootstrap_diffs, [0.025, 0.975]), abs=0.25 * bootstrap_diffs.std()
    )
    assert actual[0, "Variation2"][2:] == (None, None)
    assert actual[1, "Variation1"] == (0, None, None, None)


def test_permutation_p_values_match_monte_carlo_and_exact_test_with_ties(spark):
    skewed = {
        "Control": generate_skewed_profits(3, 900, 5),
        "Variation1": generate_skewed_profits(4, 700, 5.5),
    }
    tied = {
        "Control": [0.1] * 2 + [0] * 38,
        "Variation1": [0.1] * 6 + [0] * 34,
        "Variation2": [5] * 29,
    }
    constant = {"Control": [0.3] * 30, "Variation1": [0.3] * 50}
    actual = collect_as_dict(
        permutation_profit_test(create_outcomes_df(spark, [skewed, tied, constant])),
        "experiment_id variant",
        "p_value",
    )

    permutations = np.random.default_rng(0).permuted(
        np.tile(np.concatenate([*skewed.values()]), (5000, 1)), axis=1
    )
    abs_diffs = np.abs(permutations[:, :900].mean(1) - permutations[:, 900:].mean(1))
    monte_carlo_p_value = np.mean(
        abs_diffs >= abs(skewed["Control"].mean() - skewed["Variation1"].mean())
    )
    exact_p_value = sum(
        comb(8, k) * comb(72, 40 - k) for k in (0, 1, 2, 6, 7, 8)
    ) / comb(80, 40)
    assert 0.05 < monte_carlo_p_value < 0.95
    assert actual[0, "Variation1"] == pytest.approx(monte_carlo_p_value, abs=0.04)
    assert actual[1, "Variation1"] == pytest.approx(exact_p_value, abs=0.04)
    assert (actual[1, "Variation2"], actual[2, "Variation1"]) == (None, 1.0)


@pytest.mark.parametrize("method", [bootstrap_profit_interval, permutation_profit_test])
def test_resampling_does_not_depend_on_row_order_or_partitions(spark, method):
    profits_by_variant = {
        "Control": generate_skewed_profits(5, 800, 5),
        "Variation1": generate_skewed_profits(6, 800, 5),
    }
    reversed_profits = {
        variant: profits[::-1]
        for variant, profits in reversed(profits_by_variant.items())
    }
    assert (
        method(create_outcomes_df(spark, [profits_by_variant], 1)).collect()
        == method(create_outcomes_df(spark, [reversed_profits], 7)).collect()
    )


def test_blockwise_resampling_preserves_exact_sample_size(spark):
    # An off-by-one sample size would shift a mean by 1,000 times the true difference.
    profits = 1e6 + np.arange(1000) / 100
    outcomes_df = create_outcomes_df(
        spark, [{"Control": profits, "Variation1": profits + 1}]
    )
    interval = bootstrap_profit_interval(outcomes_df).first()
    assert (interval.ci_low, interval.ci_high) == pytest.approx(
        (0.747, 1.253), abs=0.04
    )
    assert permutation_profit_test(outcomes_df).first().p_value < 0.001


def test_sampling_without_replacement_has_expected_mean_and_std_for_billions_of_devices():
    sampled_counts = split_without_replacement(
        np.random.default_rng(1), 3 * 10**10, 10**10, np.full(20_000, 2 * 10**10)
    )
    expected_std = (2e10 * 0.75 * 0.25 * 0.5) ** 0.5
    assert (sampled_counts.mean(), sampled_counts.std()) == pytest.approx(
        (1.5e10, expected_std), abs=0.03 * expected_std
    )


def test_raking_matches_per_session_reweighting(spark, messy_dir):
    sessions_by_variant = defaultdict(list)
    for row in SqlReferenceResults(messy_dir).query("""
        SELECT entity_id, experiment_id, variant, events_ga_session_id,
            ifnull(min(platform), 'none') AS platform, ifnull(min(customer_status), 'none') AS status
        FROM session_events WHERE events_ga_session_id IS NOT NULL GROUP BY ALL
    """).to_pylist():
        sessions_by_variant[
            row["entity_id"], row["experiment_id"], row["variant"]
        ].append((row["platform"], row["status"]))

    expected = {}
    for variant_key, cells in sessions_by_variant.items():
        variant_cells = np.array(cells)
        control_cells = np.array(
            sessions_by_variant.get((*variant_key[:2], "Control"), [])
        ).reshape(-1, 2)
        weights = np.ones(len(variant_cells))
        for dimension in [0, 1] * 50:
            for value in set(variant_cells[:, dimension]) & set(
                control_cells[:, dimension]
            ):
                mask = variant_cells[:, dimension] == value
                weights[mask] *= (
                    len(variant_cells)
                    * np.mean(control_cells[:, dimension] == value)
                    / weights[mask].sum()
                )
        expected |= {
            (*variant_key, *cell): weight for cell, weight in zip(cells, weights)
        }

    result_df = inference.raking_weights(spark, messy_dir)
    actual = collect_as_dict(
        result_df, "entity_id experiment_id variant platform customer_status", "weight"
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_identity_stitching_links_devices_transitively_but_not_via_nulls_or_across_entities(
    market,
):
    edges = [
        ("d3", "c1"),
        ("d2", "c1"),
        ("d2", "c2"),
        ("d1", "c2"),
        ("d1", None),
        ("d4", None),
        ("c1", "d4"),
    ]
    for device_id, cookie_id in edges:
        market.session("s", device=device_id, fullvisitor_id=cookie_id)
    market.session("s", device="d5", fullvisitor_id="c1", entity_id="elsewhere")
    assert collect_as_dict(
        market.run(inference.identity_stitching),
        "perseus_client_id",
        "person_id device_count cookie_count",
    ) == {
        **dict.fromkeys(["d1", "d2", "d3"], ("d1", 3, 2)),
        "d4": ("d4", 1, 0),
        "c1": ("c1", 1, 1),
        "d5": ("d5", 1, 1),
    }


def test_identity_stitching_resolves_long_device_chain_to_one_person(market):
    for edge_index in range(6000):
        market.session(
            "s",
            device=f"d{edge_index // 2}",
            fullvisitor_id=f"c{(edge_index + 1) // 2}",
            priced=False,
        )
    persons_df = (
        market.run(inference.identity_stitching)
        .groupBy("person_id", "device_count", "cookie_count")
        .count()
    )
    assert persons_df.collect() == [("d0", 3000, 3001, 3000)]


def test_orders_are_attributed_to_first_exposure_variant(market):
    market.session("first", variant="Variation2", device="d")
    market.session("second", variant="Control", device="d", when=at(minutes=1))
    market.session("idle", device="idle")
    market.rows["session_orders"].append(
        market.order(1, perseus_client_id="d") | {"gmv_local": 30.0}
    )
    market.order(
        2, perseus_client_id="d", when=at(days=-3), vertical_type="pets", gmv_local=7.0
    )
    market.order(3, perseus_client_id="never exposed")
    outcomes_df = market.run(inference.device_outcomes)
    assert collect_as_dict(
        outcomes_df, "perseus_client_id", "variant order_count gmv_local pre_gmv_local"
    ) == {
        "d": ("Variation2", 1, 30.0, 7.0),
        "idle": ("Control", 0, 0.0, 0.0),
    }
