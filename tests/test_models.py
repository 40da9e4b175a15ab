"""Validate models against holdout data, synthetic effects and optimality conditions."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from feelift import RawSources
from feelift.models import clustering, costs, elasticity, propensity
from feelift.queries import models
from feelift.terms import PURCHASE_EVENT, SHOP_PAGE_EVENT
from tests.marketplace import SCHEME_IDS, VARIANTS, at, collect_as_dict, make_setup_row
from tests.sql_check import SqlReferenceResults


def test_fee_response_fits_two_fees_exactly_and_is_null_for_degenerate_groups(spark):
    groups = {
        "falling": [(1.0, 100, 50), (3.0, 100, 20)],
        "steep": [(1000.0, 10**6, 10**6 - 1), (1000.01, 10**6, 1)],
        "separated": [(1.0, 5, 5), (2.0, 4, 2), (3.0, 5, 0)],
        "one fee": [(1.0, 5, 2)],
        "no buyers": [(1.0, 5, 0), (2.0, 5, 0)],
    }
    counts_df = spark.createDataFrame(
        [("e", 1, name, *row) for name, rows in groups.items() for row in rows],
        "entity_id string, experiment_id bigint, target_group string, fee double, visits bigint, purchases bigint",
    )
    fits = collect_as_dict(
        elasticity.fit_fee_response(counts_df),
        "target_group",
        "intercept slope elasticity",
    )
    slope = -math.log(2)
    assert fits.pop("falling") == pytest.approx((-slope, slope, slope * 2 * 0.65))
    assert fits.pop("steep")[1] == pytest.approx(-200 * math.log(10**6 - 1))
    assert set(fits.values()) == {(None, None, None)}


def test_fee_response_has_zero_gradient_on_visit_level_data(spark, messy_dir):
    visits = SqlReferenceResults(messy_dir).query("""
        SELECT * FROM (
            SELECT entity_id, experiment_id, target_group, scheme_id, events_ga_session_id, vendor_code,
                max(if(event_action = 'transaction', 1, 0)) AS y
            FROM clean_sessions WHERE events_ga_session_id IS NOT NULL AND vendor_code IS NOT NULL GROUP BY ALL
        ) NATURAL JOIN (
            SELECT entity_id, experiment_id, target_group, scheme_id, round(avg(dps_delivery_fee_local), 6) AS x
            FROM clean_orders GROUP BY ALL HAVING x IS NOT NULL
        )
    """)
    group_keys = ["entity_id", "experiment_id", "target_group"]
    result_df = models.fee_elasticity(spark, messy_dir)
    fits = collect_as_dict(
        result_df,
        " ".join(group_keys),
        "observations conversions intercept slope elasticity",
    )
    for key, group in visits.to_pandas().groupby(group_keys):
        observations, conversions, intercept, slope, fitted_elasticity = fits.pop(key)
        assert (observations, conversions) == (len(group), group.y.sum())
        converted_fees = group.x[group.y == 1]
        unconverted_fees = group.x[group.y == 0]
        assert (slope is not None) == (
            converted_fees.min() < unconverted_fees.max()
            and unconverted_fees.min() < converted_fees.max()
        )
        if slope is not None:
            residuals = group.y - 1 / (1 + np.exp(-intercept - slope * group.x))
            assert (residuals.sum(), residuals @ group.x) == pytest.approx(
                (0, 0), abs=1e-8
            )
            assert fitted_elasticity == pytest.approx(
                slope * group.x.mean() * (1 - group.y.mean())
            )
    assert not fits


def test_cost_model_beats_mean_baseline_on_holdout_without_leakage(spark, sample_dir):
    orders = (
        models.delivery_cost_model(spark, sample_dir)
        .toPandas()
        .set_index(["entity_id", "order_id"])
    )
    labeled = orders.dropna(subset="actual_cost")
    holdout = labeled[labeled.is_holdout]
    train_mean = labeled[~labeled.is_holdout].actual_cost.mean()
    mae = (holdout.actual_cost - holdout.predicted_cost).abs().mean()
    assert mae < 0.5 * (holdout.actual_cost - train_mean).abs().mean()
    assert orders.filled_cost.equals(orders.actual_cost.fillna(orders.predicted_cost))

    sources = RawSources(spark, sample_dir)
    inflated_df = sources["delivery_timings"].withColumn(
        "costs", expr("costs * if(created_date > '2022-06-09', 9, 1)")
    )
    refit_df = costs.predict_delivery_costs(
        sources["session_orders"], inflated_df, models.HOLDOUT_START_DATE
    )
    assert collect_as_dict(
        refit_df, "entity_id order_id", "predicted_cost"
    ) == pytest.approx(orders.predicted_cost.to_dict())


def test_costs_are_predicted_in_local_currency_per_entity(market):
    for order_id in range(40):
        for entity, currency_scale in (("cheap", 1), ("dear", 1000)):
            market.order(
                order_id,
                entity_id=entity,
                delivery_distance_m=100.0 * order_id,
                cost=currency_scale * (2 + 0.1 * order_id),
            )
    market.order(98, entity_id="dear", delivery_distance_m=3000.0, cost=None)
    market.order(
        99,
        entity_id="new",
        delivery_distance_m=math.nan,
        dps_travel_time=-1e9,
        cost=None,
    )
    predicted = collect_as_dict(
        market.run(models.delivery_cost_model), "entity_id order_id", "predicted_cost"
    )
    assert (predicted["cheap", 30], predicted["dear", 98]) == pytest.approx(
        (5, 5000), rel=0.01
    )
    assert 0 <= predicted["new", 99] < math.inf


def test_cost_model_is_robust_to_single_outlier(market):
    for order_id in range(200):
        market.order(
            order_id,
            delivery_distance_m=20.0 * order_id,
            cost=1e6 if order_id == 7 else 2 + 0.02 * order_id,
        )
    assert collect_as_dict(
        market.run(models.delivery_cost_model), "order_id", "predicted_cost"
    )[150] == pytest.approx(5, rel=0.05)


@pytest.mark.parametrize(
    ("cost", "expected"), [(None, None), (3.0, pytest.approx(3.0)), (-1.0, 0.0)]
)
def test_cost_model_handles_at_most_one_training_order(market, cost, expected):
    market.order(1, cost=cost)
    market.order(2, when=at(days=30), cost=50.0)
    assert collect_as_dict(
        market.run(models.delivery_cost_model), "order_id", "predicted_cost"
    ) == {1: expected, 2: expected}


def test_cost_imputation_yields_profit_for_every_order(market):
    market.order(1)
    market.order(2, cost=None, is_own_delivery=True)
    market.order(3, cost=None, is_own_delivery=False)
    totals = collect_as_dict(
        market.run(models.order_kpis_with_filled_costs),
        "target_group",
        "tot_del_costs_local tot_profit_local",
    )
    assert totals["TG1"] == (6.0, 18.0)


def test_propensity_ranks_holdout_sessions_without_label_leakage(spark, sample_dir):
    sessions = models.conversion_propensity(spark, sample_dir).toPandas()
    holdout = (
        sessions[sessions.is_holdout]
        .dropna(subset="converted")
        .astype({"converted": bool})
    )
    positive_scores = holdout.score[holdout.converted]
    negative_scores = holdout.score[~holdout.converted]
    auc = (
        1
        + np.sign(
            np.subtract.outer(positive_scores.to_numpy(), negative_scores.to_numpy())
        ).mean()
    ) / 2
    assert auc > 0.62
    assert holdout.score.mean() == pytest.approx(holdout.converted.mean(), abs=0.04)

    flipped_label = expr(
        "if(created_date > '2022-06-08', NOT has_transaction, has_transaction)"
    )
    flipped_df = RawSources(spark, sample_dir)["app_sessions"].withColumn(
        "has_transaction", flipped_label
    )
    refit_df = propensity.predict_conversion_propensity(
        flipped_df, models.HOLDOUT_START_DATE
    )
    expected = sessions.set_index(["entity_id", "events_ga_session_id"]).score.to_dict()
    assert collect_as_dict(
        refit_df, "entity_id events_ga_session_id", "score"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([None], None), ([False], 0), ([True, False], pytest.approx(0.5))],
)
def test_propensity_handles_unseen_features_with_little_or_no_training_data(
    market, labels, expected
):
    for i, label in enumerate(labels):
        market.session(f"s{i}", has_transaction=label)
    market.session(
        "unseen",
        when=at(days=30),
        platform="watch",
        sessions=None,
        has_transaction=True,
    )
    assert (
        collect_as_dict(
            market.run(models.conversion_propensity), "events_ga_session_id", "score"
        )["unseen"]
        == expected
    )


def test_vendor_segments_average_non_null_values_of_completed_orders(market):
    for order_id, basket_value in enumerate([10.0, 10.0, 40.0, None]):
        market.order(order_id, gfv_local=basket_value, commission_local=None)
    market.order(7, gfv_local=900.0, delivery_status="cancelled")
    market.order(8, "b", delivery_status=None)
    market.order(9, None)
    profile_cols = "avg_basket avg_commission avg_minimum segment"
    assert collect_as_dict(
        market.run(models.vendor_segments), "vendor_id", profile_cols
    ) == {"a": (20.0, None, 10.0, 0)}


def test_vendor_segments_converge_with_inertia_close_to_best_random_restart(
    spark, sample_dir
):
    vendors = models.vendor_segments(spark, sample_dir).toPandas()
    features_by_entity = vendors.groupby("entity_id")[list(clustering.PROFILE_FEATURES)]
    points = (
        features_by_entity.transform(
            lambda column: (column - column.mean()) / column.std(ddof=0)
        )
        .fillna(0)
        .to_numpy()
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_reference_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        squared_distances = ((points[:, None] - initial_centroids) ** 2).sum(2)
        for _ in range(40):
            squared_distances = compute_squared_distances(squared_distances.argmin(1))
        return squared_distances.min(1).sum()

    segments = vendors.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    assert np.mean(compute_squared_distances(segments).argmin(1) == segments) >= 0.99
    assert compute_squared_distances(segments)[
        np.arange(len(points)), segments
    ].sum() <= 1.05 * min(map(compute_reference_inertia, range(50)))


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([], []),
        ([0, 0, 0], [3]),
        ([-1, -1, 1], [1, 2]),
        ([0, 0.001, 0.002, 0.002, 5], [1, 1, 1, 2]),
    ],
)
def test_k_means_caps_cluster_count_at_distinct_point_count(spark, values, sizes):
    points_df = spark.createDataFrame([(float(value),) for value in values], "x double")
    cluster_sizes = Counter(
        row[0]
        for row in points_df.select(clustering.k_means(points_df, ["x"], 4)).collect()
    )
    assert sorted(cluster_sizes.values()) == sizes and set(cluster_sizes) == set(
        range(len(sizes))
    )


def test_models_raise_on_non_convergence(spark, monkeypatch):
    counts_df = spark.createDataFrame(
        [("e", 1, "TG1", 1.0, 100, 50), ("e", 1, "TG1", 3.0, 100, 20)],
        ["entity_id", "experiment_id", "target_group", "fee", "visits", "purchases"],
    )
    with pytest.raises(Exception, match="did not converge"):
        elasticity.fit_fee_response(counts_df, max_steps=1).collect()
    monkeypatch.setattr(clustering, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.k_means(counts_df, ["fee"], 2)


def test_rollout_shrinks_small_vendors_toward_group_more_than_large_vendors(market):
    uplifts = {"a": 3, "v1": 3, "v2": 3, "v3": 3, "v4": 3, "against": -3, "tiny": -1}
    market.rows["experiment_setups"][0]["matching_vendor_ids"] = [*uplifts, "unvisited"]
    order_id = 0
    for vendor, uplift in (uplifts | {"b": -3}).items():
        schemes = SCHEME_IDS["b" if vendor == "b" else "a"]
        # Variation2 has the same prices as Control at vendor b, so its higher profit there can only be noise.
        for variant, commission_delta in zip(
            VARIANTS, (0, uplift, 9 if vendor == "b" else -4)
        ):
            for _ in range(1 if vendor == "tiny" else 80):
                order_id += 1
                market.order(
                    order_id,
                    vendor,
                    variant,
                    scheme_id=schemes[variant],
                    commission_local=5.0 + commission_delta,
                )

    result_df = market.run(models.best_variant_per_vendor)
    decisions = collect_as_dict(
        result_df, "vendor_id", "best_variant decision rollout_scheme_id"
    )
    assert decisions["a"] == ("Variation1", "roll out", 11)
    assert decisions["against"] == decisions["b"] == ("Control", "keep prices", None)
    assert (
        decisions["tiny"]
        == decisions["unvisited"]
        == ("Variation1", "test further", None)
    )
    own_weights = collect_as_dict(result_df, "vendor_id", "own_weight")
    assert (
        0
        == own_weights["unvisited"]
        < own_weights["tiny"]
        < 0.2
        < 0.7
        < own_weights["against"]
    )


def test_rollout_covers_every_vendor_and_prefers_groups_with_price_changes(market):
    market.rows["experiment_setups"] = [
        make_setup_row(1, ["twice", "unchanged"], dict.fromkeys(VARIANTS, 30)),
        make_setup_row(2, ["twice", "once"], SCHEME_IDS["a"]),
        make_setup_row(3, ["unvisited"], SCHEME_IDS["b"]),
    ]
    for order_id in range(360):
        vendor = ("twice", "once")[order_id % 2]
        variant = VARIANTS[order_id % 3]
        commission = 10.0 if variant == "Variation1" else 5.0
        market.order(
            order_id,
            vendor,
            variant,
            scheme_id=SCHEME_IDS["a"][variant],
            commission_local=commission,
        )
    assert collect_as_dict(
        market.run(models.best_variant_per_vendor),
        "vendor_id",
        "target_group decision rollout_variant",
    ) == {
        "twice": ("TG2", "roll out", "Variation1"),
        "once": ("TG2", "roll out", "Variation1"),
        "unchanged": ("TG1", "no price change", "Control"),
        "unvisited": ("TG3", "no evidence", "Control"),
    }


def test_bot_filter_removes_crawler_and_keeps_frequent_customers(market):
    for hour in range(72):
        timestamp = at(minutes=60 * hour)
        market.session(
            f"c{hour}",
            (SHOP_PAGE_EVENT, "a"),
            device="crawler",
            when=timestamp,
            fullvisitor_id=f"new-{hour}",
        )
    for i in range(60):
        events = [(SHOP_PAGE_EVENT, "a"), (PURCHASE_EVENT, "a")]
        twice_daily_kwargs = {
            "when": at(days=i // 2, minutes=90 * (i % 2)),
            "has_transaction": True,
        }
        market.session(f"r{i}", *events, device="regular", **twice_daily_kwargs)
        market.session(
            f"p{i}",
            *events,
            device="private",
            fullvisitor_id=f"new-{i}",
            **twice_daily_kwargs,
        )
    market.call("only calls", {"a": 10}, device="glance")

    scores = collect_as_dict(
        market.run(models.automated_traffic_scores),
        "perseus_client_id",
        "is_automated reasons",
    )
    assert scores == {
        "crawler": (True, "never_sleeps, session_volume, drops_cookies"),
        "regular": (False, None),
        "private": (False, "drops_cookies"),
        "glance": (False, None),
    }
    assert collect_as_dict(
        market.run(models.cvr_without_automated_traffic), "target_group", "users cvr3"
    )["TS"] == (2, 1.0)


def test_bot_score_ignores_daily_return_visits_and_purchases(market):
    for day_offset in range(40):
        market.session(
            f"b{day_offset}",
            (SHOP_PAGE_EVENT, "a"),
            device="browser",
            when=at(days=day_offset),
        )
        market.session(
            f"c{day_offset}",
            (SHOP_PAGE_EVENT, "a"),
            device="customer",
            when=at(days=day_offset),
            has_transaction=True,
        )
    scores_df = market.run(models.automated_traffic_scores)
    assert collect_as_dict(scores_df, "perseus_client_id", "score") == {
        "browser": 0,
        "customer": 0,
    }


def test_only_client_with_most_calls_is_flagged_as_bot_in_sample_data(
    spark, sample_dir
):
    scores = models.automated_traffic_scores(spark, sample_dir).toPandas()
    assert scores.score.between(0, 1).all()
    assert list(scores.calls[scores.is_automated]) == [scores.calls.max()]
