"""Accuracy tests for approximate distinct counts and quantiles."""

from datetime import timedelta

import numpy as np
import pytest

from feelift import ExperimentConfig
from feelift.operators import sketches
from feelift.queries import estimates
from feelift.terms import GROUP_VARIANT_KEYS
from tests.marketplace import collect_as_dict, day
from tests.sql_check import SqlReferenceResults


def approx_estimate(exact_value):
    return pytest.approx(exact_value, rel=0.03, abs=1 if exact_value else 0)


def test_user_reach_is_computed_from_stored_sketches(spark, messy_dir, store):
    reach_df = estimates.approx_user_reach(
        spark, messy_dir, ExperimentConfig(), store.root
    )
    assert sorted(reach_df.inputFiles()) == sorted(
        store.read("daily_user_sketches").inputFiles()
    )

    events_pdf = (
        SqlReferenceResults(messy_dir)
        .table("session_events")
        .to_pandas()
        .dropna(subset="perseus_client_id")
    )
    expected = {
        (*variant_key, end_date): tuple(
            approx_estimate(
                rows[
                    rows.created_date.between(
                        end_date - timedelta(lookback_days), end_date
                    )
                ].perseus_client_id.nunique()
            )
            for lookback_days in (0, 6, 99)
        )
        for variant_key, rows in events_pdf.groupby(
            ["entity_id", "experiment_id", "variant"]
        )
        for end_date in set(rows.created_date)
    }
    key_columns = "entity_id experiment_id variant created_date"
    assert (
        collect_as_dict(
            reach_df, key_columns, "daily_users weekly_users cumulative_users"
        )
        == expected
    )


def test_user_reach_counts_empty_device_id(market):
    market.session("s")["sessions"]["perseus_client_id"] = ""
    assert collect_as_dict(
        market.run(estimates.approx_user_reach), "created_date", "daily_users"
    ) == {day(0): 1}


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sessions_df = spark.range(900_000).selectExpr(
        "'e' AS entity_id",
        "1L AS experiment_id",
        "'Control' AS variant",
        f"DATE '{day(0)}' + int(id DIV 300000) * 4 AS created_date",
        "string(id % 300000 + id DIV 300000 * 100000) AS perseus_client_id",
    )
    sketches_df = sketches.daily_user_sketches(sessions_df)
    assert max(len(row.users) for row in sketches_df.collect()) < 17_000
    reach_by_date = collect_as_dict(
        sketches.estimate_user_reach(sketches_df),
        "created_date",
        "daily_users weekly_users cumulative_users",
    )
    assert reach_by_date[day(8)] == (
        approx_estimate(300_000),
        approx_estimate(400_000),
        approx_estimate(500_000),
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, messy_dir):
    groups = dict(
        list(
            SqlReferenceResults(messy_dir)
            .table("clean_orders")
            .to_pandas()
            .groupby(GROUP_VARIANT_KEYS)
        )
    )
    rows = estimates.approx_order_quantiles(spark, messy_dir).collect()
    non_null_metric_count = sum(
        group[list(sketches.ORDER_METRICS)].notna().any().sum()
        for group in groups.values()
    )
    assert len(rows) == non_null_metric_count * len(sketches.PERCENTILES)
    for row in rows:
        diffs = np.round(groups[tuple(row[:4])][row.metric].dropna() - row.estimate, 9)
        assert len(diffs) == row.value_count and (diffs == 0).any()
        assert np.mean(diffs < 0) - 0.01 <= row.pct / 100 <= np.mean(diffs <= 0) + 0.01
