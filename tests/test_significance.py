import math

import pytest
from pyspark.sql.functions import col

from feelift.functions.distributions import (
    chi_square_tail,
    kolmogorov_tail,
    two_proportion_p,
    two_sided_p,
)
from feelift.operators.significance import apply_fdr_correction, compute_kpi_pvalues
from tests.marketplace import collect_as_dict, day

GROUP_VARIANT_SCHEMA = (
    "entity_id string, experiment_id bigint, target_group string, variant string"
)


def evaluate_column_function(spark, column_fn, rows):
    df = spark.createDataFrame(rows)
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def run_signed_rank_test(
    spark, variant_values, control_values, other_scope=(), **options
):
    series = [
        ("TS", "Variation1", variant_values),
        ("TS", "Control", control_values),
        ("TG1", "Control", other_scope),
    ]
    rows = [
        (day(day_offset), "e", 1, scope, variant, value)
        for scope, variant, values in series
        for day_offset, value in (
            values.items() if isinstance(values, dict) else enumerate(values)
        )
    ]
    daily_df = spark.createDataFrame(
        rows, f"created_date date, {GROUP_VARIANT_SCHEMA}, kpi double"
    )
    return collect_as_dict(
        compute_kpi_pvalues(daily_df, **options),
        "variable",
        "n_pairs v_statistic p_value",
    )["kpi"]


def test_normal_tail_has_double_precision(spark):
    z_scores = [0.0, 1e-9, -0.5, 1.96, 4.0, -9.0, 60.0]
    p_values = evaluate_column_function(
        spark, two_sided_p, [(z,) for z in [*z_scores, None]]
    )
    assert p_values[:-1] == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], rel=1e-12, abs=0
    )
    assert p_values[-1] is None


def test_chi_square_and_kolmogorov_tails_match_reference_tables(spark):
    critical_values = [(3.841459, 1), (5.991465, 2), (7.814728, 3), (18.307038, 10)]
    assert evaluate_column_function(
        spark, chi_square_tail, critical_values
    ) == pytest.approx([0.05] * 4, abs=1e-7)
    assert evaluate_column_function(spark, chi_square_tail, [(0.0, 2), (1.0, 0)]) == [
        1.0,
        None,
    ]
    assert evaluate_column_function(
        spark, kolmogorov_tail, [(0.0,), (0.21,), (1.3581,)]
    ) == pytest.approx([1, 1, 0.05], abs=1e-5)


def test_two_proportion_p_value_is_null_only_for_degenerate_inputs(spark):
    degenerate_rows = [
        (0, 10, 0, 5),
        (10, 10, 5, 5),
        (11, 10, 1, 5),
        (0, 0, 1, 5),
        (1, 10, None, None),
    ]
    p_values = evaluate_column_function(
        spark,
        two_proportion_p,
        [(490, 500, 400, 500), (15, 50, 25, 50), (1, 4, 2, 8), *degenerate_rows],
    )
    assert p_values[:3] == pytest.approx([0, 0.041227, 1], abs=1e-6)
    assert p_values[3:] == [None] * len(degenerate_rows)


def test_signed_rank_matches_hollander_and_wolfe_example(spark):
    variant_values = [1.83, 0.50, 1.62, 2.48, 1.68, 1.88, 1.55, 3.06, 1.30]
    control_values = [0.878, 0.647, 0.598, 2.05, 1.06, 1.29, 1.06, 3.14, 1.29]
    assert run_signed_rank_test(spark, variant_values, control_values) == (
        9,
        40.0,
        0.0382,
    )


def test_signed_rank_detects_ties_despite_floating_point_error(spark):
    # The differences are 0.1, 0.1, -0.1, 0 and 0.5, but as doubles the first three all differ in magnitude.
    z = (8 - 5) / math.sqrt(4 * 5 * 9 / 24 - (3**3 - 3) / 48)
    expected = (4, 8.0, round(math.erfc(z / math.sqrt(2)), 4))
    assert (
        run_signed_rank_test(
            spark, [0.3, 1.1, 0.0, 2.0, 1.5], [0.2, 1.0, 0.1, 2.0, 1.0]
        )
        == expected
    )


def test_observations_are_paired_by_date_not_position(spark):
    assert run_signed_rank_test(spark, {1: 5.0, 2: 7.0}, {0: 9.0, 1: 5.0, 2: 6.0}) == (
        1,
        1.0,
        0.3173,
    )
    assert run_signed_rank_test(spark, {1: 5.0}, {0: 9.0}) == (0, 0.0, None)


def test_null_kpi_in_any_scope_nulls_p_value_unless_skip_incomplete_is_disabled(spark):
    assert run_signed_rank_test(spark, [2.0], [1.0], other_scope=[None]) == (
        1,
        1.0,
        None,
    )
    assert run_signed_rank_test(
        spark, [2.0], [1.0], other_scope=[None], skip_incomplete=False
    ) == (1, 1.0, 0.3173)


def test_fdr_correction_is_applied_per_experiment(spark):
    p_values = {"a": 0.01, "b": 0.04, "c": 0.03, "d": 0.03, "e": 0.9, "f": None}
    rows = [("e", 1, "TS", "Variation1", *item) for item in p_values.items()] + [
        ("e", 2, "TS", "Variation1", "g", 0.02)
    ]
    adjusted_df = apply_fdr_correction(
        spark.createDataFrame(
            rows, f"{GROUP_VARIANT_SCHEMA}, variable string, p_value double"
        )
    )
    expected = dict.fromkeys("abcd", 0.05) | {"e": 0.9, "g": 0.02}
    assert collect_as_dict(adjusted_df, "variable", "q_value") == pytest.approx(
        expected
    )
