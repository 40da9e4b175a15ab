"""Tests for the generic operators, checked against brute-force reference implementations."""

import statistics
from random import Random

from pyspark.sql.functions import col, expr

from feelift.operators.aggregates import compute_distinct_counts, exact_median
from feelift.operators.components import connected_components
from feelift.operators.joins import KeyBloomFilter, filter_by_keys
from feelift.operators.nested import StructArrayColumn
from feelift.operators.ranks import compute_lower_quantile, with_exclusive_prefix_sum
from tests.marketplace import collect_as_dict


def test_distinct_counts_ignore_null_values_but_keep_null_keys(spark):
    rng = Random(1)
    choices = (
        ["x", "y", None],
        [*"abcdef", "", None],
        [1, 2, None],
        [True, False, None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(60)] + [
        ("only nulls", None, None, True)
    ]
    df = spark.createDataFrame(
        rows, "key string, text string, number int, flag boolean"
    )
    count_specs = {
        "texts": ("text", "true"),
        "flagged": ("text", "flag"),
        "numbers": ("number", "NOT flag"),
    }
    expected = {
        key: (
            len({text for k, text, _, _ in rows if k == key} - {None}),
            len({text for k, text, _, flag in rows if k == key and flag} - {None}),
            len(
                {number for k, _, number, flag in rows if k == key and flag is False}
                - {None}
            ),
        )
        for key, *_ in rows
    }
    assert (
        collect_as_dict(
            compute_distinct_counts(df, ["key"], count_specs),
            "key",
            "texts flagged numbers",
        )
        == expected
    )


def test_median_is_exact_across_bucket_boundaries(spark):
    rng = Random(2)
    groups = {
        key: [rng.randint(-15, 40) for _ in range(1 + key % 12)] for key in range(80)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key int, value bigint"),
        ["key"],
        "value",
        bucket_width=10,
    )
    assert collect_as_dict(medians_df, "key", "median") == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_unnest_keeps_null_elements_and_outer_also_keeps_empty_arrays(spark):
    rows = [(1, [("x", 1), None, (None, 2)]), (2, []), (3, None)]
    df = spark.createDataFrame(
        rows, "id int, items array<struct<name string, size int>>"
    )
    items = StructArrayColumn("items", {"label": "name", "size": "size"})
    expected = [(1, "x", 1), (1, None, None), (1, None, 2)]
    arrays_df = df.selectExpr("id", *items.lists())
    assert items.unnest(arrays_df).collect() == expected
    assert items.unnest(arrays_df, outer=True).collect() == [
        *expected,
        (2, None, None),
        (3, None, None),
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = [f"n{i}" for i in range(120)]
    Random(3).shuffle(nodes)
    chain = nodes[:60]
    star = nodes[60:110]
    cycle = nodes[110:118]
    pair = nodes[118:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    rows = [("e", *edge) for edge in [*edges, pair, pair[::-1]]] + [
        ("other", chain[0], star[0])
    ]
    edges_df = spark.createDataFrame(rows, "scope string, a string, b string")

    nodes_by_component = {}
    for row in connected_components(edges_df, ["scope"]).collect():
        nodes_by_component.setdefault((row.scope, row.component), []).append(row.node)
    expected = [chain, star, cycle, pair, [chain[0], star[0]]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_exclusive_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    prefix_sums_df = with_exclusive_prefix_sum(
        df, "before", col("id"), ["parity"], expr("id DIV 7"), ["id"]
    )
    assert collect_as_dict(prefix_sums_df, "id", "before") == {
        i: sum(range(i % 2, i, 2)) for i in range(100)
    }


def test_quantiles_are_exact_with_ties_and_small_groups(spark):
    rng = Random(4)
    groups = {
        size: [rng.randint(-5, 30) ** 3 / 8 for _ in range(size)]
        for size in (1, 2, 9, 10, 11, 250)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual = collect_as_dict(
        compute_lower_quantile(
            spark.createDataFrame(rows, "key int, x double"), ["key"], "x", 90
        ),
        "key",
        "quantile",
    )
    assert actual == {
        size: sorted(values)[max(size * 9 // 10, 1) - 1]
        for size, values in groups.items()
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = KeyBloomFilter(spark.range(0, 10**6, 20), ["id"]).thin_out(
        spark.range(10**6)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert true_positives == 50_000 and false_positives < 100


def test_filter_by_keys_is_null_safe(spark):
    df = spark.createDataFrame(
        [(1, "x", 1), (1, None, 2), (1, None, 3), (2, None, 4)],
        "a int, b string, id int",
    )
    assert sorted(
        row.id
        for row in filter_by_keys(
            df, df.filter("id IN (2, 3)").select("a", "b")
        ).collect()
    ) == [2, 3]
