"""Bootstrap and permutation tests of profit per device, over all devices.

Devices with equal profit are interchangeable, so a sample is represented by the number of times each
distinct value is drawn. Values are hashed into blocks of bounded size, which form the leaves of a binary tree.
At each node, a sample's draws are split between the two subtrees using a seed shared by all blocks below it.
This gives an exact sample, with or without replacement, while each task processes only one block at a time.
Seeds depend only on keys, so the result is deterministic regardless of row order or task retries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    percentile,
    rint,
    when,
    zeroifnull,
)

from feelift.operators.aggregates import control_value, without_control
from feelift.operators.joins import join_group_summary
from feelift.sources.scratch import materialize
from feelift.sources.shipping import ship_library
from feelift.terms import VARIANT_KEYS, CONTROL, EXPERIMENT_KEYS

NUM_RESAMPLES = 2000
MIN_DEVICES = 30

_VALUES_PER_BLOCK = 256
_NUMPY_POPULATION_LIMIT = 10**9
_MICROS_PER_UNIT = 1e6  # Profits are rounded to whole micros so that sums are exact and ties are preserved


def bootstrap_profit_interval(
    outcomes: DataFrame, samples: int = NUM_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for each variation's difference in profit per device.

    The interval is null unless both the variation and Control have enough devices with non-zero profit to estimate the tails.
    """
    histogram, variant_stats = _build_profit_histogram(outcomes)
    eligible_variants = variant_stats.where(
        col("with_profit") >= MIN_DEVICES
    ).selectExpr(*VARIANT_KEYS, "distinct_values", "n AS draws")
    sample_means = _draw_sample_sums(
        histogram, eligible_variants, samples, seed, replace=True
    ).selectExpr(
        *VARIANT_KEYS, "sample", f"sample_sum / draws / {_MICROS_PER_UNIT} AS mean"
    )
    intervals = (
        sample_means.withColumn(
            "change", col("mean") - control_value("mean", [*VARIANT_KEYS, "sample"])
        )
        .groupBy(*VARIANT_KEYS)
        .agg(
            percentile("change", 0.025).alias("ci_low"),
            percentile("change", 0.975).alias("ci_high"),
        )
    )
    return _compute_observed_differences(variant_stats).join(
        intervals, VARIANT_KEYS, "left"
    )


def permutation_profit_test(
    outcomes: DataFrame, samples: int = NUM_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Run a two-sided permutation test of each variation's profit per device against Control."""
    histogram, variant_stats = _build_profit_histogram(outcomes)
    n = col("n")
    pooled_stats = variant_stats.select(
        *VARIANT_KEYS,
        n.alias("draws"),
        control_value(n, VARIANT_KEYS).alias("others"),
        (col("distinct_values") + control_value("distinct_values", VARIANT_KEYS)).alias(
            "distinct_values"
        ),
        col("total").alias("observed_sum"),
        (
            (col("total") + control_value("total", VARIANT_KEYS))
            * n
            / (n + control_value(n, VARIANT_KEYS))
        ).alias("expected_sum"),
    )
    pooled_stats = without_control(pooled_stats).where(
        f"draws >= {MIN_DEVICES} AND others >= {MIN_DEVICES}"
    )
    comparison_arms = pooled_stats.select(
        *VARIANT_KEYS, explode(array("variant", lit(CONTROL))).alias("side")
    )
    pooled_histogram = join_group_summary(
        histogram.withColumnRenamed("variant", "side"),
        comparison_arms,
        [*EXPERIMENT_KEYS, "side"],
    )

    # With both group sizes fixed, the difference in means grows with the distance of one group's sum from
    # its expected value. The tolerance is a fraction of a micro and only absorbs rounding error.
    is_as_extreme = expr(
        "abs(sample_sum - expected_sum) >= abs(observed_sum - expected_sum) - 0.25"
    )
    p_values = (
        _draw_sample_sums(pooled_histogram, pooled_stats, samples, seed, replace=False)
        .groupBy(*VARIANT_KEYS)
        .agg(((count_if(is_as_extreme) + 1) / (samples + 1)).alias("p_value"))
    )
    return _compute_observed_differences(variant_stats).join(
        p_values, VARIANT_KEYS, "left"
    )


def _build_profit_histogram(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return device counts per variant and profit value, and summary statistics per variant."""
    value, frequency = col("value"), col("copies")
    histogram = materialize(
        outcomes.groupBy(
            *VARIANT_KEYS, rint(col("profit_local") * _MICROS_PER_UNIT).alias("value")
        ).agg(F.count("*").alias("copies"))
    )
    variant_stats = histogram.groupBy(*VARIANT_KEYS).agg(
        F.sum(frequency).alias("n"),
        F.sum(value.cast("decimal(24,0)") * frequency).cast("double").alias("total"),
        F.sum(when(value != 0, frequency)).alias("with_profit"),
        F.count("*").alias("distinct_values"),
    )
    return histogram, materialize(variant_stats)


def _compute_observed_differences(variant_stats: DataFrame) -> DataFrame:
    mean = col("total") / col("n")
    comparisons = variant_stats.select(
        *VARIANT_KEYS,
        col("n").alias("n_variant"),
        zeroifnull(control_value("n", VARIANT_KEYS)).alias("n_control"),
        F.round((mean - control_value(mean, VARIANT_KEYS)) / _MICROS_PER_UNIT, 6).alias(
            "difference"
        ),
    )
    return without_control(comparisons)


def _draw_sample_sums(
    histogram: DataFrame, groups: DataFrame, samples: int, seed: int, replace: bool
) -> DataFrame:
    """Return one row per group and ``sample``, with the ``sample_sum`` of ``draws`` values from the group's histogram."""
    ship_library(histogram.sparkSession)
    split_fn = _split_with_replacement if replace else split_without_replacement

    def compute_block_sums(
        key: tuple, block_pdf: pd.DataFrame, path_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        *variant_key, variant_seed, leaf = key
        draws = np.full(samples, block_pdf["draws"].iloc[0])
        for ancestor in path_pdf.sort_values("node").itertuples():
            left_draws = split_fn(
                np.random.default_rng([variant_seed, ancestor.node]),
                ancestor.left,
                ancestor.right,
                draws,
            )
            draws = draws - left_draws if ancestor.turns_right else left_draws
        value_counts = block_pdf.groupby("value")["copies"].sum()
        draw_counts = _allocate_draws(
            np.random.default_rng([variant_seed, leaf]),
            value_counts.to_numpy(),
            draws,
            split_fn,
        )
        block_sums = draw_counts @ value_counts.index.to_numpy()
        return pd.DataFrame(
            {
                **dict(zip(VARIANT_KEYS, variant_key)),
                "sample": np.arange(samples),
                "sample_sum": block_sums,
            }
        )

    # Nodes use binary heap numbering: the root is 1, and the children of node n are 2n and 2n + 1.
    num_leaves_expr = (
        f"shiftleft(1L, int(ceil(log2(ceil(distinct_values / {_VALUES_PER_BLOCK})))))"
    )
    block_keys = [*VARIANT_KEYS, "seed", "leaf"]
    block_values = materialize(
        join_group_summary(histogram, groups, VARIANT_KEYS).selectExpr(
            *VARIANT_KEYS,
            f"shiftrightunsigned(xxhash64({seed}, {', '.join(VARIANT_KEYS)}), 1) AS seed",
            f"{num_leaves_expr} + pmod(xxhash64(value), {num_leaves_expr}) AS leaf",
            "value",
            "copies",
            "draws",
        )
    )
    path_keys = [f"path_{name}" for name in block_keys]
    paths = _build_ancestor_paths(block_values, block_keys).withColumnsRenamed(
        dict(zip(block_keys, path_keys))
    )

    # Blocks are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    num_partitions = histogram.sparkSession.sparkContext.defaultParallelism
    schema = block_values.selectExpr(
        *VARIANT_KEYS, "0L AS sample", "0D AS sample_sum"
    ).schema
    sample_sums = (
        block_values.repartition(num_partitions, *block_keys)
        .groupBy(*block_keys)
        .cogroup(paths.repartition(num_partitions, *path_keys).groupBy(*path_keys))
        .applyInPandas(compute_block_sums, schema)
        .groupBy(*VARIANT_KEYS, "sample")
        .agg(F.sum("sample_sum").alias("sample_sum"))
    )
    return join_group_summary(sample_sums, groups, VARIANT_KEYS)


def _build_ancestor_paths(block_values: DataFrame, block_keys: list[str]) -> DataFrame:
    """Return each block's ancestor nodes, with their ``left`` and ``right`` subtree device counts and the branch taken."""
    ancestors = (
        block_values.groupBy(*block_keys)
        .agg(F.sum("copies").alias("size"))
        .withColumn(
            "below",
            expr("explode(transform(sequence(0, 62), up -> shiftright(leaf, up)))"),
        )
        .where("below > 1")
        .selectExpr(
            *block_keys, "size", "below DIV 2 AS node", "below % 2 = 1 AS turns_right"
        )
    )
    subtree_sizes = ancestors.groupBy(*VARIANT_KEYS, "node").agg(
        expr("sum(if(turns_right, 0, size)) AS left"),
        expr("sum(if(turns_right, size, 0)) AS right"),
    )
    return join_group_summary(ancestors, subtree_sizes, [*VARIANT_KEYS, "node"])


def _allocate_draws(
    random: np.random.Generator,
    bucket_sizes: np.ndarray,
    draws: np.ndarray,
    split_fn: Callable,
) -> np.ndarray:
    """Allocate each sample's draws to buckets by repeated binary splitting, vectorised over buckets and samples."""
    padded_sizes = np.pad(
        bucket_sizes, (0, 2 ** (len(bucket_sizes) - 1).bit_length() - len(bucket_sizes))
    )
    draw_counts = draws[:, None]
    while draw_counts.shape[1] < len(padded_sizes):
        left_draws = split_fn(
            random,
            *padded_sizes.reshape(draw_counts.shape[1], 2, -1).sum(axis=2).T,
            draw_counts,
        )
        draw_counts = np.stack([left_draws, draw_counts - left_draws], axis=2).reshape(
            len(draws), -1
        )
    return draw_counts[:, : len(bucket_sizes)]


def _split_with_replacement(
    random: np.random.Generator, left, right, draws: np.ndarray
) -> np.ndarray:
    return random.binomial(draws, left / np.maximum(left + right, 1))


def split_without_replacement(
    random: np.random.Generator, left, right, draws: np.ndarray
) -> np.ndarray:
    """Sample how many draws come from ``left`` rather than ``right`` (hypergeometric), for any population size.

    Sampling without replacement takes a prefix of a random permutation. While the population exceeds NumPy's
    limit, items are randomly assigned to the front or back half, and only the half where the prefix ends is split further.
    """
    left_draws = 0
    while np.max(left + right) >= _NUMPY_POPULATION_LIMIT:
        front_left, front_right = (
            random.binomial(count, 0.5, draws.shape) for count in (left, right)
        )
        front_fully_drawn = front_left + front_right <= draws
        left_draws, draws = (
            left_draws + front_fully_drawn * front_left,
            draws - front_fully_drawn * (front_left + front_right),
        )
        left = np.where(front_fully_drawn, left - front_left, front_left)
        right = np.where(front_fully_drawn, right - front_right, front_right)
    return left_draws + random.hypergeometric(left, right, draws)
