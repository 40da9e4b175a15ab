"""Estimate the false positive rate of the conversion tests with A/A tests.

The tests assume independent sessions, but randomization is by device, and a device's sessions are correlated.
Splitting Control's devices into two arms and comparing them measures the impact. Each bit of the SHA-256 hash of a
device ID assigns it to an arm in one of 256 splits, all of which are counted in a single pass over the sessions.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from feelift.functions.distributions import two_proportion_z
from feelift.operators.conversion import (
    HAS_VENDOR,
    LOWER_FUNNEL_COUNTS,
    UPPER_FUNNEL_COUNTS,
    explode_visit_scopes,
)
from feelift.operators.significance import PROPORTIONS, is_testable_rate
from feelift.terms import CONTROL, DEVICE_ID_COL, SESSION_ID_COL, EXPERIMENT_KEYS

CRITICAL_Z = 1.96

_SCOPE_KEYS = [*EXPERIMENT_KEYS, "target_group"]
_WORDS, _SIDES = range(4), range(2)
_COUNT_COLUMNS = sorted(
    {count_col for pair in PROPORTIONS.values() for count_col in pair}
)


def count_sessions_by_split(flagged_visits_df: DataFrame) -> DataFrame:
    """Count Control sessions per scope and ``split``, returning the two arms as the structs ``side0`` and ``side1``.

    For each count column and arm, a session's split membership is a bitmask of four 64-bit words. Its rows are
    therefore shuffled once rather than once per split, and a session with several devices can be in both arms.
    """
    mask_specs = {
        f"{count_col}_{side}_{word}": (count_col, side, word)
        for count_col, side, word in product(_COUNT_COLUMNS, _SIDES, _WORDS)
    }

    def build_bitmask(count_col: str, side: int, word: int) -> Column:
        _, condition = (LOWER_FUNNEL_COUNTS | UPPER_FUNNEL_COUNTS)[count_col]
        return expr(
            f"bit_or(if({condition} AND {SESSION_ID_COL} IS NOT NULL, {'' if side else '~'}word{word}, 0L))"
        )

    def build_counts_struct(side: int, word: int) -> str:
        return f"struct({', '.join(f'{count_col}_{side}_{word} AS {count_col}' for count_col in _COUNT_COLUMNS)}) AS side{side}"

    hex_words = (
        f"substr(sha2({DEVICE_ID_COL}, 256), {16 * word + 1}, 16)" for word in _WORDS
    )
    word_exprs = (
        f"bigint(conv({hex_digits}, 16, -10)) AS word{word}"
        for word, hex_digits in enumerate(hex_words)
    )
    split_structs = (
        f"struct({64 * word + 63} - bit AS split, {build_counts_struct(0, word)}, {build_counts_struct(1, word)})"
        for word in _WORDS
    )
    return (
        explode_visit_scopes(
            flagged_visits_df.filter(
                f"variant = '{CONTROL}' AND {DEVICE_ID_COL} IS NOT NULL"
            ).selectExpr("*", *word_exprs)
        )
        .groupBy(SESSION_ID_COL, *_SCOPE_KEYS)
        .agg(
            bool_or(expr(HAS_VENDOR)).alias("at_vendor"),
            *(build_bitmask(*mask_specs[name]).alias(name) for name in mask_specs),
        )
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .groupBy(*_SCOPE_KEYS, "bit")
        .agg(
            bool_or("at_vendor").alias("at_vendor"),
            *(F.sum(bit_get(name, "bit")).alias(name) for name in mask_specs),
        )
        .filter("at_vendor")
        .selectExpr(*_SCOPE_KEYS, f"inline(array({', '.join(split_structs)}))")
    )


def compute_false_positive_rates(
    splits_df: DataFrame, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Compute the false positive rate and variance inflation (mean squared z) of testable splits per scope and metric.

    A well-calibrated test gives about 0.05 and 1, respectively. Testability follows the same rules as the report,
    so each arm must have a session with a vendor in the scope.
    """
    stack_args = ", ".join(
        f"'{name}', side1.{x}, side1.{n}, side0.{x}, side0.{n}"
        for name, (x, n) in PROPORTIONS.items()
    )
    both_sides_have_sessions = least("side0.total_sessions", "side1.total_sessions") > 0
    z = when(
        both_sides_have_sessions & is_testable_rate(),
        two_proportion_z(*map(col, ("x1", "n1", "x0", "n0"))),
    )
    significant_count = count_if(F.abs("z") > critical_z)
    return (
        splits_df.selectExpr(
            "*",
            f"stack({len(PROPORTIONS)}, {stack_args}) AS (variable, x1, n1, x0, n0)",
        )
        .withColumn("z", z)
        .groupBy(*_SCOPE_KEYS, "variable")
        .agg(
            count("z").alias("tested_splits"),
            significant_count.alias("significant_splits"),
            try_divide(significant_count, count("z")).alias("false_positive_rate"),
            avg(col("z") * col("z")).alias("variance_inflation"),
        )
    )
