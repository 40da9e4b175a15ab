"""Unpivot measures to long format and compute their deltas against Control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from feelift.functions.decimals import to_decimal, round_half_even
from feelift.operators.aggregates import control_value
from feelift.operators.grain import get_key_columns
from feelift.terms import GROUP_VARIANT_KEYS, EXPERIMENT_KEYS

# Display names of the four conversion rates in the report.
RATE_NAMES = {"cvr": "CVR", "cvr2": "CVR2", "cvr3": "CVR3", "mcvr4": "mCVR4"}

# Identifies one variable of one experiment. Each group has at most days x scopes x variants rows, regardless of traffic.
MEASURE_KEYS = [*EXPERIMENT_KEYS, "variable"]


def measures(df: DataFrame) -> DataFrame:
    """Unpivot a KPI or conversion table to one row per key and ``variable``, keeping null values."""
    keys = get_key_columns(df)
    value_exprs = [
        f"double({name}) AS {RATE_NAMES.get(name, name)}"
        for name in df.columns
        if name not in keys
    ]
    return df.selectExpr(*keys, *value_exprs).unpivot(
        keys, None, "variable", "variant_value"
    )


def with_deltas(overall_measures: DataFrame) -> DataFrame:
    """Add Control's value for the same scope, and the absolute and relative deltas against it.

    The relative delta divides by the absolute Control value, so a smaller loss is reported
    as a gain. It is null where Control's value is zero.
    """
    control = to_decimal("control_value")
    delta = to_decimal(to_decimal("variant_value") - control)
    return overall_measures.withColumn(
        "control_value",
        control_value("variant_value", [*GROUP_VARIANT_KEYS, "variable"]),
    ).withColumns(
        {
            "delta_abs": round_half_even(delta),
            "delta_pct": round_half_even(try_divide(delta, F.abs(control))),
        }
    )
