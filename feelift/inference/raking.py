"""Raking: reweight each variant's sessions to match Control's marginal distributions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from feelift.operators.segments import MISSING_SEGMENT, SESSION_DIMENSIONS
from feelift.terms import VARIANT_KEYS, CONTROL, SESSION_ID_COL, EXPERIMENT_KEYS


def compute_raking_weights(
    sessions: DataFrame,
    dimensions: Sequence[str] = SESSION_DIMENSIONS,
    num_iterations: int = 50,
) -> DataFrame:
    """Compute session weights that match each variant to Control's marginal distribution on every dimension.

    Sessions with the same dimension values get the same weight, so iterative proportional fitting runs on
    each variant's contingency table. Values that do not occur in Control are not adjusted.
    """
    cell_counts = (
        sessions.where(isnotnull(SESSION_ID_COL))
        .groupBy(SESSION_ID_COL, *VARIANT_KEYS)
        .agg(
            *(
                coalesce(F.min(name), lit(MISSING_SEGMENT)).alias(name)
                for name in dimensions
            )
        )
        .groupBy(*VARIANT_KEYS, *dimensions)
        .agg(count("*").alias("session_count"))
    )
    is_control = col("variant") == CONTROL
    control_count = F.sum(when(is_control, col("session_count")))
    target_shares = {
        f"{name}_share": when(
            ~is_control,
            control_count.over(Window.partitionBy(*EXPERIMENT_KEYS, name))
            / control_count.over(Window.partitionBy(*EXPERIMENT_KEYS)),
        )
        for name in dimensions
    }
    output_cols = cell_counts.columns

    def fit_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(dimensions))
        counts = pdf["session_count"].to_numpy()
        margins = [
            (pd.factorize(pdf[name])[0], counts.sum() * pdf[f"{name}_share"].to_numpy())
            for name in dimensions
        ]
        weights = np.ones(len(pdf))
        for _ in range(num_iterations):
            for codes, target in margins:
                current = np.bincount(codes, weights * counts)[codes]
                weights *= np.where(np.isnan(target), 1.0, target / current)
        return pdf[output_cols].assign(weight=weights)

    schema = cell_counts.withColumn("weight", lit(None).cast("double")).schema
    return (
        cell_counts.repartition(*EXPERIMENT_KEYS)
        .withColumns(target_shares)
        .groupBy(*VARIANT_KEYS)
        .applyInPandas(fit_weights, schema)
    )
