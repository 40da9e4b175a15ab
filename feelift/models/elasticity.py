"""Estimate the elasticity of conversion with respect to the delivery fee."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from feelift.functions.decimals import decimal_sum, round_half_up, safe_divide
from feelift.terms import PURCHASE_EVENT, SESSION_ID_COL, EXPERIMENT_KEYS

_GROUP_KEYS = [*EXPERIMENT_KEYS, "target_group"]
_SCHEMA = """
    entity_id string, experiment_id bigint, target_group string, observations bigint,
    conversions bigint, intercept double, slope double, elasticity double
"""


def estimate_fee_elasticity(priced_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit a logistic regression of vendor visit conversion on the scheme's mean quoted fee, per target group.

    All visits under a scheme share one fee, so the per-scheme counts are sufficient statistics and
    each fit needs only one row per scheme.
    """
    scheme_keys = [*_GROUP_KEYS, "scheme_id"]
    fee_col = "dps_delivery_fee_local"
    visit_keys = [SESSION_ID_COL, "vendor_code", *scheme_keys]
    conversion_counts = (
        priced_events.dropna(subset=visit_keys)
        .groupBy(*visit_keys)
        .agg(bool_or(col("event_action") == PURCHASE_EVENT).alias("bought"))
        .groupBy(*scheme_keys)
        .agg(count("*").alias("visits"), count_if("bought").alias("purchases"))
    )
    fees = orders.groupBy(*scheme_keys).agg(
        round_half_up(safe_divide(decimal_sum(fee_col), count(fee_col)), 6).alias("fee")
    )
    return fit_fee_response(
        conversion_counts.join(fees.where("fee IS NOT NULL"), scheme_keys)
    )


def fit_fee_response(counts: DataFrame, max_steps: int = 200) -> DataFrame:
    """Fit a logistic regression of ``purchases`` out of ``visits`` on ``fee`` per target group, using Newton's method.

    Coefficients are null when the fee separates buyers from non-buyers, since the likelihood then
    has no maximum. The job fails if a fit does not converge within ``max_steps``.
    """

    def maximize_likelihood(
        x: np.ndarray, trials: np.ndarray, successes: np.ndarray
    ) -> np.ndarray:
        design = np.column_stack([np.ones(len(x)), x])

        def log_likelihood(coefficients: np.ndarray) -> float:
            logit = design @ coefficients
            return successes @ logit - trials @ np.logaddexp(0, logit)

        coefficients = np.zeros(2)
        for _ in range(max_steps):
            prob = np.exp(-np.logaddexp(0, -design @ coefficients))
            fisher_information = design.T @ (
                design * (trials * prob * (1 - prob))[:, None]
            )
            step = np.linalg.lstsq(
                fisher_information, design.T @ (successes - trials * prob), rcond=None
            )[0]
            while log_likelihood(coefficients + step) < log_likelihood(coefficients) * (
                1 + 1e-9
            ):
                step /= 2
            coefficients += step
            if np.abs(step).max() < 1e-9 * (1 + np.abs(coefficients).max()):
                return coefficients
        raise RuntimeError(f"the fit did not converge in {max_steps} steps")

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.groupby("fee", as_index=False)[["visits", "purchases"]].sum()
        fee, visits, purchases = (
            pdf[name].to_numpy() for name in ("fee", "visits", "purchases")
        )
        buyer_fees = fee[purchases > 0]
        non_buyer_fees = fee[purchases < visits]
        intercept = slope = elasticity = np.nan
        if (
            len(buyer_fees)
            and len(non_buyer_fees)
            and buyer_fees.min() < non_buyer_fees.max()
            and non_buyer_fees.min() < buyer_fees.max()
        ):
            mean_fee = np.average(fee, weights=visits)
            fee_range = np.ptp(fee)
            logit_at_mean, slope = maximize_likelihood(
                (fee - mean_fee) / fee_range, visits, purchases
            ) / [1, fee_range]
            intercept = logit_at_mean - slope * mean_fee
            elasticity = slope * mean_fee * (1 - purchases.sum() / visits.sum())
        return pd.DataFrame(
            [(*key, visits.sum(), purchases.sum(), intercept, slope, elasticity)]
        )

    return counts.groupBy(*_GROUP_KEYS).applyInPandas(fit_group, _SCHEMA)
