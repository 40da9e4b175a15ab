"""Predict and impute missing delivery costs."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    when,
    zeroifnull,
)

from feelift.functions.decimals import decimal_sum
from feelift.operators.joins import broadcast_if_small
from feelift.operators.orders import ORDER_KEYS
from feelift.sources.scratch import materialize
from feelift.terms import DATE_COL

FEATURES = ("delivery_distance_m", "dps_travel_time", "dps_mean_delay")

# Both values are relative to the entity's typical (geometric mean) cost.
_MIN_EFFORT = 0.01
_OUTLIER_ERROR_THRESHOLD = 0.1


def predict_delivery_costs(
    session_orders: DataFrame,
    delivery_timings: DataFrame,
    holdout_start: date,
    max_cost_ratio: float = 5.0,
) -> DataFrame:
    """Return each order's actual cost, predicted cost, and the first non-null of the two.

    Cost is modeled as delivery effort (linear in distance, travel time and delay) times a per-entity
    price for that effort. This lets entities share one effort model despite using different
    currencies. Orders on or after ``holdout_start`` are scored but excluded from training.

    To limit the influence of outliers, training costs are clipped to plus or minus ``max_cost_ratio``
    times the entity's typical cost. Pass ``math.inf`` to disable clipping.
    """
    orders = materialize(
        _join_orders_with_costs(session_orders, delivery_timings, holdout_start)
    )
    train_df = orders.filter("NOT is_holdout AND actual_cost IS NOT NULL")
    labeled_df = _add_normalized_cost_label(train_df, max_cost_ratio)
    effort = _fit_effort_model(labeled_df)
    price = greatest(
        F.sum(expr("label * typical_cost")) / F.sum(effort), lit(0.0)
    ).alias("price")
    fallback_price = (
        None if train_df.isEmpty() else labeled_df.agg(price).first()["price"]
    )
    return (
        orders.join(
            broadcast_if_small(labeled_df.groupBy("entity_id").agg(price)),
            "entity_id",
            "left",
        )
        .withColumn("predicted_cost", effort * coalesce("price", lit(fallback_price)))
        .select("entity_id", "order_id", "is_holdout", "actual_cost", "predicted_cost")
        .withColumn("filled_cost", coalesce("actual_cost", "predicted_cost"))
    )


def impute_costs(
    recorded_costs: DataFrame, predictions: DataFrame, session_orders: DataFrame
) -> DataFrame:
    """Impute missing delivery costs. Vendor-delivered orders with no actual cost are imputed as zero."""
    vendor_delivery_flags = session_orders.groupBy(*ORDER_KEYS).agg(
        (~bool_or("is_own_delivery")).alias("by_vendor")
    )
    fallback_costs = predictions.join(vendor_delivery_flags, ORDER_KEYS).selectExpr(
        *ORDER_KEYS, "coalesce(actual_cost, if(by_vendor, 0, predicted_cost)) AS filler"
    )
    return fallback_costs.join(recorded_costs, ORDER_KEYS, "left").selectExpr(
        *ORDER_KEYS, "coalesce(delivery_costs_local, filler) AS delivery_costs_local"
    )


def _join_orders_with_costs(
    session_orders: DataFrame, delivery_timings: DataFrame, holdout_start: date
) -> DataFrame:
    finite_features = (
        F.max(when(F.abs(name) < float("inf"), col(name))).alias(name)
        for name in FEATURES
    )
    orders = session_orders.groupBy(*ORDER_KEYS).agg(
        (F.min(DATE_COL) >= holdout_start).alias("is_holdout"), *finite_features
    )
    costs = delivery_timings.groupBy(*ORDER_KEYS).agg(
        decimal_sum("costs").cast("double").alias("actual_cost")
    )
    return orders.join(costs, ORDER_KEYS, "left")


def _add_normalized_cost_label(train_df: DataFrame, max_ratio: float) -> DataFrame:
    """Add ``label``: the cost divided by the entity's geometric mean, clipped to ``[-max_ratio, max_ratio]``."""
    typical_costs = train_df.groupBy("entity_id").agg(
        exp(avg(ln("actual_cost"))).alias("typical_cost")
    )
    label = greatest(
        least(expr("actual_cost / typical_cost"), lit(max_ratio)), lit(-max_ratio)
    )
    return train_df.join(
        broadcast_if_small(typical_costs.dropna()), "entity_id"
    ).withColumn("label", label)


def _fit_effort_model(labeled_df: DataFrame) -> Column:
    """Fit a linear regression and return an expression that predicts ``label`` from an order's features.

    A second fit downweights orders with large residuals, such as those whose delivery legs were
    recorded twice. Each feature has a missing-value indicator with its own coefficient.
    """
    feature_exprs = [
        *map(zeroifnull, FEATURES),
        *(isnull(name).cast("double") for name in FEATURES),
    ]
    labeled_df = labeled_df.withColumn(
        "features", array_to_vector(array(*feature_exprs))
    )
    effort, weight = lit(1.0), lit(1.0)
    if labeled_df.filter(F.abs(col("label") - 1) > 1e-6).isEmpty():
        return effort
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    for _ in range(2):
        model = regression.fit(labeled_df.withColumn("weight", weight))
        prediction = sum(
            (
                float(coef) * feature
                for coef, feature in zip(model.coefficients, feature_exprs)
            ),
            model.intercept,
        )
        effort = greatest(prediction, lit(_MIN_EFFORT))
        weight = _OUTLIER_ERROR_THRESHOLD / greatest(
            F.abs(col("label") - effort), lit(_OUTLIER_ERROR_THRESHOLD)
        )
    return effort
