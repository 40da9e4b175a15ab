"""Predict conversion propensity from the features available at session start."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit, struct, when

from feelift.operators.joins import broadcast_if_small, join_group_summary
from feelift.sources.scratch import materialize
from feelift.terms import DATE_COL, SESSION_ID_COL

# Features available at session start, in addition to the entity. All are treated as categorical.
FEATURES = {
    "platform": "platform",
    "customer_status": "sessions.customer_status",
    "variant": "sessions.variant",
    "time_of_day": "pmod(unix_seconds(sessions.dps_session_timestamp) DIV 7200, 12)",
}

# Precision of the normal prior on each coefficient (L2 regularization); it only matters for rare categories.
_PRIOR_PRECISION = 8.0
_NUM_HASHED_FEATURES = 4096


def predict_conversion_propensity(
    app_sessions: DataFrame, holdout_start: date
) -> DataFrame:
    """Predict each session's conversion probability with a logistic regression trained on pre-holdout sessions.

    Sessions are pre-aggregated by profile (feature combination) and label. The optimizer iterates over
    those counts, so its cost does not grow with traffic, and each profile is scored once.
    """
    profile_cols = ["entity_id", *FEATURES]
    features = struct(
        *(expr(sql_expr).alias(name) for name, sql_expr in FEATURES.items())
    )
    sessions = materialize(
        app_sessions.filter(isnotnull(SESSION_ID_COL))
        .groupBy(SESSION_ID_COL, "entity_id")
        .agg(
            (F.min(DATE_COL) >= holdout_start).alias("is_holdout"),
            bool_or("has_transaction").alias("converted"),
            F.max(features).alias("features"),
        )
        .select("entity_id", SESSION_ID_COL, "is_holdout", "converted", "features.*")
    )
    label = when(~col("is_holdout"), col("converted").cast("double")).alias("label")
    scores = _score_profiles(
        materialize(sessions.groupBy(*profile_cols, label).count()), profile_cols
    )
    return join_group_summary(sessions, broadcast_if_small(scores), profile_cols).drop(
        *FEATURES
    )


def _score_profiles(counts: DataFrame, profile_cols: list[str]) -> DataFrame:
    profiles = counts.select(*profile_cols).distinct()
    train_df = counts.filter("label IS NOT NULL")
    num_sessions, conversion_rate = train_df.selectExpr(
        "sum(count)", "sum(count * label) / sum(count)"
    ).first()
    if conversion_rate in (None, 0, 1):
        return profiles.withColumn("score", lit(conversion_rate).cast("double"))
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=profile_cols,
        categoricalCols=profile_cols,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_sessions,
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(hasher.transform(train_df))
    scored_df = model.transform(hasher.transform(profiles))
    return scored_df.select(
        *profile_cols, vector_to_array("probability")[1].alias("score")
    )
