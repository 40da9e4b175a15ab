"""Detect and filter bot traffic."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    when,
    zeroifnull,
)

from feelift.operators.aggregates import compute_distinct_counts
from feelift.operators.joins import broadcast_if_small
from feelift.terms import DATE_COL, DEVICE_ID_COL, SESSION_ID_COL

BOT_SCORE_THRESHOLD = 0.8

_DEVICE_KEYS = ["entity_id", DEVICE_ID_COL]


@dataclass(frozen=True)
class BotSignal:
    """A signal whose strength rises linearly from 0 to ``weight`` as ``measure`` goes from ``human`` to ``automated``."""

    measure: str
    human: float
    automated: float
    weight: float

    def strength(self) -> Column:
        normalized = (zeroifnull(expr(self.measure)) - self.human) / (
            self.automated - self.human
        )
        return self.weight * least(greatest(normalized, lit(0.0)), lit(1.0))


# Every weight is below the threshold, so no single signal can flag a device as a bot. No signal uses purchases or
# grows with the number of days observed, so excluding bots adds no selection bias on conversion or loyalty.
BOT_SIGNALS = {
    "never_sleeps": BotSignal(
        "try_divide(active_hours, active_days)", human=8, automated=18, weight=0.75
    ),
    "call_volume": BotSignal(
        "try_divide(calls, active_days)", human=150, automated=1000, weight=0.7
    ),
    "call_bursts": BotSignal(
        "peak_hourly_calls", human=200, automated=1000, weight=0.6
    ),
    "session_volume": BotSignal(
        "try_divide(app_sessions, app_days)", human=15, automated=60, weight=0.5
    ),
    "drops_cookies": BotSignal(
        "cookies / (app_sessions + 5)", human=0.5, automated=0.85, weight=0.7
    ),
    "endless_session": BotSignal(
        "longest_session_hours", human=24, automated=168, weight=0.7
    ),
}


def compute_device_features(
    pricing_logs: DataFrame, app_sessions: DataFrame
) -> DataFrame:
    """Compute per-device features for the volume and regularity of pricing calls and app sessions.

    Calls are pre-aggregated by hour to limit skew, so a bot sends only one row per hour to its final task.
    """
    call_features = (
        pricing_logs.selectExpr(
            "entity_id",
            f"customer.user_id AS {DEVICE_ID_COL}",
            "unix_seconds(created_at) DIV 3600 AS hour",
            "(unix_seconds(created_at) - unix_seconds(customer.session.timestamp)) / 3600 AS session_hours",
        )
        .filter(isnotnull(DEVICE_ID_COL))
        .groupBy(*_DEVICE_KEYS, "hour")
        .agg(count("*").alias("calls"), F.max("session_hours").alias("session_hours"))
        .repartition(*_DEVICE_KEYS)
        .groupBy(*_DEVICE_KEYS)
        .agg(
            F.sum("calls").alias("calls"),
            F.max("calls").alias("peak_hourly_calls"),
            count("*").alias("active_hours"),
            expr("count(DISTINCT hour DIV 24) AS active_days"),
            F.max("session_hours").alias("longest_session_hours"),
        )
    )
    session_features = compute_distinct_counts(
        app_sessions.withColumn(DEVICE_ID_COL, col(f"sessions.{DEVICE_ID_COL}")).filter(
            isnotnull(DEVICE_ID_COL)
        ),
        _DEVICE_KEYS,
        {
            "app_sessions": (SESSION_ID_COL, "true"),
            "app_days": (DATE_COL, "true"),
            "cookies": ("fullvisitor_id", "true"),
        },
    )
    return call_features.join(session_features, _DEVICE_KEYS, "full").fillna(0)


def score_bot_traffic(
    device_features: DataFrame, threshold: float = BOT_SCORE_THRESHOLD
) -> DataFrame:
    """Add a bot ``score`` from 0 to 1, the contributing signals as ``reasons``, and an ``is_automated`` flag.

    Signals are combined as independent probabilities (noisy-OR), so each one that fires raises the score.
    """
    strengths = {name: signal.strength() for name, signal in BOT_SIGNALS.items()}
    score = 1 - reduce(operator.mul, (1 - strength for strength in strengths.values()))
    reasons = concat_ws(
        ", ", *(when(strength > 0, name) for name, strength in strengths.items())
    )
    scored_df = device_features.withColumns(
        {"score": F.round(score, 6), "reasons": nullif(reasons, lit(""))}
    )
    return scored_df.withColumn("is_automated", col("score") >= threshold)


def exclude_bot_sessions(app_sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out app sessions from devices flagged as automated."""
    bot_devices = broadcast_if_small(
        scores.filter("is_automated").select(*_DEVICE_KEYS)
    )
    sessions = app_sessions.withColumn(DEVICE_ID_COL, col(f"sessions.{DEVICE_ID_COL}"))
    return sessions.join(bot_devices, _DEVICE_KEYS, "anti").select(
        *app_sessions.columns
    )
