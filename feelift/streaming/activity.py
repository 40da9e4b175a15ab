"""Sessionization of device activity from a stream of pricing calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnull, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from feelift.functions.time import MICROS_PER_MINUTE
from feelift.sources.store import TableStore
from feelift.streaming.state import start_stateful_aggregation, read_state

DEVICE_ACTIVITY_TABLE = "live_device_activity"
SESSION_GAP = 30 * MICROS_PER_MINUTE

_DEVICE_KEYS = ["entity_id", "user_id"]


def stream_device_activity(
    pricing_logs: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Aggregate each device's calls into 30-minute buckets, which ``activity_spells`` merges into sessions.

    Calls in the same bucket always belong to the same activity session, so a device produces at most 48 rows a day
    and a late call updates only one of them. Spark's session windows would require a watermark and drop late calls.
    """
    time_bucket = floor(unix_micros("created_at") / SESSION_GAP)
    calls_df = pricing_logs.withColumns(
        {"user_id": col("customer.user_id"), "slot": time_bucket}
    ).filter("user_id IS NOT NULL")
    bucket_stats_df = calls_df.groupBy(*_DEVICE_KEYS, "slot").agg(
        F.min("created_at").alias("first_call"),
        F.max("created_at").alias("last_call"),
        count("*").alias("calls"),
        F.sum(isnull("customer.session.id").cast("long")).alias(
            "calls_without_session"
        ),
    )
    return start_stateful_aggregation(
        store, DEVICE_ACTIVITY_TABLE, bucket_stats_df, every
    )


def activity_spells(store: TableStore) -> DataFrame:
    """Return one row per device and activity session. A gap of more than 30 minutes starts a new session."""
    device_window = Window.partitionBy("user_id", "entity_id").orderBy("slot")
    gap_micros = unix_micros("first_call") - unix_micros(
        lag("last_call").over(device_window)
    )
    return (
        read_state(store, DEVICE_ACTIVITY_TABLE)
        .withColumn("starts", gap_micros > SESSION_GAP)
        .withColumn("spell", count_if("starts").over(device_window))
        .groupBy(*_DEVICE_KEYS, "spell")
        .agg(
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.sum("calls").alias("calls"),
            F.sum("calls_without_session").alias("calls_without_session"),
        )
        .drop("spell")
    )
