"""Live views of the prices quoted by the pricing service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from feelift.operators.pricing import (
    PRICE_COLUMNS,
    QUOTED_VENDORS,
    explode_calls_by_test,
    get_latest_quotes,
)
from feelift.operators.setup import with_scheme_check, with_target_group
from feelift.plans.tables import ExperimentTables
from feelift.sources.store import Labels, TableStore
from feelift.streaming.sink import start_table_sink
from feelift.streaming.state import start_stateful_aggregation, read_state
from feelift.terms import NON_TARGET_GROUP, EXPERIMENT_KEYS

LAST_PRICE_TABLE = "live_last_price"
SCHEME_MONITOR_TABLE = "live_scheme_monitor"


def stream_last_price(
    pricing_logs: DataFrame,
    static: ExperimentTables,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest price per session and vendor. A late-arriving call never overwrites a newer one."""
    static.check_sources("experiment_setups", "countries", "vendor_directory")
    quotes_df = static.with_sources(pricing_logs=pricing_logs).quotes
    return start_stateful_aggregation(
        store, LAST_PRICE_TABLE, get_latest_quotes(quotes_df), every, static.config
    )


def last_prices(store: TableStore) -> DataFrame:
    """Read the table maintained by ``stream_last_price``: one row per experiment, pricing session and vendor."""
    return (
        read_state(store, LAST_PRICE_TABLE)
        .select("*", "latest.*")
        .select(*PRICE_COLUMNS)
    )


def stream_scheme_monitor(
    pricing_logs: DataFrame,
    static: ExperimentTables,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the share of target-group vendor quotes with an incorrect scheme, per experiment and UTC hour.

    The counts are additive, so each batch is merged into the stored totals. The table has one row per
    experiment and hour regardless of traffic.
    """
    static.check_sources("experiment_setups")
    group_keys = [*EXPERIMENT_KEYS, "hour_start"]
    quotes_df = (
        explode_calls_by_test(pricing_logs, static.config)
        .transform(QUOTED_VENDORS.unnest)
        .transform(with_target_group, static.lookups["groups"], "vendor_code")
        .filter(col("target_group") != NON_TARGET_GROUP)
        .transform(with_scheme_check, static.lookups["schemes"])
        .withColumn("hour_start", window("created_at", "1 hour")["start"])
        .selectExpr(
            *group_keys, "1L AS quotes", "bigint(NOT scheme_ok) AS wrong_quotes"
        )
    )

    def process_batch(batch_df: DataFrame, labels: Labels) -> None:
        if store.exists(SCHEME_MONITOR_TABLE):
            batch_df = batch_df.unionByName(
                store.read(SCHEME_MONITOR_TABLE).drop("wrong_rate")
            )
        totals_df = batch_df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in ("quotes", "wrong_quotes"))
        )
        store.write(
            SCHEME_MONITOR_TABLE,
            totals_df.withColumn("wrong_rate", expr("wrong_quotes / quotes")),
            labels=labels,
        )

    return start_table_sink(
        store, SCHEME_MONITOR_TABLE, quotes_df, process_batch, every, static.config
    )
