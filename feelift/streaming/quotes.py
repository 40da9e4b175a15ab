"""Interval join of streaming orders with the quotes shown shortly before them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from feelift.functions.time import MICROS_PER_MINUTE, utc_day
from feelift.operators.joins import KeyBloomFilter
from feelift.operators.pricing import QUOTED_VENDORS
from feelift.sources.store import Labels, TableStore
from feelift.streaming.ledger import unseen
from feelift.streaming.sink import start_table_sink

ORDER_QUOTES_TABLE = "live_order_quotes"
PENDING_TABLE = f"{ORDER_QUOTES_TABLE}_waiting"
LOOKBACK = 30 * MICROS_PER_MINUTE

_SESSION_VENDOR_KEYS = ["session_id", "vendor_code", "entity_id"]


def stream_order_quotes(
    session_orders: DataFrame,
    pricing_logs: DataFrame,
    store: TableStore,
    every: str | None = None,
    max_delay: str | None = None,
    wait_in_table: bool = False,
) -> StreamingQuery:
    """Append each pair from ``match_orders_to_quotes`` exactly once, partitioned by order date.

    Both sides are buffered in the stream-stream join state, so they can arrive in either order. By default the state
    never expires. A ``max_delay`` such as "4 days" sets a watermark that bounds the state; rows that lag both streams
    by more than that may be dropped, and are counted in the query's progress metrics.

    Unbounded state eventually outgrows the executors. With ``wait_in_table``, rows are instead buffered indefinitely
    in a date-partitioned table, and each batch reads only its own and the adjacent dates. The output is the same.
    """
    if wait_in_table and max_delay is not None:
        raise ValueError(
            "rows that wait in a table are never dropped, so max_delay does not apply"
        )
    if store.exists(PENDING_TABLE) != wait_in_table and (
        store.exists(PENDING_TABLE) or store.exists(ORDER_QUOTES_TABLE)
    ):
        raise ValueError(
            f"{ORDER_QUOTES_TABLE} was begun with wait_in_table={not wait_in_table}"
        )

    def append_pairs(pairs_df: DataFrame, labels: Labels) -> None:
        store.append(ORDER_QUOTES_TABLE, pairs_df, utc_day("order_placed_at"), labels)

    def join_and_append(batch_df: DataFrame, labels: Labels) -> None:
        pairs_df = _join_within_lookback(
            *_buffer_and_fetch_candidates(store, batch_df, labels)
        )
        append_pairs(
            unseen(store, ORDER_QUOTES_TABLE, pairs_df, utc_day("order_placed_at")),
            labels,
        )

    if wait_in_table:
        return start_table_sink(
            store,
            ORDER_QUOTES_TABLE,
            _union_orders_and_quotes(session_orders, pricing_logs),
            join_and_append,
            every,
        )
    return start_table_sink(
        store,
        ORDER_QUOTES_TABLE,
        match_orders_to_quotes(session_orders, pricing_logs, max_delay),
        append_pairs,
        every,
    )


def match_orders_to_quotes(
    session_orders: DataFrame, pricing_logs: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Return distinct order-quote pairs with the same session and vendor, quoted up to 30 minutes before the order.

    Accepts two batch or two streaming DataFrames. Null join keys never match. Both sides are deduplicated before
    the join to avoid fan-out, and the join key includes a time bucket so that an order is not compared with every
    quote of a long-running session.
    """
    return _join_within_lookback(
        _select_orders(session_orders), _extract_quotes(pricing_logs), max_delay
    )


def _join_within_lookback(
    orders_df: DataFrame, quotes_df: DataFrame, max_delay: str | None = None
) -> DataFrame:
    orders_df = _deduplicate(orders_df, "order_placed_at", max_delay)
    quotes_df = _deduplicate(quotes_df, "quoted_at", max_delay).withColumn(
        "slot", _time_bucket("quoted_at")
    )
    placed_at = col("order_placed_at")
    order_bucket = _time_bucket("order_placed_at")
    # Streaming deduplication allows only one event-time column, so strip quoted_at's watermark metadata after the join.
    plain_quoted_at = timestamp_micros(unix_micros("quoted_at"))
    return (
        orders_df.withColumn("slot", explode(array(order_bucket - 1, order_bucket)))
        .join(quotes_df, [*_SESSION_VENDOR_KEYS, "slot"])
        .filter(
            col("quoted_at").between(
                placed_at - timedelta(microseconds=LOOKBACK), placed_at
            )
        )
        .withColumn("quoted_at", plain_quoted_at)
        .select(
            "entity_id",
            "order_id",
            "order_placed_at",
            "order_scheme_id",
            "quoted_at",
            "quoted_scheme_id",
        )
        .dropDuplicates()
        .withColumn("same_scheme", expr("(order_scheme_id = quoted_scheme_id) IS TRUE"))
    )


def _union_orders_and_quotes(
    session_orders: DataFrame, pricing_logs: DataFrame
) -> DataFrame:
    """Union orders and quotes that have non-null join keys and ``day``. Columns from the other side are null."""
    orders_df = _select_orders(session_orders).withColumn(
        "day", utc_day("order_placed_at")
    )
    quotes_df = _extract_quotes(pricing_logs).withColumn("day", utc_day("quoted_at"))
    return orders_df.unionByName(quotes_df, allowMissingColumns=True).dropna(
        subset=[*_SESSION_VENDOR_KEYS, "day"]
    )


def _buffer_and_fetch_candidates(
    store: TableStore, batch_df: DataFrame, labels: Labels
) -> tuple[DataFrame, DataFrame]:
    """Buffer the batch idempotently, and return its orders and quotes along with all buffered join candidates."""
    if store.labels(PENDING_TABLE) != labels:
        store.append(
            PENDING_TABLE,
            batch_df.withColumn("batch", lit(labels["batch"])),
            "day",
            labels,
            rebalance=False,
        )
    partition_dates = {
        date.fromisoformat(day) + timedelta(offset)
        for day in store.last_written(PENDING_TABLE)
        for offset in (-1, 0, 1)
    }
    buffered_df = store.read(PENDING_TABLE, sorted(partition_dates))
    candidates_df = KeyBloomFilter(
        buffered_df.filter(col("batch") == labels["batch"]), ["session_id"]
    ).thin_out(buffered_df)
    orders_df = candidates_df.select(
        *_SESSION_VENDOR_KEYS, "order_id", "order_placed_at", "order_scheme_id"
    )
    quotes_df = candidates_df.select(
        *_SESSION_VENDOR_KEYS, "quoted_at", "quoted_scheme_id"
    )
    return orders_df.filter("order_placed_at IS NOT NULL"), quotes_df.filter(
        "quoted_at IS NOT NULL"
    )


def _time_bucket(event_time_col: str) -> Column:
    return floor(unix_micros(event_time_col) / LOOKBACK)


def _deduplicate(
    df: DataFrame, event_time_col: str, max_delay: str | None
) -> DataFrame:
    valid_df = df.dropna(subset=_SESSION_VENDOR_KEYS)
    return (
        valid_df
        if max_delay is None
        else valid_df.withWatermark(event_time_col, max_delay)
    ).dropDuplicates()


def _select_orders(session_orders: DataFrame) -> DataFrame:
    return session_orders.selectExpr(
        "dps_sessionid AS session_id",
        "vendor_id AS vendor_code",
        "entity_id",
        "order_id",
        "order_placed_at",
        "scheme_id AS order_scheme_id",
    )


def _extract_quotes(pricing_logs: DataFrame) -> DataFrame:
    calls_df = pricing_logs.selectExpr(
        "entity_id",
        "customer.session.id AS session_id",
        "created_at AS quoted_at",
        *QUOTED_VENDORS.lists(),
    )
    return QUOTED_VENDORS.unnest(calls_df).selectExpr(
        *_SESSION_VENDOR_KEYS, "quoted_at", "scheme_id AS quoted_scheme_id"
    )
