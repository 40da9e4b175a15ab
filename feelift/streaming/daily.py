"""Live daily order totals and funnels.

Distinct counts are not additive across micro-batches. A ledger table therefore records the values already
counted, and each batch increments the counts only for values that are not in the ledger yet.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from feelift.functions.decimals import decimal_sum
from feelift.incremental.batches import collect_partition_values
from feelift.operators import conversion
from feelift.operators.grain import Grain
from feelift.operators.joins import filter_by_keys
from feelift.operators.kpis import SUM_MEASURES
from feelift.operators.orders import ORDER_KEYS, ORDER_CODE_KEYS
from feelift.operators.pricing import PRICE_KEYS
from feelift.operators.sessions import SESSION_DAY_KEYS, filter_correctly_priced
from feelift.plans.tables import ExperimentTables
from feelift.sources.schemas import DELIVERY_SOURCES
from feelift.sources.scratch import materialize
from feelift.sources.store import Labels, TableStore
from feelift.streaming.ledger import append_new_to_ledger
from feelift.streaming.sink import start_table_sink
from feelift.streaming.static import (
    StaticLookupTable,
    add_partition_date,
    compute_fingerprint,
)
from feelift.terms import (
    DATE_COL,
    PRICING_SESSION_ID_COL,
    SESSION_ID_COL,
    EXPERIMENT_KEYS,
)

ORDER_TOTALS_TABLE = "live_order_totals"
FUNNEL_TABLE = "live_funnel"

_KEYS = Grain.PER_DAY.keys
_TOTALS = {
    f"tot_{name}": SUM_MEASURES[name]
    for name in ("df_local", "gmv_local", "rev_local", "profit_local")
}
_SHOP_SOURCES = ("order_details", "order_subscriptions")


def stream_order_totals(
    session_orders: DataFrame,
    static: ExperimentTables,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich and clean streaming orders, and maintain their totals per day, target group and variant."""
    static.check_sources("experiment_setups", "countries", "entities", *_SHOP_SOURCES)
    cost_lookup, finance_lookup = _build_cost_and_finance_copies(static, store)

    def enrich_and_clean(batch_df: DataFrame) -> DataFrame:
        pruned_sources = static.on_days(
            collect_partition_values(DATE_COL, batch_df), _SHOP_SOURCES
        ).sources
        details_df = filter_by_keys(
            pruned_sources["order_details"],
            batch_df.select(*ORDER_CODE_KEYS).toDF("code", "global_entity_id"),
        )
        batch_tables = static.with_sources(
            session_orders=batch_df,
            warehouse_orders=finance_lookup.look_up(batch_df.select(*ORDER_CODE_KEYS)),
            order_details=details_df,
            order_subscriptions=filter_by_keys(
                pruned_sources["order_subscriptions"], details_df.select("uuid")
            ),
        )
        return batch_tables.using(
            delivery_costs=cost_lookup.look_up(batch_df.select(*ORDER_KEYS))
        ).clean_orders

    def process_batch(batch_df: DataFrame, labels: Labels) -> None:
        amount_exprs = (f"{column} AS {name}" for name, column in _TOTALS.items())
        orders_df = materialize(
            enrich_and_clean(batch_df).selectExpr(*_KEYS, "order_id", *amount_exprs)
        )
        new_orders_df = append_new_to_ledger(
            store,
            f"{ORDER_TOTALS_TABLE}_ledger",
            orders_df.select(*_KEYS, "order_id"),
            labels,
        )
        increments_df = orders_df.unionByName(
            new_orders_df.selectExpr(*_KEYS, "1L AS tot_orders"),
            allowMissingColumns=True,
        )
        agg_funcs = {
            "tot_orders": F.sum,
            **dict.fromkeys(_TOTALS, lambda name: decimal_sum(name).cast("double")),
        }
        store.write(
            ORDER_TOTALS_TABLE,
            _merge_with_stored_totals(
                store, ORDER_TOTALS_TABLE, increments_df, agg_funcs
            ),
            labels=labels,
        )

    return start_table_sink(
        store,
        ORDER_TOTALS_TABLE,
        static.config.restrict(session_orders),
        process_batch,
        every,
        static.config,
    )


def _build_cost_and_finance_copies(
    static: ExperimentTables, store: TableStore
) -> tuple[StaticLookupTable, StaticLookupTable]:
    """Build the delivery cost and finance lookup tables.

    Neither has a date column, so both are partitioned by the order's earliest date in the logistics or shop data.
    """
    logistics_df = static.sources["logistics_orders"]
    finance_keys = ["order_id", "global_entity_id"]

    def build_costs() -> DataFrame:
        return add_partition_date(
            static.delivery_costs,
            ORDER_KEYS,
            logistics_df.select("order_id", "entity.id", DATE_COL),
        )

    def build_finance() -> DataFrame:
        shop_dates_df = static.sources["order_details"].select(
            "code", "global_entity_id", "created_date_utc"
        )
        warehouse_df = static.config.restrict(
            static.sources["warehouse_orders"], "global_entity_id", day=None
        )
        return add_partition_date(
            warehouse_df,
            finance_keys,
            shop_dates_df.union(
                logistics_df.select("platform_order_code", "entity.id", DATE_COL)
            ),
        )

    return (
        StaticLookupTable(
            store,
            f"{ORDER_TOTALS_TABLE}_costs",
            ORDER_KEYS,
            compute_fingerprint(static, *DELIVERY_SOURCES),
            build_costs,
        ),
        StaticLookupTable(
            store,
            f"{ORDER_TOTALS_TABLE}_finance",
            finance_keys,
            compute_fingerprint(static, "warehouse_orders"),
            build_finance,
        ),
    )


def stream_funnel(
    app_sessions: DataFrame,
    static: ExperimentTables,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact daily lower-funnel counts, even if a session is only identified as treated in a later batch.

    Counts are monotonic: later visits can add a session to more scopes and steps, but never remove it from one.
    """
    fingerprint = compute_fingerprint(
        static, "experiment_setups", "countries", "vendor_directory", "pricing_logs"
    )
    price_lookup = StaticLookupTable(
        store,
        f"{FUNNEL_TABLE}_prices",
        [*PRICE_KEYS, DATE_COL],
        fingerprint,
        lambda: static.target_vendor_prices,
    )
    visit_ledger = f"{FUNNEL_TABLE}_visits"
    member_ledger = f"{FUNNEL_TABLE}_members"

    def process_batch(batch_df: DataFrame, labels: Labels) -> None:
        visits_df = materialize(conversion.visits(batch_df))
        prices_df = price_lookup.look_up(
            visits_df.select(
                PRICING_SESSION_ID_COL, "vendor_code", *EXPERIMENT_KEYS, DATE_COL
            )
        )
        visits_df = filter_correctly_priced(
            visits_df, prices_df, static.lookups["schemes"]
        ).drop(PRICING_SESSION_ID_COL)
        new_visits_df = append_new_to_ledger(store, visit_ledger, visits_df, labels)

        same_day_visits_df = store.read(
            visit_ledger, store.last_written(visit_ledger)
        ).drop("batch")
        session_visits_df = filter_by_keys(
            same_day_visits_df,
            new_visits_df.filter(isnotnull(SESSION_ID_COL)).select(*SESSION_DAY_KEYS),
        )
        flagged_df = conversion.add_session_flags(
            session_visits_df.unionByName(new_visits_df.filter(isnull(SESSION_ID_COL)))
        )
        new_members_df = append_new_to_ledger(
            store,
            member_ledger,
            _members(conversion.explode_visit_scopes(flagged_df)),
            labels,
        )

        increments_df = new_members_df.selectExpr(
            *_KEYS,
            *(
                f"bigint(step = '{name}') AS {name}"
                for name in conversion.LOWER_FUNNEL_COUNTS
            ),
        )
        counts_df = _merge_with_stored_totals(
            store,
            FUNNEL_TABLE,
            increments_df,
            dict.fromkeys(conversion.LOWER_FUNNEL_COUNTS, F.sum),
        )
        store.write(
            FUNNEL_TABLE, conversion.compute_lower_funnel(counts_df), labels=labels
        )

    events_df = static.with_sources(app_sessions=app_sessions).events.filter(
        conversion.HAS_VENDOR
    )
    projected_df = events_df.select(*conversion.VISIT_KEYS, "zone_id", "event_action")
    return start_table_sink(
        store, FUNNEL_TABLE, projected_df, process_batch, every, static.config
    )


def _members(scoped_visits_df: DataFrame) -> DataFrame:
    """Unpivot visits into ``(step, member)`` rows, where ``member`` is the session, device, vendor or zone to count."""
    count_specs = conversion.LOWER_FUNNEL_COUNTS
    stack_args = ", ".join(
        f"'{name}', if({condition}, string({column}), NULL)"
        for name, (column, condition) in count_specs.items()
    )
    members_df = scoped_visits_df.selectExpr(
        *_KEYS, f"stack({len(count_specs)}, {stack_args}) AS (step, member)"
    )
    return members_df.filter("member IS NOT NULL")


def _merge_with_stored_totals(
    store: TableStore,
    name: str,
    increments_df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add a batch's increments to the stored totals.

    The table has only a few rows per experiment and day regardless of traffic, so it is rewritten in full.
    """
    if store.exists(name):
        increments_df = increments_df.unionByName(
            store.read(name), allowMissingColumns=True
        )
    return increments_df.groupBy(*_KEYS).agg(
        *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
    )
