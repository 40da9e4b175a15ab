"""Extract the prices shown to customers from the pricing service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
)

from feelift.config import ExperimentConfig
from feelift.operators.nested import StructArrayColumn
from feelift.operators.setup import rename_to_experiment_id, inside_tested_zones
from feelift.operators.spatial import ZoneCover
from feelift.terms import DATE_COL, EXPERIMENT_KEYS

# The most selective column comes first because Spark sorts on a prefix of the first key.
PRICE_KEYS = ["dps_session_id", "vendor_code", *EXPERIMENT_KEYS]

PRICE_COLUMNS = [
    *EXPERIMENT_KEYS,
    "dps_session_id",
    "vendor_code",
    DATE_COL,
    "endpoint",
    "perseus_id",
    "variant",
    "vendor_price_scheme_type",
    "scheme_id",
    "vertical_parent",
    "session_timestamp",
    "created_at",
]

QUOTED_VENDORS = StructArrayColumn(
    "vendors",
    {
        "vendor_code": "id",
        "vertical_parent": "vertical_parent",
        "vendor_price_scheme_type": "meta_data.vendor_price_scheme_type",
        "scheme_id": "meta_data.scheme_id",
    },
)

# Sort order for selecting the latest quote: the timestamp, then all other columns as deterministic
# tie-breakers. Only the first four are needed to join a scheme to an event.
SCHEME_RECENCY_COLUMNS = [
    "created_at",
    "scheme_id",
    "vendor_price_scheme_type",
    DATE_COL,
]
_RECENCY_COLUMNS = [
    *SCHEME_RECENCY_COLUMNS,
    "variant",
    "endpoint",
    "perseus_id",
    "vertical_parent",
    "session_timestamp",
]

SKEWED_SESSION_QUOTE_THRESHOLD = 5_000
_MAX_SKEWED_SESSIONS = 1_000
_QUOTES_PER_TASK = 500_000


def explode_calls_by_test(
    pricing_logs: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Flatten the logs to one row per call and test, keeping only analysed variants. Vendor fields remain arrays."""
    calls = pricing_logs.selectExpr(
        "entity_id",
        "lower(country_code) AS country_code",
        "endpoint",
        DATE_COL,
        "created_at",
        "customer.user_id AS perseus_id",
        "customer.session.id AS dps_session_id",
        "customer.session.timestamp AS session_timestamp",
        "customer.location.*",
        "customer.experiments",
        *QUOTED_VENDORS.lists(),
    )
    assignments = calls.selectExpr(
        "*", "inline(experiments) AS (experiment_id, variant)"
    )
    return assignments.filter(col("variant").isin(*config.variants))


def filter_analysed_vendors(
    vendor_directory: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Return the keys of the vendors in the analysed verticals."""
    vendors = config.restrict(vendor_directory, day=None).filter(
        col("vertical_type").isin(*config.verticals)
    )
    return vendors.select("entity_id", "vendor_code")


def pricing_log_rows(
    pricing_logs: DataFrame,
    cover: ZoneCover,
    vendors: DataFrame,
    config: ExperimentConfig,
) -> DataFrame:
    """Return one row per call, test and vendor for calls made inside the test's zones. Duplicates are kept.

    The spatial join runs before the vendor array is exploded, and only for calls with an analysed parent vertical.
    """
    has_analysed_vertical = arrays_overlap(
        "all_vertical_parent", lit(list(config.parent_verticals))
    )
    return (
        explode_calls_by_test(config.restrict(pricing_logs), config)
        .filter(isnotnull("dps_session_id") & has_analysed_vertical)
        .transform(
            inside_tested_zones, cover, ["entity_id", "country_code"], "lon", "lat"
        )
        .transform(QUOTED_VENDORS.unnest)
        .filter(col("vertical_parent").isin(*config.parent_verticals))
        .join(vendors, ["entity_id", "vendor_code"], "semi")
        .selectExpr(*PRICE_COLUMNS)
    )


def partition_quotes_by_session(
    quotes: DataFrame, pricing_logs: DataFrame
) -> list[DataFrame]:
    """Split quotes into DataFrames with disjoint sessions, partitioned for aggregation. Triggers Spark jobs.

    A session's quotes differ mainly by vendor, so they compress much better when shuffled together. Skewed sessions,
    such as a crawler's, are returned separately and not repartitioned, so they can be aggregated before the shuffle.

    The partition count is estimated from ``pricing_logs``, where each call yields one quote per vendor and test.
    """
    quote_count_expr = (
        "bigint(array_size(vendors.id)) * array_size(customer.experiments.id) AS quotes"
    )
    calls = pricing_logs.selectExpr("customer.session.id", quote_count_expr).dropna()
    # The rollup adds the grand total under a null id, so one scan yields both per-session and total counts.
    quote_counts = calls.rollup("id").agg(F.sum("quotes").alias("quotes"))
    skewed_and_total = quote_counts.filter(
        isnull("id") | (col("quotes") > SKEWED_SESSION_QUOTE_THRESHOLD)
    )
    top_counts = dict(
        skewed_and_total.orderBy(desc("quotes"), "id").take(_MAX_SKEWED_SESSIONS + 1)
    )
    total_quotes = top_counts.pop(None, 0)
    skewed_session_ids = list(top_counts)

    parallelism = quotes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_quotes // _QUOTES_PER_TASK + 1,
        min(total_quotes // SKEWED_SESSION_QUOTE_THRESHOLD + 1, parallelism),
    )
    is_skewed = col("dps_session_id").isin(skewed_session_ids).eqNullSafe(True)
    repartitioned = quotes.filter(~is_skewed).repartition(
        num_partitions, "dps_session_id"
    )
    return (
        [repartitioned, quotes.filter(is_skewed)]
        if skewed_session_ids
        else [repartitioned]
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per pricing session and vendor as a ``latest`` struct. Supports streaming input.

    ``max`` is partially aggregated before the shuffle, so even a crawler's session emits one row per vendor and task.
    """
    latest = F.max(
        struct(*(name for name in _RECENCY_COLUMNS if name in quotes.columns))
    )
    return quotes.groupBy(*PRICE_KEYS).agg(latest.alias("latest"))


def last_price_seen(quotes: DataFrame) -> DataFrame:
    """Deduplicate to the latest quote per pricing session and vendor, preserving the input columns."""
    return (
        get_latest_quotes(quotes)
        .selectExpr(*PRICE_KEYS, "latest.*")
        .selectExpr(*quotes.columns)
    )


def filter_target_vendor_quotes(quotes: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the quotes for target-group vendors, with only the columns needed to validate an event's price scheme."""
    join_keys = [*EXPERIMENT_KEYS, "vendor_code"]
    target_vendors = rename_to_experiment_id(groups).select(*join_keys)
    return quotes.join(target_vendors, join_keys, "semi").selectExpr(
        *PRICE_KEYS, *SCHEME_RECENCY_COLUMNS
    )
