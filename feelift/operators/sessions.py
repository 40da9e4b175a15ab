"""Build the session table: each test's app events, enriched with the price shown and session-level tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    nvl2,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from feelift.config import ExperimentConfig
from feelift.functions.geometry import point_to_wkt
from feelift.functions.text import concat_sorted, concat_distinct
from feelift.operators.joins import KeyBloomFilter, join_group_summary
from feelift.operators.nested import StructArrayColumn
from feelift.operators.orders import TAGGED_ZONE_KEYS
from feelift.operators.setup import (
    ZONE_KEYS,
    rename_to_experiment_id,
    drop_invalid_schemes,
    inside_tested_zones,
    with_target_group,
)
from feelift.operators.spatial import ZoneCover
from feelift.terms import (
    VARIANT_KEYS,
    GROUP_VARIANT_KEYS,
    DATE_COL,
    DEVICE_ID_COL,
    UNKNOWN_VENDOR_GROUP,
    NON_TARGET_GROUP,
    PRICING_SESSION_ID_COL,
    SESSION_ID_COL,
    EXPERIMENT_KEYS,
)

# A session id can appear on multiple days or in multiple variants; each combination is flagged separately.
SESSION_DAY_KEYS = [SESSION_ID_COL, DATE_COL, *VARIANT_KEYS]

# Join keys between events and last-seen prices.
PRICE_JOIN_KEYS = [PRICING_SESSION_ID_COL, "vendor_code", DATE_COL, *EXPERIMENT_KEYS]
# The session-level subset of those keys. The date comes first so the output can be written by date without re-sorting.
PRICING_SESSION_KEYS = [DATE_COL, PRICING_SESSION_ID_COL, *EXPERIMENT_KEYS]

EVENT_COLUMNS = [
    "created_date",
    "entity_id",
    "platform",
    "brand",
    "events_ga_session_id",
    "fullvisitor_id",
    "visit_id",
    "has_transaction",
    "total_transactions",
    "ga_dps_session_id",
    "dps_session_timestamp",
    "endpoint",
    "perseus_client_id",
    "variant",
    "experiment_id",
    "vertical_parent",
    "customer_status",
    "location",
    "variant_concat",
    "location_concat",
    "customer_status_concat",
    "event_action",
    "vendor_code",
    "target_group",
    "vertical_type",
    "event_time",
    "transaction_id",
    "expedition_type",
    "city_id",
    "city_name",
    "zone_id",
    "zone_name",
    "timezone",
    "ga_location",
]

EVENTS = StructArrayColumn(
    "events",
    {
        "vertical_type": "vertical_type",
        "event_action": "event_action",
        "vendor_code": "vendor_code",
        "event_time": "event_time",
        "transaction_id": "transaction_id",
        "expedition_type": "expedition_type",
    },
)
_ZONES = StructArrayColumn(
    "dps_zone",
    {
        "zone_id": "id",
        "zone_name": "name",
        "city_id": "city_id",
        "city_name": "city_name",
        "timezone": "timezone",
    },
)

_SESSION_DETAIL_COLUMNS = set(EVENT_COLUMNS) - {
    *SESSION_DAY_KEYS,
    *PRICE_JOIN_KEYS,
    *EVENTS.fields,
    *_ZONES.fields,
    "target_group",
}

# Session rows that differ in any of these columns cannot produce duplicates of each other's events.
_SESSION_IDENTITY_KEYS = [
    *SESSION_DAY_KEYS,
    PRICING_SESSION_ID_COL,
    DEVICE_ID_COL,
    "fullvisitor_id",
    "visit_id",
    "zone_id",
]
MAX_EVENTS_COMPARED = (
    500  # Spark compares events pairwise when deduplicating within an array
)
_SALT_BUCKETS_PER_DAY = 8

SCHEME_COLUMNS = ["vendor_price_scheme_type", "scheme_id"]
SESSION_TAG_COLUMNS = [
    "all_events_per_ga_session",
    "all_tgs_per_ga_session",
    "all_vendor_codes_per_ga_session",
    "session_in_treatment_flag",
]


def get_sessions_in_test_zones(
    app_sessions: DataFrame, test_zones: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Return one row per test session and tagged test zone, with events still nested."""
    return (
        config.restrict(app_sessions)
        .selectExpr("*", "sessions.*", *EVENTS.lists(), *_ZONES.lists())
        .filter(col("variant").isin(*config.variants))
        .filter(col("vertical_parent").isin(*config.parent_verticals))
        .transform(_ZONES.unnest)
        .join(rename_to_experiment_id(test_zones), TAGGED_ZONE_KEYS, "semi")
    )


def filter_sessions_in_tagged_zone(
    test_sessions: DataFrame, cover: ZoneCover
) -> DataFrame:
    """Keep the session rows whose location lies inside their tagged zone."""
    return inside_tested_zones(
        test_sessions, cover, ZONE_KEYS, "ga_location.lon", "ga_location.lat"
    )


def session_events(
    test_sessions: DataFrame, groups: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Explode sessions into one row per event, zone and target group of the event's vendor. Duplicates are kept.

    Events with a null vertical are kept because list and home screens have none. A session without
    events yields one row with null event fields.
    """
    vertical = col("vertical_type")
    return (
        test_sessions.withColumn("ga_location", expr(point_to_wkt("ga_location")))
        .transform(EVENTS.unnest, outer=True)
        .filter(vertical.isNull() | vertical.isin(*config.verticals))
        .transform(with_target_group, groups, "vendor_code")
        .withColumn(
            "target_group",
            nvl2("vendor_code", "target_group", lit(UNKNOWN_VENDOR_GROUP)),
        )
        .selectExpr(*EVENT_COLUMNS)
    )


def split_by_duplicate_risk(test_sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sessions into those whose events are deduplicated without a shuffle and the rest. Triggers Spark jobs.

    A session with one row per zone can only have duplicates within its own event array, which is deduplicated in place.
    The second DataFrame holds sessions with multiple rows or a very long array, plus Bloom filter false positives.
    """
    hashed_sessions = test_sessions.withColumn(
        "identity", xxhash64(*_SESSION_IDENTITY_KEYS)
    )
    session_stats = hashed_sessions.groupBy("identity").agg(
        count("*").alias("copies"), F.max(size("all_event_time")).alias("length")
    )
    duplicate_risk_filter = KeyBloomFilter(
        session_stats.filter(f"copies > 1 OR length > {MAX_EVENTS_COMPARED}"),
        ["identity"],
    )
    return EVENTS.without_repeats(
        duplicate_risk_filter.strangers(hashed_sessions)
    ).drop("identity"), duplicate_risk_filter.thin_out(hashed_sessions).drop("identity")


def repartition_by_day(test_sessions: DataFrame) -> DataFrame:
    """Rebalance sessions so each partition holds few days, letting adaptive query execution (AQE) size the partitions.

    Spark cannot split a single shuffle block, so the date is salted in case the source is already partitioned by day.
    """
    salted = test_sessions.withColumn(
        "slice", pmod(xxhash64(SESSION_ID_COL), lit(_SALT_BUCKETS_PER_DAY))
    )
    return salted.hint("rebalance", DATE_COL, "slice").drop("slice")


def filter_sessions_with_events(
    test_sessions: DataFrame, config: ExperimentConfig
) -> DataFrame:
    """Keep the sessions that would produce rows in ``session_events``, without exploding their events."""
    # arrays_overlap returns null rather than false when the array is null or contains a null vertical.
    has_analysed_vertical = arrays_overlap(
        "all_vertical_type", lit([*config.verticals])
    )
    return test_sessions.filter(
        coalesce(has_analysed_vertical, lit(True)) | (size("all_vertical_type") == 0)
    )


def sessions_with_price(
    events: DataFrame, last_prices: DataFrame, by_vendor: bool = False
) -> DataFrame:
    """Add the price scheme last shown for each event's vendor, if it was shown on the session's date.

    Most columns repeat within a session, so events are shuffled by session for better compression. Each event is
    then compared with its session's prices for that date, at most one per vendor. Use ``by_vendor`` for narrow rows:
    it adds the vendor to the join keys, which spreads a session across tasks and matches each event to its price directly.
    """
    prices = last_prices.withColumnRenamed(
        "dps_session_id", PRICING_SESSION_ID_COL
    ).selectExpr(*PRICE_JOIN_KEYS, *SCHEME_COLUMNS)
    if by_vendor:
        return events.join(prices, PRICE_JOIN_KEYS, "left").selectExpr(
            *events.columns, *SCHEME_COLUMNS
        )
    key_aliases = {key: f"{key}_of_price" for key in PRICE_JOIN_KEYS}
    # Use a range predicate because an equality would make the vendor a shuffle key.
    same_vendor = expr(
        "vendor_code >= vendor_code_of_price AND vendor_code <= vendor_code_of_price"
    )
    same_session = [col(key) == col(key_aliases[key]) for key in PRICING_SESSION_KEYS]
    priced_events = _pack_session_details(events).join(
        prices.withColumnsRenamed(key_aliases), [*same_session, same_vendor], "left"
    )
    return _unpack_session_details(priced_events).selectExpr(
        *events.columns, *SCHEME_COLUMNS
    )


def _pack_session_details(events: DataFrame) -> DataFrame:
    """Pack the session-level columns into one struct, which compresses better in a shuffle than separate columns."""
    detail_columns = [
        name for name in events.columns if name in _SESSION_DETAIL_COLUMNS
    ]
    return events.select(
        struct(*detail_columns).alias("session_details"),
        *events.drop(*detail_columns).columns,
    )


def _unpack_session_details(events: DataFrame) -> DataFrame:
    return events.select("*", "session_details.*").drop("session_details")


def filter_correctly_priced(
    events: DataFrame, last_prices: DataFrame, schemes: DataFrame
) -> DataFrame:
    """Drop the events, or aggregated events, that were shown an invalid price scheme. No columns are added."""
    return drop_invalid_schemes(
        sessions_with_price(events, last_prices, by_vendor=True), schemes
    ).drop(*SCHEME_COLUMNS)


def session_summaries(events: DataFrame) -> DataFrame:
    """Summarise each session's actions, target groups and vendors in one aggregation, merging sets before the shuffle.

    ``event_strings`` maps each target group to the session's distinct event actions in that group. The other
    tags are null for a session with no vendor events.
    """
    steps = col("steps")
    groups = array_distinct("steps.target_group")
    vendor_groups = array_remove(groups, UNKNOWN_VENDOR_GROUP)
    is_treated = size(array_remove(vendor_groups, NON_TARGET_GROUP)) > 0

    def concat_group_actions(group: Column) -> Column:
        group_steps = F.filter(
            steps,
            lambda step: (step["target_group"] == group)
            & step["event_action"].isNotNull(),
        )
        return concat_sorted(group_steps["event_action"])

    return (
        events.groupBy(*SESSION_DAY_KEYS)
        .agg(
            collect_set(struct("target_group", "event_action")).alias("steps"),
            concat_distinct("vendor_code").alias("all_vendor_codes_per_ga_session"),
        )
        .select(
            *SESSION_DAY_KEYS,
            map_from_arrays(groups, transform(groups, concat_group_actions)).alias(
                "event_strings"
            ),
            concat_sorted(vendor_groups).alias("all_tgs_per_ga_session"),
            "all_vendor_codes_per_ga_session",
            when(is_treated, "Y")
            .when(size(vendor_groups) > 0, "N")
            .alias("session_in_treatment_flag"),
        )
    )


def session_event_strings(summaries: DataFrame) -> DataFrame:
    """Return the distinct event actions per session and target group."""
    exploded_actions = explode("event_strings").alias(
        "target_group", "all_events_per_ga_session"
    )
    return summaries.select(*SESSION_DAY_KEYS, exploded_actions).select(
        DATE_COL, *GROUP_VARIANT_KEYS, SESSION_ID_COL, "all_events_per_ga_session"
    )


def treatment_scope(summaries: DataFrame) -> DataFrame:
    """Return the groups and vendors seen in each session, flagged Y if they include a target group."""
    return summaries.filter(isnotnull("session_in_treatment_flag")).select(
        DATE_COL, *VARIANT_KEYS, SESSION_ID_COL, *SESSION_TAG_COLUMNS[1:]
    )


def enrich_sessions(events: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add session-level tags to each event, replacing any existing tags. Events without a session id get null tags.

    The date is never null and is the join's first sort key, so writing the result partitioned by date needs no extra sort.
    """
    events = events.drop(*SESSION_TAG_COLUMNS)
    return (
        join_group_summary(
            _pack_session_details(events),
            summaries.filter(isnotnull(SESSION_ID_COL)),
            SESSION_DAY_KEYS,
            "left",
            leading=DATE_COL,
        )
        .transform(_unpack_session_details)
        .withColumn(
            "all_events_per_ga_session", try_element_at("event_strings", "target_group")
        )
        .selectExpr(*events.columns, *SESSION_TAG_COLUMNS)
    )
