"""Identity resolution: link devices to persons through shared cookies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, isnotnull

from feelift.functions.text import concat_distinct
from feelift.operators.components import connected_components
from feelift.operators.joins import join_group_summary
from feelift.sources.scratch import materialize
from feelift.terms import VARIANT_KEYS, DEVICE_ID_COL, EXPERIMENT_KEYS

_DEVICE_KEYS = [DEVICE_ID_COL, "entity_id"]


def stitch_identities(app_sessions: DataFrame) -> DataFrame:
    """Map each device to a ``person_id``, the smallest device id in its connected component.

    Each cookie is first assigned to its smallest device id. This removes cookie nodes from the graph,
    including the unbounded number a crawler can create, and leaves edges only between devices that share a cookie.
    """
    cookie_keys = ["fullvisitor_id", "entity_id"]
    device_cookies = app_sessions.select(f"sessions.{DEVICE_ID_COL}", *cookie_keys)
    links = materialize(device_cookies.filter(isnotnull(DEVICE_ID_COL)).distinct())
    cookie_owners = (
        links.filter("fullvisitor_id IS NOT NULL")
        .groupBy(*cookie_keys)
        .agg(F.min(DEVICE_ID_COL).alias("owner"))
    )
    device_owner_counts = materialize(
        join_group_summary(links, cookie_owners, cookie_keys, "left")
        .groupBy(*_DEVICE_KEYS, "owner")
        .count()
    )

    edges = device_owner_counts.selectExpr(
        "entity_id", f"{DEVICE_ID_COL} AS a", "owner AS b"
    ).filter("a != b")
    components = connected_components(edges, ["entity_id"])
    devices = materialize(
        device_owner_counts.groupBy(*_DEVICE_KEYS)
        .agg(expr(f"sum(if(owner = {DEVICE_ID_COL}, count, 0)) AS cookies"))
        .join(components.withColumnRenamed("node", DEVICE_ID_COL), _DEVICE_KEYS, "left")
        .withColumn("component", coalesce("component", DEVICE_ID_COL))
    )
    person_keys = ["component", "entity_id"]
    persons = devices.groupBy(*person_keys).agg(
        F.min(DEVICE_ID_COL).alias("person_id"),
        count("*").alias("device_count"),
        F.sum("cookies").alias("cookie_count"),
    )
    return join_group_summary(devices, persons, person_keys).select(
        "entity_id", DEVICE_ID_COL, "person_id", "device_count", "cookie_count"
    )


def person_contamination(sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """Count the persons in each test by the set of variants seen across their devices."""
    device_variants = (
        sessions.select(DEVICE_ID_COL, *VARIANT_KEYS)
        .distinct()
        .join(identities, _DEVICE_KEYS)
    )
    return (
        device_variants.groupBy("person_id", *EXPERIMENT_KEYS)
        .agg(
            concat_distinct("variant").alias("variants_seen"),
            count_distinct(DEVICE_ID_COL).alias("devices"),
        )
        .groupBy(*EXPERIMENT_KEYS, "variants_seen")
        .agg(count("*").alias("persons"), F.sum("devices").alias("devices"))
        .withColumn(
            "person_share",
            col("persons")
            / F.sum("persons").over(Window.partitionBy(*EXPERIMENT_KEYS)),
        )
    )
