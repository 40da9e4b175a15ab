"""SparkSession builder and tuning settings for feelift jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_FILTER_BITS = (
    2**31
)  # 256 MB, which gives a false positive rate of about 1% at 200 million keys

_RUNTIME_FILTER_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
_FILTER_BITS_PER_KEY = 10

# These settings only affect performance; the library returns the same results in any session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let adaptive query execution (AQE) split skewed partitions, even if that adds a downstream shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Pre-filter large tables with runtime Bloom filters on the join keys.
    f"{_RUNTIME_FILTER_PREFIX}.applicationSideScanSizeThreshold": "1g",
    # Keep streaming state off-heap and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let long-running streams clean up the checkpoints of completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A report generates several hundred classes, many of which are recompiled at the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader across sessions so restarted streams also hit the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE resends the full plan description to listeners after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "feelift", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are left to the submitter."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def configure_runtime_filters(spark: SparkSession, num_keys: int) -> None:
    """Size the runtime Bloom filters that Spark injects into large joins for ``num_keys`` keys.

    By default, Spark sizes them for a million keys and builds none from a scan larger than 10 MB. These settings
    are session-wide, are only ever increased, and do not affect results.
    """
    num_bits = min(_FILTER_BITS_PER_KEY * num_keys, MAX_FILTER_BITS)
    for setting, min_value in {
        "expectedNumItems": num_keys,
        "maxNumItems": num_keys,
        "numBits": num_bits,
        "maxNumBits": num_bits,
    }.items():
        if min_value > int(spark.conf.get(f"{_RUNTIME_FILTER_PREFIX}.{setting}")):
            spark.conf.set(f"{_RUNTIME_FILTER_PREFIX}.{setting}", min_value)
    spark.conf.set(f"{_RUNTIME_FILTER_PREFIX}.creationSideThreshold", "1p")
