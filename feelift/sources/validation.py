"""Schema validation and data quality profiling of the raw sources before a run."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, struct, to_json, unhex, when
from pyspark.sql.types import ArrayType, DataType, StructType

from feelift.config import ExperimentConfig
from feelift.parallel import run_in_parallel
from feelift.sources.raw import RawSources, Sources
from feelift.sources.schemas import DATE_COLUMNS, SCHEMAS

# Business key columns of each fact source.
SOURCE_KEYS = {
    "pricing_logs": ("entity_id", "customer.session.id"),
    "app_sessions": ("entity_id", "events_ga_session_id"),
    "session_orders": ("entity_id", "order_id"),
    "warehouse_orders": ("global_entity_id", "order_id"),
    "order_details": ("global_entity_id", "code"),
    "order_subscriptions": ("uuid",),
    "logistics_orders": ("entity.id", "order_id"),
    "delivery_timings": ("entity_id", "order_id"),
}


class SchemaMismatch(ValueError):
    """Raised when a source is missing a declared column or stores it with a different type."""


def validate_schemas(sources: RawSources, names: Iterable[str] | None = None) -> None:
    """Raise ``SchemaMismatch`` listing every missing or mistyped column, nested or not. Extra columns are allowed.

    Reading with an explicit schema fills missing columns with nulls, so without this check a
    renamed field would silently produce empty results. Validates all sources if ``names`` is omitted.
    """
    names = list(sources if names is None else names)
    source_dfs = run_in_parallel(
        sources.spark, *(partial(sources.as_stored, name) for name in names)
    )
    _assert_schemas_match(dict(zip(names, source_dfs)))


def validate_landing_schema(spark: SparkSession, name: str, landing_dir: str) -> None:
    """Validate the schema of a streaming source's landing directory, if it contains any files."""
    if (
        spark.read.schema(SCHEMAS[name])
        .parquet(landing_dir, recursiveFileLookup=True)
        .inputFiles()
    ):
        _assert_schemas_match(
            {name: spark.read.parquet(landing_dir, recursiveFileLookup=True)}
        )


def _assert_schemas_match(sources: Sources) -> None:
    mismatches = [
        mismatch
        for name, df in sources.items()
        for mismatch in _diff_schemas(
            name, StructType.fromDDL(SCHEMAS[name]), df.schema
        )
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def _diff_schemas(path: str, expected: DataType, actual: DataType) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            if field.name in actual.names:
                yield from _diff_schemas(
                    f"{path}.{field.name}", field.dataType, actual[field.name].dataType
                )
            else:
                yield f"{path}.{field.name} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _diff_schemas(path, expected.elementType, actual.elementType)
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"


def profile_sources(sources: Sources, config: ExperimentConfig) -> DataFrame:
    """Return one row per fact source with its duplicate count, null key count and date coverage."""
    return reduce(
        DataFrame.unionByName,
        (_profile_source(name, sources[name], config) for name in SOURCE_KEYS),
    )


def _row_hash(df: DataFrame) -> Column:
    """Return the SHA-256 of each row's JSON, so that the hash can be shuffled instead of the full row.

    The JSON preserves nulls, empty arrays and microsecond precision.
    """
    json_options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    }
    return unhex(sha2(to_json(struct(*df.columns), json_options), 256))


def _profile_source(name: str, df: DataFrame, config: ExperimentConfig) -> DataFrame:
    """Profile a source in a single scan by aggregating per row hash, then per key, then globally."""
    key_cols = SOURCE_KEYS[name]
    has_key_expr = " AND ".join(f"{field} IS NOT NULL" for field in key_cols)
    aliased_keys = {f"key_{index}": col(field) for index, field in enumerate(key_cols)}
    row_counts_df = (
        df.withColumns({"digest": _row_hash(df), **aliased_keys})
        .selectExpr(
            *aliased_keys,
            f"{has_key_expr} AS has_key",
            f"date({DATE_COLUMNS.get(name, 'NULL')}) AS day",
            "digest",
        )
        .groupBy("digest", *aliased_keys, "has_key", "day")
        .count()
    )
    key_stats_df = row_counts_df.groupBy(*aliased_keys, "has_key").agg(
        F.sum("count").alias("all_rows"),
        expr("sum(count - 1) AS repeats"),
        F.sum(when(config.in_window("day"), col("count"))).alias("in_window"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    in_window_expr = (
        "coalesce(sum(in_window), 0)" if name in DATE_COLUMNS else "bigint(NULL)"
    )
    return key_stats_df.selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(all_rows), 0) AS row_count",
        "coalesce(sum(repeats), 0) AS repeated_rows",
        "coalesce(sum(all_rows) FILTER (WHERE NOT has_key), 0) AS null_key_rows",
        "count_if(has_key) AS distinct_keys",
        f"{in_window_expr} AS rows_in_window",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )
