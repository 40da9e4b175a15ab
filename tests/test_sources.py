import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, transform

from feelift import RawSources
from feelift.plans.job import AnalysisJob
from feelift.queries import orders
from feelift.sources.validation import SchemaMismatch, validate_schemas
from tests.marketplace import at, collect_as_dict, day


def test_schema_validation_reports_all_mismatches_and_ignores_extra_columns(
    spark, market
):
    sources = RawSources(spark, market.save())
    modified_sources = {
        "delivery_timings": sources["delivery_timings"]
        .drop("costs")
        .withColumn("note", lit("extra")),
        "logistics_orders": sources["logistics_orders"].withColumn("order_id", lit(1)),
        "app_sessions": sources["app_sessions"].withColumn(
            "events", transform("events", lambda event: event.dropFields("vendor_code"))
        ),
    }
    for name, df in modified_sources.items():
        pq.write_table(df.toArrow(), sources.path(name))
    with pytest.raises(SchemaMismatch) as exc_info:
        validate_schemas(RawSources(spark, sources.data_dir))
    assert str(exc_info.value).split("; ") == [
        "app_sessions.events.vendor_code is missing",
        "logistics_orders.order_id is int, expected bigint",
        "delivery_timings.costs is missing",
    ]


def test_reads_sources_from_catalog_tables_with_extra_columns(spark, market):
    market.order(1)
    for name, df in RawSources(spark, market.save()).items():
        df.withColumn("loaded_by", lit("nightly job")).createOrReplaceGlobalTempView(
            name
        )
    orders_df = (
        AnalysisJob(spark, "catalog:global_temp").extract(["clean_orders"]).clean_orders
    )
    assert len(orders_df.columns) == 85
    assert collect_as_dict(orders_df, "order_id", "gross_profit_local") == {1: 5.0}
