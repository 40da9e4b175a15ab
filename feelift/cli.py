"""Command line for the jobs: ``python -m feelift --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feelift import queries
from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.incremental.costs import COSTS_TABLE, current_costs, merge_cost_load
from feelift.incremental.daily_funnel import (
    BITMAPS_TABLE,
    compute_funnel_for_ranges,
    summarise_funnel,
)
from feelift.incremental.daily_kpis import DAILY_KPIS_TABLE, refresh_daily_kpis
from feelift.incremental.daily_orders import (
    ORDER_SUMMARIES_TABLE,
    compute_kpis_for_ranges,
    summarise_orders,
)
from feelift.operators.areas import parse_countries_wkt
from feelift.plans.job import REPORT_TABLE, TABLES, AnalysisJob
from feelift.plans.publishing import CatalogJob
from feelift.plans.tables import ExperimentTables
from feelift.session import build_session
from feelift.sources.ingestion import ingest_load
from feelift.sources.raw import RawSources, read_stream
from feelift.sources.schemas import DELIVERY_SOURCES
from feelift.sources.store import TableStore
from feelift.sources.validation import validate_landing_schema, validate_schemas
from feelift.streaming import activity, daily, prices, quotes

# Each live table with its job and the sources that the job streams.
_STREAMS = {
    prices.LAST_PRICE_TABLE: (prices.stream_last_price, ["pricing_logs"]),
    prices.SCHEME_MONITOR_TABLE: (prices.stream_scheme_monitor, ["pricing_logs"]),
    daily.ORDER_TOTALS_TABLE: (daily.stream_order_totals, ["session_orders"]),
    daily.FUNNEL_TABLE: (daily.stream_funnel, ["app_sessions"]),
    quotes.ORDER_QUOTES_TABLE: (
        quotes.stream_order_quotes,
        ["session_orders", "pricing_logs"],
    ),
    activity.DEVICE_ACTIVITY_TABLE: (activity.stream_device_activity, ["pricing_logs"]),
}
_TABLE_READERS = {
    prices.LAST_PRICE_TABLE: prices.last_prices,
    activity.DEVICE_ACTIVITY_TABLE: activity.activity_spells,
    COSTS_TABLE: current_costs,
}
# The options of the query command that only some queries take, with the parameters that they fill.
_QUERY_OPTIONS = {
    "output": "output_dir",
    "daily": "daily_dir",
    "namespace": "namespace",
    "range": "ranges",
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every function in ``feelift.queries`` that takes a folder of sources, by name."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, "feelift.queries.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    if options.command is _list:
        _list()
        return
    options.command(
        spark or build_session(),
        replace(DEFAULT_CONFIG, **_get_config_overrides(options)),
        options,
    )


def _get_config_overrides(options: argparse.Namespace) -> dict[str, object]:
    """The parameters of the analysis that the command line sets."""
    return {
        field.name: getattr(options, field.name)
        for field in fields(ExperimentConfig)
        if field.name in options
    }


def _reject_unsupported_options(job: str, unusable: Collection[str]) -> None:
    if unusable:
        raise SystemExit(f"{job} cannot use {', '.join(map(_flag, sorted(unusable)))}")


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _track_config_access(config: ExperimentConfig) -> tuple[ExperimentConfig, set[str]]:
    """The same parameters, and a set that gains the name of each one that is read."""
    read = set()

    class Watched(ExperimentConfig):
        def __getattribute__(self, name: str):
            read.add(name)
            return super().__getattribute__(name)

    watched = Watched(**asdict(config))
    read.clear()
    return watched, read


def _list() -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _run(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Extract the tables and publish the report."""
    if options.namespace:
        job = CatalogJob(
            spark,
            options.data,
            options.namespace,
            config,
            options.output,
            options.daily,
            options.buckets,
        )
    else:
        _reject_unsupported_options(
            "a run without --namespace", ["buckets"] if options.buckets else []
        )
        job = AnalysisJob(spark, options.data, config, options.output, options.daily)
    job.run(options.resume, options.stop_after)
    print(
        f"complete in {job.store.root}: {', '.join(filter(job.is_current, (*TABLES, REPORT_TABLE)))}"
    )


def _query(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Run one query, and show or export its result."""
    query = discover_queries()[options.name]
    parameters = inspect.signature(query).parameters
    given = {
        option: name
        for option, name in _QUERY_OPTIONS.items()
        if getattr(options, option)
    }
    _reject_unsupported_options(
        options.name,
        [option for option, name in given.items() if name not in parameters],
    )
    if "config" in parameters:
        config = replace(parameters["config"].default, **_get_config_overrides(options))
    else:
        _reject_unsupported_options(options.name, _get_config_overrides(options))
    config, read = _track_config_access(config)
    arguments = {name: getattr(options, option) for option, name in given.items()}
    result = query(
        spark,
        options.data,
        **_filter_supported_kwargs(query, config=config),
        **arguments,
    )
    result = _sort_result(result, config, options)
    _reject_unsupported_options(
        options.name, _get_config_overrides(options).keys() - read
    )
    _show_or_export(result, options)


def _show(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Show or export a stored table."""
    store = TableStore(spark, options.output)
    rows = (
        _TABLE_READERS[options.name](store)
        if options.name in _TABLE_READERS
        else store.read(options.name)
    )
    _show_or_export(_sort_result(rows, config, options), options)


def _summarise_funnel(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Store or refresh the daily summaries of the lower funnel."""
    store = TableStore(spark, options.output)
    summarise_funnel(
        store, ExperimentTables.read(spark, options.data, config), options.days
    )
    print(f"{BITMAPS_TABLE} holds {len(store.partitions(BITMAPS_TABLE))} days")


def _funnel(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Show or export the lower funnel of some ranges of days, from the stored summaries alone."""
    _show_or_export(
        _sort_result(
            compute_funnel_for_ranges(TableStore(spark, options.output), options.range),
            config,
            options,
        ),
        options,
    )


def _summarise_orders(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Store or refresh the daily summaries of the cleaned orders."""
    store = TableStore(spark, options.output)
    summarise_orders(
        store, ExperimentTables.read(spark, options.data, config), options.days
    )
    print(
        f"{ORDER_SUMMARIES_TABLE} holds {len(store.partitions(ORDER_SUMMARIES_TABLE))} days"
    )


def _kpis(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Show or export the 40 KPIs of some ranges of days, from the summaries of orders and funnel alone."""
    _show_or_export(
        _sort_result(
            compute_kpis_for_ranges(
                TableStore(spark, options.output), options.range, config
            ),
            config,
            options,
        ),
        options,
    )


def _ingest_load(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Add a numbered load of new rows to the sources that are stored by day."""
    load = RawSources(spark, options.arrivals)
    arrivals = load.present()
    validate_schemas(load, arrivals)
    added = ingest_load(TableStore(spark, options.daily), options.load, arrivals)
    print(f"load {options.load} {'ingested' if added else 'was ingested before'}")


def _import_maps(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Make the countries source from a Parquet export whose shapes are well-known text."""
    countries = parse_countries_wkt(spark.read.parquet(options.export))
    countries.write.parquet(RawSources(spark, options.data).path("countries"))


def _refresh_kpis(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Refresh the stored daily KPIs."""
    store = TableStore(spark, options.output)
    arrivals = options.arrivals
    new_rows = RawSources(spark, arrivals).present() if arrivals else None
    if new_rows:
        validate_schemas(RawSources(spark, arrivals), new_rows)
    refresh_daily_kpis(
        store, ExperimentTables.read(spark, options.data, config), new_rows
    )
    print(f"{DAILY_KPIS_TABLE} holds {len(store.partitions(DAILY_KPIS_TABLE))} days")


def _merge_costs(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Merge the load in the data folder into the stored delivery costs."""
    _reject_unsupported_options(
        "merge-costs",
        _get_config_overrides(options).keys() - {"entities", "start_date", "end_date"},
    )
    load = RawSources(spark, options.data)
    store = TableStore(spark, options.output)
    validate_schemas(load, DELIVERY_SOURCES)
    merged = merge_cost_load(
        store, options.load, load["delivery_timings"], load["logistics_orders"], config
    )
    print(f"load {options.load} {'merged' if merged else 'was merged before'}")


def _stream(
    spark: SparkSession, config: ExperimentConfig, options: argparse.Namespace
) -> None:
    """Keep a live table up to date from arriving files."""
    job, streamed = _STREAMS[options.name]
    static = _filter_supported_kwargs(
        job, static=ExperimentTables.read(spark, options.data, config)
    )
    _reject_unsupported_options(
        options.name, [] if static else _get_config_overrides(options)
    )
    delay = _filter_supported_kwargs(job, max_delay=options.max_delay)
    _reject_unsupported_options(
        options.name, ["max_delay"] if options.max_delay and not delay else []
    )
    for name in streamed:
        validate_landing_schema(spark, name, f"{options.landing}/{name}")
    streams = [
        read_stream(spark, name, f"{options.landing}/{name}", options.files_per_batch)
        for name in streamed
    ]
    job(
        *streams,
        **static,
        **delay,
        store=TableStore(spark, options.output),
        every=options.every,
    ).awaitTermination()


def _filter_supported_kwargs(
    function: Callable, **offered: object
) -> dict[str, object]:
    return {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(function).parameters
    }


def _sort_result(
    result: DataFrame, config: ExperimentConfig, options: argparse.Namespace
) -> DataFrame:
    keys = [
        config.scope_sort_key() if name == "target_group" else name
        for name in options.order_by or []
    ]
    return result.orderBy(*keys) if keys else result


def _show_or_export(result: DataFrame, options: argparse.Namespace) -> None:
    if options.export:
        result.write.save(options.export, format=options.format, header=True)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    analysis = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    analysis.add_argument(
        "--data", required=True, help="folder of the raw sources, or catalog:<database>"
    )
    for field in fields(ExperimentConfig):
        flag = _flag(field.name)
        usual = f"default: {field.default or 'as in the setups'}"
        if isinstance(field.default, date):
            analysis.add_argument(
                flag, type=date.fromisoformat, metavar="DATE", help=usual
            )
        elif isinstance(field.default, bool):
            analysis.add_argument(flag, action="store_true")
        else:
            item = int if field.name == "test_ids" else str
            analysis.add_argument(
                flag, type=item, nargs="+", metavar="VALUE", help=usual
            )

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--output", required=True, help="folder of the stored tables")

    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument("--rows", type=int, default=20, help="how many rows to show")
    delivery.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="sort first; scopes go in scope order",
    )
    delivery.add_argument(
        "--export", help="write the whole result to this new folder instead"
    )
    delivery.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json", "orc")
    )

    places = argparse.ArgumentParser(add_help=False)
    places.add_argument(
        "--daily",
        help="folder into which ingest_sources_by_day stored the growing sources",
    )
    places.add_argument(
        "--namespace", help="publish the tables in the catalog, in this namespace"
    )

    ranges = {
        "action": "append",
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
    }

    parser = argparse.ArgumentParser(
        prog="feelift", description="Analyse A/B tests of delivery prices."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(_list)

    run = add(_run, analysis, stored, places)
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep complete tables made with the same parameters",
    )
    run.add_argument(
        "--stop-after",
        choices=TABLES,
        metavar="TABLE",
        help="extract only up to this table",
    )
    run.add_argument(
        "--buckets", type=int, help="buckets of the published event and price tables"
    )

    query = add(_query, analysis, delivery, places)
    query.add_argument("name", choices=discover_queries(), metavar="QUERY")
    query.add_argument("--output", help="folder for the tables that the query stores")
    query.add_argument(
        "--range", **ranges, help="a range of days to answer; may be repeated"
    )

    add(_show, stored, delivery).add_argument("name", metavar="TABLE")

    for summarise in (
        add(_summarise_funnel, analysis, stored),
        add(_summarise_orders, analysis, stored),
    ):
        summarise.add_argument(
            "--days",
            nargs="+",
            type=date.fromisoformat,
            help="add or replace only these days",
        )
    add(_funnel, stored, delivery).add_argument(
        "--range", **ranges, required=True, help="may be repeated"
    )
    kpis = add(_kpis, stored, delivery)
    kpis.add_argument("--range", **ranges, required=True, help="may be repeated")
    for scope in ("--treated-groups", "--whole-test-groups"):
        kpis.add_argument(
            scope,
            nargs="+",
            metavar="GROUP",
            default=argparse.SUPPRESS,
            help="default: all",
        )

    ingest = add(_ingest_load)
    ingest.add_argument(
        "arrivals", help="folder with only the new rows of some growing sources"
    )
    ingest.add_argument(
        "--daily",
        required=True,
        help="folder into which ingest_sources_by_day stored the sources",
    )
    ingest.add_argument(
        "--load",
        type=int,
        required=True,
        help="the load's number, from 1 and without gaps",
    )

    maps = add(_import_maps)
    maps.add_argument("export", help="the exported countries table")
    maps.add_argument(
        "--data",
        required=True,
        help="folder of the raw sources, which has no countries table yet",
    )

    refresh = add(_refresh_kpis, analysis, stored)
    refresh.add_argument(
        "--arrivals",
        help="folder with only the new rows; without it, all days are rebuilt",
    )

    add(_merge_costs, analysis, stored).add_argument(
        "--load", type=int, required=True, help="the load's number"
    )

    stream = add(_stream, analysis, stored)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder for each streamed source",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help='keep running with this trigger interval, such as "1 minute"'
    )
    stream.add_argument(
        "--max-delay",
        help='how late an order or its quote may come, such as "4 days"; default: any',
    )
    return parser
