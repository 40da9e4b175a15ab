"""Lazily built analysis tables and the dependencies between them."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.inference import devices
from feelift.operators import conversion, orders, pricing, sessions, setup
from feelift.operators.aggregates import deduplicate_wide_rows
from feelift.operators.grain import Grain, select_daily_rows, select_overall_rows
from feelift.parallel import run_in_parallel
from feelift.plans.lookups import LookupCache
from feelift.session import configure_runtime_filters
from feelift.sources.raw import RawSources, Sources
from feelift.sources.schemas import DATE_COLUMNS, INCREMENTAL_SOURCES, SAME_DAY_SOURCES
from feelift.sources.scratch import materialize
from feelift.sources.validation import validate_schemas
from feelift.terms import PRICING_SESSION_ID_COL

_SETUP_TABLES = {
    "setups",
    "target_groups",
    "experiment_zones",
    "zone_polygons",
    "valid_schemes",
}


class ExperimentTables:
    """Lazily built setup, order, session and conversion tables for the configured tests.

    A table passed as a keyword argument, usually a persisted copy, overrides the derived table
    and is used by all downstream tables.
    """

    def __init__(
        self,
        sources: Sources,
        config: ExperimentConfig = DEFAULT_CONFIG,
        **overrides: DataFrame,
    ) -> None:
        for name in overrides:
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise TypeError(f"{name} is not a table of the analysis")
        self.sources = sources
        self.config = config
        self._known = overrides
        self._files = sources if isinstance(sources, RawSources) else None
        self.lookups = LookupCache(
            groups=lambda: self.target_groups.select(
                "entity_id", "test_id", "vendor_code", "tg_name"
            ),
            zones=lambda: self.experiment_zones.drop("test_name"),
            schemes=lambda: self.valid_schemes.drop("combination"),
            cover=lambda: setup.build_test_zone_cover(self.zone_polygons, config.edges),
            regions=lambda: orders.get_entity_regions(sources["entities"]),
            vendors=lambda: pricing.filter_analysed_vendors(
                sources["vendor_directory"], config
            ),
        )
        vars(self).update(overrides)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        config: ExperimentConfig = DEFAULT_CONFIG,
    ) -> ExperimentTables:
        """Create an instance from the raw sources in ``data_dir``."""
        return cls(RawSources(spark, data_dir), config)

    @property
    def spark(self) -> SparkSession:
        return self.setups.sparkSession

    def using(self, **overrides: DataFrame) -> ExperimentTables:
        """Return a copy with the given tables overridden."""
        return self._variation(
            self.sources, overrides, same_setup=_SETUP_TABLES.isdisjoint(overrides)
        )

    def with_sources(self, **replaced: DataFrame) -> ExperimentTables:
        """Return a copy with the given sources replaced, for example by a streaming micro-batch."""
        return self._variation(
            ChainMap(replaced, self.sources),
            {},
            same_setup=set(replaced) <= set(INCREMENTAL_SOURCES),
        )

    def _variation(
        self, sources: Sources, overrides: dict[str, DataFrame], same_setup: bool
    ) -> ExperimentTables:
        tables = ExperimentTables(sources, self.config, **(self._known | overrides))
        tables._files = self._files
        if same_setup:
            tables.lookups = self.lookups
        return tables

    def on_days(
        self, days: Collection[date], sources: Sequence[str] = SAME_DAY_SOURCES
    ) -> ExperimentTables:
        """Return a copy with the named sources filtered to the given days."""
        filtered = {
            name: self.sources[name].filter(col(DATE_COLUMNS[name]).isin(sorted(days)))
            for name in sources
        }
        return self.with_sources(**filtered)

    @property
    def origin(self) -> str | None:
        """The location of the raw sources, or None if they were passed as DataFrames."""
        return self._files and self._files.origin

    def check_sources(self, *names: str) -> None:
        """Raise if a named source's stored schema differs from its declared one. Checks all sources by default."""
        if self._files:
            validate_schemas(self._files, names or None)

    def _together(self, *names: str) -> list:
        """Build the named tables or lookups concurrently, since sizing a single lookup underutilises the cluster."""

        def resolve(name: str):
            return self.lookups[name] if name in self.lookups else getattr(self, name)

        return run_in_parallel(self.spark, *(partial(resolve, name) for name in names))

    @cached_property
    def setups(self) -> DataFrame:
        return setup.filter_selected_setups(
            self.sources["experiment_setups"], self.config
        )

    @cached_property
    def target_groups(self) -> DataFrame:
        return setup.target_groups(self.setups)

    @cached_property
    def experiment_zones(self) -> DataFrame:
        return setup.experiment_zones(self.setups)

    @cached_property
    def zone_polygons(self) -> DataFrame:
        return setup.zone_polygons(self.sources["countries"], self.experiment_zones)

    @cached_property
    def valid_schemes(self) -> DataFrame:
        return setup.valid_schemes(self.setups, self.target_groups, self.config)

    @cached_property
    def delivery_costs(self) -> DataFrame:
        leg_costs = orders.get_delivery_leg_costs(
            self.sources["delivery_timings"], self.config
        )
        return orders.delivery_costs(
            leg_costs,
            orders.count_order_code_links(
                self.sources["logistics_orders"], self.config
            ),
        )

    @cached_property
    def _eligible_orders(self) -> DataFrame:
        return orders.filter_eligible_orders(
            self.sources["session_orders"], self.config
        )

    @cached_property
    def tagged_orders(self) -> DataFrame:
        return orders.tagged_orders(
            self._eligible_orders, *self._together("zones", "regions")
        )

    @cached_property
    def _order_count(self) -> int:
        return self._eligible_orders.count()

    @cached_property
    def _located_orders(self) -> DataFrame:
        """In-zone orders, left unexploded so runtime filters on order code can prune finance and shop records."""
        tagged_orders, zone_cover, order_count = self._together(
            "tagged_orders", "cover", "_order_count"
        )
        configure_runtime_filters(self.spark, order_count)
        return orders.filter_orders_in_zone(
            tagged_orders, self.sources["warehouse_orders"], zone_cover
        )

    @cached_property
    def orders_in_test_zones(self) -> DataFrame:
        return setup.explode_polygon_rows(self._located_orders)

    @cached_property
    def order_fact(self) -> DataFrame:
        in_zone_orders, costs, groups = self._together(
            "_located_orders", "delivery_costs", "groups"
        )
        shop_records = self.config.restrict(
            orders.get_shop_records(self.sources["order_details"])
        )
        shop_records = orders.with_subscription_flag(
            shop_records, self.sources["order_subscriptions"]
        )
        return setup.explode_polygon_rows(
            orders.order_fact(in_zone_orders, shop_records, costs, groups)
        )

    @cached_property
    def clean_orders(self) -> DataFrame:
        return setup.drop_invalid_schemes(*self._together("order_fact", "schemes"))

    @cached_property
    def quotes(self) -> DataFrame:
        """The flattened pricing log, including duplicates, since most consumers can skip the cost of deduplication."""
        return pricing.pricing_log_rows(
            self.sources["pricing_logs"],
            *self._together("cover", "vendors"),
            self.config,
        )

    @cached_property
    def pricing_log_rows(self) -> DataFrame:
        return deduplicate_wide_rows(self.quotes)

    @cached_property
    def last_price_seen(self) -> DataFrame:
        return self._last_of(self.quotes)

    @cached_property
    def _last_schemes(self) -> DataFrame:
        """``last_price_seen`` pruned to the join keys and scheme columns needed for the join with events."""
        if "last_price_seen" in self._known:
            return self.last_price_seen
        return self._last_of(
            self.quotes.select(*pricing.PRICE_KEYS, *pricing.SCHEME_RECENCY_COLUMNS)
        )

    def _last_of(self, quotes: DataFrame) -> DataFrame:
        quote_subsets = pricing.partition_quotes_by_session(
            quotes, self.config.restrict(self.sources["pricing_logs"])
        )
        return reduce(DataFrame.union, map(pricing.last_price_seen, quote_subsets))

    @cached_property
    def target_vendor_prices(self) -> DataFrame:
        """The subset of ``last_price_seen`` needed to clean the sessions."""
        if "last_price_seen" in self._known:
            return self.last_price_seen
        return pricing.last_price_seen(
            pricing.filter_target_vendor_quotes(self.quotes, self.lookups["groups"])
        )

    @cached_property
    def test_sessions(self) -> DataFrame:
        return sessions.get_sessions_in_test_zones(
            self.sources["app_sessions"], self.lookups["zones"], self.config
        )

    @cached_property
    def exposed_sessions(self) -> DataFrame:
        """A substitute for ``session_events`` when no event-level columns are needed."""
        return sessions.filter_sessions_with_events(self.test_sessions, self.config)

    @cached_property
    def events(self) -> DataFrame:
        """``session_events`` without deduplication, which would read every column and prevent column pruning."""
        if "session_events" in self._known:
            return self.session_events
        return sessions.session_events(
            *self._together("test_sessions", "groups"), self.config
        )

    @cached_property
    def session_events(self) -> DataFrame:
        return self.distinct_events()

    def distinct_events(self, by_day: bool = False) -> DataFrame:
        """Return deduplicated events, repartitioned for a date-partitioned write if ``by_day``. Triggers Spark jobs.

        A partitioned write sorts all rows in a task, and one input split explodes into more events than fit in
        memory. Sessions are therefore repartitioned first, while their events are still nested and cheap to shuffle.
        """
        if "events" in self._known:
            return deduplicate_wide_rows(self.events)
        test_sessions, groups = self._together("test_sessions", "groups")
        unique_sessions, sessions_to_dedup = sessions.split_by_duplicate_risk(
            test_sessions
        )
        subsets = (
            sessions.repartition_by_day(unique_sessions) if by_day else unique_sessions,
            sessions_to_dedup,
        )
        unique_events, events_to_dedup = (
            sessions.session_events(df, groups.distinct(), self.config)
            for df in subsets
        )
        return unique_events.union(deduplicate_wide_rows(events_to_dedup))

    @cached_property
    def sessions_with_price(self) -> DataFrame:
        return sessions.sessions_with_price(
            *self._together("session_events", "_last_schemes")
        )

    @cached_property
    def clean_sessions(self) -> DataFrame:
        return setup.drop_invalid_schemes(
            *self._together("sessions_with_price", "schemes")
        )

    @cached_property
    def clean_events(self) -> DataFrame:
        """A much cheaper ``clean_sessions`` for consumers that tolerate duplicates and do not need price schemes."""
        return self._clean(lambda events: events)

    def _clean(self, reduce_events: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return cleaned events, applying ``reduce_events`` before the price join unless that join is precomputed."""
        if self._known.keys() & {"sessions_with_price", "clean_sessions"}:
            return reduce_events(self.clean_sessions)
        events, prices, schemes = self._together(
            "events", "target_vendor_prices", "schemes"
        )
        return sessions.filter_correctly_priced(reduce_events(events), prices, schemes)

    @cached_property
    def session_summaries(self) -> DataFrame:
        return sessions.session_summaries(self.clean_events)

    @cached_property
    def session_event_strings(self) -> DataFrame:
        return sessions.session_event_strings(self.session_summaries)

    @cached_property
    def treatment_scope(self) -> DataFrame:
        return sessions.treatment_scope(self.session_summaries)

    @cached_property
    def enriched_sessions(self) -> DataFrame:
        return sessions.enrich_sessions(self.clean_sessions, self.session_summaries)

    @cached_property
    def exposures(self) -> DataFrame:
        return devices.exposures(self.exposed_sessions)

    @cached_property
    def device_outcomes(self) -> DataFrame:
        return devices.device_outcomes(
            self.exposures,
            self.clean_orders,
            self.sources["session_orders"],
            self.config,
        )

    def flagged_visits(
        self, extra_cols: Sequence[str] = (), upper_funnel: bool = False
    ) -> DataFrame:
        """Aggregate enriched sessions to visits, retaining ``extra_cols``. May trigger a Spark job.

        Events without a vendor only count towards the upper funnel and are dropped unless ``upper_funnel`` is set.
        """
        predicate = "true" if upper_funnel else conversion.HAS_VENDOR
        visits = self._clean(
            lambda events: conversion.visits(events.filter(predicate), extra_cols)
        ).drop(PRICING_SESSION_ID_COL)
        if "session_summaries" in self._known:
            return conversion.add_session_flags(visits, self.session_summaries)
        return conversion.add_session_flags(materialize(visits))

    def funnel_counts(self, grain: Grain, upper_funnel: bool = True) -> DataFrame:
        """Compute counts for the conversion tables. Without ``upper_funnel``, only lower-funnel counts are valid."""
        return conversion.funnel_counts(
            self.flagged_visits(["zone_id"], upper_funnel), grain
        )

    def user_counts(self, grain: Grain) -> DataFrame:
        """Count distinct users per scope and variant."""
        return conversion.user_counts(self.flagged_visits(), grain)

    @cached_property
    def _all_funnel_counts(self) -> DataFrame:
        """Funnel counts at both grains, materialized so all six conversion tables share one pass over the sessions."""
        return materialize(self.funnel_counts(Grain.BOTH))

    @cached_property
    def cvr3_overall(self) -> DataFrame:
        return conversion.compute_lower_funnel(
            select_overall_rows(self._all_funnel_counts)
        )

    @cached_property
    def cvr3_per_day(self) -> DataFrame:
        return conversion.compute_lower_funnel(
            select_daily_rows(self._all_funnel_counts)
        )

    @cached_property
    def cvr2_overall(self) -> DataFrame:
        return conversion.compute_upper_funnel(
            select_overall_rows(self._all_funnel_counts)
        )

    @cached_property
    def cvr2_per_day(self) -> DataFrame:
        return conversion.compute_upper_funnel(
            select_daily_rows(self._all_funnel_counts)
        )

    @cached_property
    def cvr_overall(self) -> DataFrame:
        return conversion.build_conversion_table(
            select_overall_rows(self._all_funnel_counts)
        )

    @cached_property
    def cvr_per_day(self) -> DataFrame:
        return conversion.build_conversion_table(
            select_daily_rows(self._all_funnel_counts)
        )
