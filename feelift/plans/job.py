"""Batch job that extracts the analysis tables, stores them and publishes the report."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feelift.config import DEFAULT_CONFIG, ExperimentConfig
from feelift.operators import report
from feelift.parallel import run_in_parallel
from feelift.plans.results import ExperimentResults, evaluate_experiments
from feelift.plans.tables import ExperimentTables
from feelift.sources.ingestion import DailySources
from feelift.sources.raw import RawSources
from feelift.sources.scratch import materialize
from feelift.sources.store import TableStore
from feelift.sources.validation import validate_schemas
from feelift.terms import DATE_COL

_SESSION_SOURCES = (
    "experiment_setups",
    "countries",
    "vendor_directory",
    "pricing_logs",
    "app_sessions",
)
_SETUP_TABLES = ("target_groups", "experiment_zones", "zone_polygons")
_TAG_TABLES = ("session_event_strings", "treatment_scope", "enriched_sessions")
_CONVERSION_TABLES = (
    "cvr3_overall",
    "cvr3_per_day",
    "cvr2_overall",
    "cvr2_per_day",
    "cvr_overall",
    "cvr_per_day",
)

TABLES = (
    *_SETUP_TABLES,
    "order_fact",
    "clean_orders",
    "last_price_seen",
    "session_events",
    "sessions_with_price",
    *_TAG_TABLES,
    *_CONVERSION_TABLES,
)
# Tables with one row per price or event, partitioned by date so that readers can prune partitions.
DAY_PARTITIONED_TABLES = (
    "last_price_seen",
    "session_events",
    "sessions_with_price",
    "enriched_sessions",
)
REPORT_INPUTS = ("clean_orders", "cvr_overall", "cvr_per_day")
REPORT_TABLE = "full_report"


class AnalysisJob:
    """Builds the tables for the experiments in ``config`` from ``data_dir`` and writes them to ``output_dir``.

    Each table is labelled with the parameters used to build it, so an interrupted run can be resumed.
    Without ``output_dir``, tables are written to a new directory under ``spark.checkpoint.dir``. With ``daily_dir``,
    the incrementally ingested sources are read from that directory, for the analysed dates only.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: ExperimentConfig = DEFAULT_CONFIG,
        output_dir: str | None = None,
        daily_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.config = config
        self.sources = (
            DailySources(spark, data_dir, daily_dir, config)
            if daily_dir
            else RawSources(spark, data_dir)
        )
        self.tables = ExperimentTables(self.sources, config)
        self.store = TableStore(spark, output_dir)
        self._labels = {"sources": self.sources.origin, "parameters": config.to_json()}
        self._checked: set[str] = set()

    def run(
        self, resume: bool = False, stop_after: str | None = None
    ) -> ExperimentResults | None:
        """Run the pipeline from the raw sources to the published report and return the results.

        With ``resume``, completed tables are reused. With ``stop_after``, stop after that table and return None.
        """
        if stop_after is not None:
            self.extract(TABLES[: TABLES.index(stop_after) + 1], resume)
            return None
        self.extract(TABLES, resume)
        return self.publish_report()

    def extract(
        self, names: Collection[str] = TABLES, resume: bool = False
    ) -> ExperimentTables:
        """Write the named tables and return an ``ExperimentTables`` backed by the stored copies.

        With ``resume``, a table that was completed with the same parameters is not rebuilt.
        """
        unknown = set(names) - set(TABLES)
        if unknown:
            raise ValueError(f"not tables of the extraction: {sorted(unknown)}")
        if not (resume and all(map(self.is_current, names))):
            self._check(self.sources)
            # Clear the labels on a fresh run so that, if it fails midway, resuming does not reuse an earlier run's tables.
            for name in () if resume else names:
                self.store.set_labels(name, {})
            self._store_all(names)
        return self.tables.using(**{name: self.store.read(name) for name in names})

    def publish_report(self) -> ExperimentResults:
        """Overwrite the wide report from the stored order and conversion tables, building them if missing or stale."""
        results = evaluate_experiments(self.extract(REPORT_INPUTS, resume=True))
        wide_df = report.build_wide_report(
            results.measures, results.pvalues, self.config
        )
        self.save(REPORT_TABLE, report.published_rows(wide_df))
        return results

    def enrich_sessions_in_place(self) -> DataFrame:
        """Write the cleaned sessions, then overwrite that table with the enriched sessions.

        If the second write fails, the table still contains the cleaned rows. They are written without labels,
        so a resumed run does not treat the table as complete.
        """
        self._check(_SESSION_SOURCES)
        name = "enriched_sessions"
        cleaned_df = self.tables.clean_sessions
        self.store.write(name, cleaned_df)
        return self.save(
            name,
            self.tables.using(clean_sessions=self.store.read(name)).enriched_sessions,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Validate the schemas of the sources used, then create or replace a table and return the stored copy."""
        self._check(self.sources.used)
        self._write(name, df)
        return self.store.read(name)

    def is_current(self, name: str) -> bool:
        """Return whether a table is complete and was built from this job's sources and parameters."""
        return self.store.labels(name) == self._labels

    def _rows_to_write(self, tables: ExperimentTables, name: str) -> DataFrame:
        return (
            tables.distinct_events(by_day=True)
            if name == "session_events"
            else getattr(tables, name)
        )

    def _write(self, name: str, df: DataFrame) -> None:
        """Write a table. The report is also exported to ``<output_dir>/published/full_report`` for downstream tools."""
        # Skip rebalancing: the date-partitioned tables are the largest, and their shuffle data is several times their file size.
        self.store.write(
            name,
            df,
            DATE_COL if name in DAY_PARTITIONED_TABLES else None,
            self._labels,
            rebalance=False,
        )
        if name == REPORT_TABLE:
            self.store.export(name)

    def _check(self, source_names: Iterable[str]) -> None:
        unvalidated = [name for name in source_names if name not in self._checked]
        validate_schemas(self.sources, unvalidated)
        self._checked.update(unvalidated)

    def _store_all(self, names: Collection[str]) -> None:
        """Write the tables in dependency order, running independent branches in parallel."""

        def write_steps(
            tables: ExperimentTables, *steps: Sequence[str]
        ) -> ExperimentTables:
            for step in steps:
                tables = self._store_step(
                    tables, [name for name in step if name in names]
                )
            return tables

        def write_session_tables(tables: ExperimentTables) -> None:
            priced_tables = write_steps(
                tables, ["last_price_seen", "session_events"], ["sessions_with_price"]
            )
            if not all(self.is_current(name) for name in _TAG_TABLES if name in names):
                # Materialize the summaries because the conversion tables also read their session flags from them.
                priced_tables = priced_tables.using(
                    session_summaries=materialize(priced_tables.session_summaries)
                )
            run_in_parallel(
                self.spark,
                partial(write_steps, priced_tables, _TAG_TABLES),
                partial(write_steps, priced_tables, _CONVERSION_TABLES),
            )

        setup_tables = write_steps(self.tables, _SETUP_TABLES)
        run_in_parallel(
            self.spark,
            partial(write_steps, setup_tables, ["order_fact"], ["clean_orders"]),
            partial(write_session_tables, setup_tables),
        )

    def _store_step(
        self, tables: ExperimentTables, names: Sequence[str]
    ) -> ExperimentTables:
        """Write the named tables that are missing or stale, and return ``tables`` backed by the stored copies."""
        pending_dfs = {
            name: self._rows_to_write(tables, name)
            for name in names
            if not self.is_current(name)
        }
        written_dfs = run_in_parallel(
            self.spark,
            *(partial(self.save, name, df) for name, df in pending_dfs.items()),
        )
        reused_dfs = {
            name: self.store.read(name) for name in names if name not in pending_dfs
        }
        return tables.using(**reused_dfs, **dict(zip(pending_dfs, written_dfs)))
