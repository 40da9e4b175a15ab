"""Daily summary tables whose bitmaps reference a persisted index of members to integer IDs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from feelift.operators.bitmaps import assign_member_numbers
from feelift.plans.tables import ExperimentTables
from feelift.sources.schemas import SAME_DAY_SOURCES
from feelift.sources.scratch import materialize
from feelift.sources.store import TableStore
from feelift.terms import DATE_COL


@dataclass(frozen=True)
class DailySummary:
    """A summary ``table`` that ``summarise`` builds from an analysis's ``members`` and the index table ``numbers``."""

    table: str
    numbers: str
    sources: Sequence[str]
    members: Callable[[ExperimentTables], DataFrame]
    summarise: Callable[[DataFrame, DataFrame], DataFrame]

    def refresh(
        self, store: TableStore, tables: ExperimentTables, days: Collection[date] | None
    ) -> None:
        """Write the summaries for all days, or overwrite only the partitions for the given ``days``.

        Existing members keep their IDs and new members get the next available ones, so other partitions are untouched.
        The first run, or a change of parameters or sources, triggers a full refresh. A failed run is safe to retry.
        """
        tables.check_sources(*self.sources)
        labels = {"sources": tables.origin, "parameters": tables.config.to_json()}
        if (
            days is not None
            and store.labels(self.table) == store.labels(self.numbers) == labels
        ):
            same_day_sources = [
                name for name in self.sources if name in SAME_DAY_SOURCES
            ]
            members_df = materialize(
                self.members(tables.on_days(days, same_day_sources))
            )
            store.append(
                self.numbers,
                assign_member_numbers(members_df, store.read(self.numbers)),
                labels=labels,
            )
            store.replace_partitions(
                self.table,
                self.summarise(members_df, store.read(self.numbers)),
                DATE_COL,
                days,
                labels,
            )
        else:
            members_df = materialize(self.members(tables))
            # Clear the labels until both tables are rewritten, so a later run cannot mix old bitmaps with new IDs.
            store.set_labels(self.table, {})
            store.write(
                self.numbers, assign_member_numbers(members_df, None), labels=labels
            )
            store.write(
                self.table,
                self.summarise(members_df, store.read(self.numbers)),
                DATE_COL,
                labels,
            )
