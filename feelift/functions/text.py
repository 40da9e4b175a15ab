"""Helpers for formatting values as comma-separated strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, collect_set, size, sort_array, when


def concat_distinct(column: str | Column) -> Column:
    """Aggregate function: return the distinct non-null values, sorted and comma-separated, or null if there are none.

    Intended for columns with bounded cardinality, such as actions, groups and vendors. Partial aggregation
    deduplicates before the shuffle, so a group's cost depends on its distinct values, not its row count.
    """
    return concat_sorted(collect_set(column))


def concat_sorted(values: Column) -> Column:
    """Return an array's values, sorted and comma-separated, or null if there are none."""
    return when(size(values) > 0, array_join(sort_array(values), ", "))
