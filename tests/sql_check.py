"""Helpers to run the reference SQL definitions in DuckDB and compare results against them."""

from __future__ import annotations

import math
import re
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from feelift.queries.definitions import definitions, resolve_dependencies
from feelift.sources.schemas import SCHEMAS

_WKT_POINT_PATTERN = re.compile(r"POINT\((\S+) (\S+)\)")


class SqlReferenceResults:
    """Reference SQL results for a source data directory. Each definition is materialized once, on first use."""

    def __init__(self, data_dir: str) -> None:
        self.connection = duckdb.connect()
        self._computed: set[str] = set()
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            path_pattern = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path_pattern}')"
            )

    def query(self, sql: str) -> pa.Table:
        for name in resolve_dependencies(sql, definitions()):
            if name not in self._computed:
                self.connection.execute(f"CREATE TABLE {name} AS {definitions()[name]}")
                self._computed.add(name)
        return self.connection.sql(sql).to_arrow_table()

    def table(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, str) and (point_match := _WKT_POINT_PATTERN.fullmatch(value)):
        return tuple(map(float, point_match.groups()))
    return value


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
