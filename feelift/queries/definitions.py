"""DuckDB SQL reference implementations of the queries, used to validate the Spark code independently.

Each file in ``sql/`` defines one query under the default configuration. It may select from the raw
sources and from other queries by name, and use the expression macros in ``sql/macros/``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_FIRST_DAYS = (
    "2022-05-09",
    "2022-05-31",
)  # Start dates of the full test and of its last two weeks
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _load_sql_files(directory: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text().strip() for path in sorted(directory.glob("*.sql"))
    }


@cache
def definitions() -> dict[str, str]:
    """Return a mapping of query name to SQL, with macros expanded."""
    macros = _load_sql_files(_SQL_DIR / "macros")
    macro_pattern = re.compile(rf"\b({'|'.join(macros)})\(([^()]*)\)")
    queries = {
        name: macro_pattern.sub(
            lambda match: macros[match[1]].format(*match[2].split(", ")), sql
        )
        for name, sql in _load_sql_files(_SQL_DIR).items()
    }
    # Some queries reuse an existing dependency chain with one CTE or the start date overridden.
    location_queries = queries | {"session_events": queries["located_session_events"]}
    chosen_scope_queries = queries | {
        "orders_in_scopes": queries["orders_in_chosen_scopes"]
    }
    full_test_sql = f"""SELECT DATE '{_FIRST_DAYS[0]}' AS start_date, DATE '2022-06-13' AS end_date, *
        FROM ({_prepend_dependency_ctes(queries["long_report"], queries)})"""
    return queries | {
        "long_report_by_window": "\nUNION ALL ".join(
            full_test_sql.replace(_FIRST_DAYS[0], day) for day in _FIRST_DAYS
        ),
        "cvr_by_location": _prepend_dependency_ctes(
            queries["cvr_overall"], location_queries
        ),
        "chosen_group_analysis": _prepend_dependency_ctes(
            queries["ordered_kpis"], chosen_scope_queries
        ),
    }


def resolve_dependencies(sql: str, queries: Mapping[str, str]) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for name in dict.fromkeys(_TABLE_NAME_PATTERN.findall(sql)):
        if name in queries:
            dependencies += [*resolve_dependencies(queries[name], queries), name]
    return list(dict.fromkeys(dependencies))


def _prepend_dependency_ctes(sql: str, queries: Mapping[str, str]) -> str:
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{queries[name]}\n)"
        for name in resolve_dependencies(sql, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def to_standalone_sql(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs so that it only requires the raw sources."""
    return _prepend_dependency_ctes(sql, definitions())


def get_sql(name: str) -> str:
    """Return the standalone SQL for the named query."""
    return to_standalone_sql(definitions()[name])
