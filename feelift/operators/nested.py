"""Flatten array-of-struct columns.

Exploding whole structs makes Spark read all of their fields. Projecting the fields as parallel arrays
first lets nested schema pruning skip the ones that are unused downstream.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class StructArrayColumn:
    """An array-of-struct column ``source``, with ``fields`` mapping output column names to struct fields."""

    source: str
    fields: Mapping[str, str]

    def lists(self) -> list[str]:
        """Return expressions that project one array per struct field. Select them before any explode."""
        return [
            f"{self.source}.{field} AS all_{name}"
            for name, field in self.fields.items()
        ]

    def without_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate the records in each row's arrays, treating nulls as equal. Cost is quadratic in array length."""
        array_columns = [f"all_{name}" for name in self.fields]
        zipped = df.selectExpr(
            "*", f"array_distinct(arrays_zip({', '.join(array_columns)})) AS records"
        ).drop(*array_columns)
        return zipped.selectExpr(
            "* EXCEPT (records)",
            *(f"records.{name} AS {name}" for name in array_columns),
        )

    def unnest(self, df: DataFrame, outer: bool = False) -> DataFrame:
        """Explode the arrays into one row per record. With ``outer``, null or empty arrays yield one row of nulls."""
        first_field, *other_fields = self.fields
        explode_fn = "posexplode_outer" if outer else "posexplode"
        return df.selectExpr(
            "*", f"{explode_fn}(all_{first_field}) AS (position, {first_field})"
        ).selectExpr(
            f"* EXCEPT (position, {', '.join(f'all_{name}' for name in self.fields)})",
            *(f"get(all_{name}, position) AS {name}" for name in other_fields),
        )
