"""Time grain of result tables: overall or daily."""

from __future__ import annotations

from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, isnotnull, isnull, lit

from feelift.terms import GROUP_VARIANT_KEYS, DATE_COL


class Grain(Enum):
    """Aggregation grain. Daily distinct counts are not additive, so the overall result needs its own rows.

    ``BOTH`` computes the daily and overall results in one pass, with a null date on the overall rows.
    """

    OVERALL = auto()
    PER_DAY = auto()
    BOTH = auto()

    @property
    def keys(self) -> list[str]:
        return (
            list(GROUP_VARIANT_KEYS)
            if self is Grain.OVERALL
            else [DATE_COL, *GROUP_VARIANT_KEYS]
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """For ``BOTH``, explode each row into a daily and an overall row. Other grains return ``df`` unchanged."""
        return (
            df.withColumn(DATE_COL, explode(array(DATE_COL, lit(None))))
            if self is Grain.BOTH
            else df
        )


def get_key_columns(df: DataFrame) -> list[str]:
    """Return a result table's key columns: the date if present, then experiment, scope and variant."""
    return (Grain.PER_DAY if DATE_COL in df.columns else Grain.OVERALL).keys


def select_overall_rows(df: DataFrame) -> DataFrame:
    """Return the overall rows of a result at grain ``BOTH``."""
    return df.filter(isnull(DATE_COL)).drop(DATE_COL)


def select_daily_rows(df: DataFrame) -> DataFrame:
    """Return the daily rows of a result at grain ``BOTH``."""
    return df.filter(isnotnull(DATE_COL))
