"""Join helpers that tolerate growing inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull, lit, struct

from feelift.sources.scratch import materialize_and_aggregate

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_FILTER_WORD_BITS = (
    20  # At most ~1M 64-bit words, which keeps the filter selective up to ~10M keys
)
_BITS_PER_KEY = 3


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and add a broadcast hint if its measured size is small; otherwise leave it to a shuffle join.

    Spark overestimates the size of a lookup derived from joins or filters, and would shuffle the large
    side before runtime statistics are available.
    """
    lookup, size_bytes = materialize_and_aggregate(
        lookup, expr("zeroifnull(sum(octet_length(to_json(struct(*)))))")
    )
    return broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else lookup


def flag_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's keys exist in the lookup. The join never duplicates rows."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag, lit(True))
    return rows.join(broadcast_if_small(lookup_keys), list(keys), "left").withColumn(
        flag, isnotnull(flag)
    )


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    leading: str | None = None,
) -> DataFrame:
    """Join each row to its group's summary using null-safe key equality.

    Use this instead of a window function when groups may be heavily skewed. The summary is partially
    aggregated before its shuffle. Null-safe keys then force a separate shuffle on each side, which
    lets adaptive query execution split a skewed partition of ``rows`` across many tasks.

    ``leading`` names one of the keys that is never null. A sort-merge join leaves each partition sorted by it.
    """
    key_aliases = {key: f"{key}_of_group" for key in keys}
    null_safe_conditions = [
        f"{key} <=> {alias}" for key, alias in key_aliases.items() if key != leading
    ]
    join_condition = expr(
        " AND ".join(
            [f"{leading} = {key_aliases[leading]}", *null_safe_conditions]
            if leading
            else null_safe_conditions
        )
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, treating nulls as equal.

    A small key set, such as a single batch's, is broadcast, so the rows are filtered without a shuffle.
    """
    distinct_keys = broadcast_if_small(
        keys.select(struct(*keys.columns).alias("wanted_key")).distinct()
    )
    return rows.join(distinct_keys, struct(*keys.columns) == col("wanted_key"), "semi")


class KeyBloomFilter:
    """A bounded-size Bloom filter over a DataFrame's keys, used to prefilter a table before a shuffle.

    There are no false negatives. The false positive rate grows with the number of keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        hash_expr = f"xxhash64({', '.join(keys)})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        self._word = expr(f"shiftright({hash_expr}, {64 - _FILTER_WORD_BITS})")
        self._mask = expr(" | ".join(bit_exprs))
        words = rows.groupBy(self._word.alias("word")).agg(
            bit_or(self._mask).alias("bits")
        )
        self._words = broadcast_if_small(words).toDF("filter_word", "filter_bits")

    def thin_out(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "semi")

    def strangers(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are definitely not in the filter, the complement of ``thin_out``."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        all_bits_set = col("filter_bits").bitwiseAND(self._mask) == self._mask
        return rows.join(
            self._words, (self._word == col("filter_word")) & all_bits_set, how
        )
