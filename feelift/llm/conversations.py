"""Helpers for the operators' conversation schema: one row per conversation, with ``conv_id`` and a ``turns`` array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    ifnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
)

from feelift.llm.text import whole_text


def collect_turns(df: DataFrame, keys: Sequence[str] = ("conv_id",)) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into one row per conversation, with ``keys`` and ``turns``.

    Turns are sorted by ``turn``, nulls first, with ties broken by role and then text. A null role or text is treated
    as empty, and duplicate rows are kept as separate turns. A null key is grouped like any other value. Other
    columns are ignored. Like a document, each conversation becomes a single value that must fit in a task's memory.
    """
    turn = struct(
        "turn", whole_text("role").alias("role"), whole_text("text").alias("text")
    )
    sorted_turns = transform(
        sort_array(collect_list(turn)), lambda x: x.dropFields("turn")
    )
    return df.groupBy(*keys).agg(sorted_turns.alias("turns"))


def fill_null_turns() -> Column:
    """Return the ``turns`` column with any null array, turn, role or text replaced by an empty one."""

    def sanitize_turn(turn: Column) -> Column:
        return struct(
            *(
                make_valid_utf8(ifnull(turn[name], lit(""))).alias(name)
                for name in ("role", "text")
            )
        )

    return ifnull(transform("turns", sanitize_turn), array())
