"""Small test corpora and reference helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from functools import cache

from tokenizers import Tokenizer

from feelift.llm.tokens import Vocabulary

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "One"),
    (9005, "İstanbul ÉCOLE straße 日本語 🙂 a\x00b \x1c <|endoftext|> tail  "),
    (9006, "a repeated row of seven plain words"),
    (9006, "a repeated row of seven plain words"),
    (None, "a row that has no id at all"),
    (-(2**62), "a row with a very low id"),
]


def prose(seed: int, num_words: int, vocab_size: int = 500) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def documents(spark, rows, partitions: int = 3, extra: tuple[str, ...] = ()):
    """Create a (doc_id, text) DataFrame, with ``extra`` columns to test for name collisions with operator columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in extra))


def create_conversations_df(spark, rows, extra: tuple[str, ...] = ()):
    """Create a (conv_id, turns) DataFrame, where each turn is a (role, text) struct."""
    df = spark.createDataFrame(
        rows, "conv_id long, turns array<struct<role: string, text: string>>"
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'other' AS `{name}`" for name in extra)
    )


def normalize_turns(turns: list | None) -> list[tuple[str, str]]:
    return [
        tuple(field or "" for field in turn or (None, None)) for turn in turns or []
    ]


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(Vocabulary.from_file().definition)


def reference_token_ids(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
