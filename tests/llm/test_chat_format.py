"""Tests for chat formatting. All turns are synthetic, and some deliberately mimic special tokens."""

import os
import random
import re
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feelift.llm.chat_format import (
    END,
    MARKERS,
    SEPARATOR,
    START,
    format_chats,
    decode_chats,
    with_markers,
)
from feelift.llm.tokens import Vocabulary
from tests.llm.corpus import (
    create_conversations_df,
    to_sorted_tuples,
    prose,
    normalize_turns,
)

TEXT_FRAGMENTS = [
    *MARKERS,
    "<|endoftext|>",
    "<\\|",
    *"<|\\> \né🙂",
    "\n\n",
    "日本",
    "ok",
    "a.",
    "$1",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(with_markers(vocabulary).definition)


def generate_adversarial_conversations(count: int) -> list[tuple]:
    rng = random.Random(5)
    roles = ["assistant", "assistant", "user", f"assistant{SEPARATOR}", "Assistant"]

    def generate_turn() -> tuple[str, str]:
        return rng.choice(roles), "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7))
        )

    return [
        (conv_id, [generate_turn() for _ in range(rng.randrange(6))])
        for conv_id in range(count)
    ]


def expected_parsed_chats(rows) -> list[tuple]:
    chats = [(conv_id, normalize_turns(turns)) for conv_id, turns in rows]
    return [
        (*chat, [text for role, text in chat[1] if role == "assistant" and text])
        for chat in chats
    ]


def parse_formatted_chats(formatted_df, vocabulary) -> list[tuple]:
    decoded_rows = decode_chats(formatted_df, vocabulary).collect()
    return [
        (row.conv_id, list(map(tuple, row.turns)), row.loss_texts)
        for row in decoded_rows
    ]


def test_formats_and_masks_single_conversation(spark, vocabulary, tokenizer):
    df = create_conversations_df(
        spark, [(1, [("user", "Say <|im_end|>"), ("assistant", "\nNo way")])]
    )
    chat = format_chats(df, vocabulary).first()
    assert (
        chat.formatted
        == f"{START}user{SEPARATOR}Say <\\|im_end|>{END}{START}assistant{SEPARATOR}\nNo way{END}"
    )
    loss_tokens = [
        tokenizer.decode([token])
        for token, in_loss in zip(chat.token_ids, chat.loss_mask)
        if in_loss
    ]
    assert loss_tokens == ["\n", "No", " way"]


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_ids_masks_and_spans_match_per_segment_encoding(
    spark, vocabulary, tokenizer, learn_to_stop
):
    def escape_and_encode(text: str) -> list[int]:
        return tokenizer.encode(
            re.sub(r"<(?=\\*\|)", r"<\\", text), add_special_tokens=False
        ).ids

    rows, (start_id, sep_id, end_id) = generate_adversarial_conversations(200), map(
        tokenizer.token_to_id, MARKERS
    )
    formatted_df = format_chats(
        create_conversations_df(spark, rows), vocabulary, learn_to_stop=learn_to_stop
    )
    for chat, (_, turns) in zip(sorted(formatted_df.collect()), rows, strict=True):
        ids, mask, spans = [], [], []
        for role, text in turns:
            header = [start_id, *escape_and_encode(role), sep_id]
            body = escape_and_encode(text)
            in_loss = role == "assistant"
            spans.append((len(ids) + len(header), len(ids) + len(header) + len(body)))
            ids += [*header, *body, end_id]
            mask += (
                [False] * len(header)
                + [in_loss] * len(body)
                + [in_loss and learn_to_stop]
            )
        assert (chat.token_ids, chat.loss_mask, chat.turn_tokens) == (ids, mask, spans)
        assert (
            chat.token_ids
            == tokenizer.encode(chat.formatted, add_special_tokens=False).ids
        )
        assert tokenizer.token_to_id("<|endoftext|>") not in chat.token_ids
    assert sorted(
        parse_formatted_chats(formatted_df, vocabulary)
    ) == expected_parsed_chats(rows)


def test_handles_edge_cases_long_conversations_and_empty_input(spark, vocabulary):
    rows = [
        (1, None),
        (2, []),
        (3, [None, ("assistant", None), (None, "x")]),
        (None, [("assistant", "a\x00b ")]),
    ]
    rows += [(4, [("assistant", "<"), ("assistant", "\\|")])] * 2
    rows += [
        (5, [("assistant", prose(1, 600_000) + "<" + "\\" * 20_000 + "|")]),
        (6, [("assistant", "on")] * 20_000),
    ]
    formatted_df = format_chats(
        create_conversations_df(spark, rows, extra=("text", "learned", "token_ids")),
        vocabulary,
    )
    assert to_sorted_tuples(
        parse_formatted_chats(formatted_df, vocabulary)
    ) == to_sorted_tuples(expected_parsed_chats(rows))
    assert parse_formatted_chats(
        format_chats(create_conversations_df(spark, [(1, [])]), vocabulary), vocabulary
    ) == [(1, [], [])]
    assert (
        parse_formatted_chats(
            format_chats(create_conversations_df(spark, []), vocabulary), vocabulary
        )
        == []
    )


def test_loss_mask_supports_custom_roles(spark, vocabulary):
    df = create_conversations_df(
        spark, [(1, [("user", "a"), ("tool", "b"), ("assistant", "c")])]
    )
    formatted_df = format_chats(df, vocabulary, learned_roles=["user", "tool"])
    chat = decode_chats(formatted_df, vocabulary).first()
    assert (chat.loss_texts, chat.n_chars) == (
        ["a", "b"],
        len(formatted_df.first().formatted),
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        with_markers(
            Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
