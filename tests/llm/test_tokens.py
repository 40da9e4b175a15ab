import os
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feelift.llm import tokens
from feelift.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpus import reference_token_ids, prose

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "\x1f",
    ".",
    ",",
    "...",
    "'s",
    "'",
    "it",
]
EDGE_CASE_FRAGMENTS += [
    " word",
    "Word",
    "é",
    "ß",
    "я",
    "日",
    "🙂",
    "12",
    "<|endoftext|>",
    "\x00",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
    ).map("".join),
    min_size=1,
)


@cache
def encoder() -> CachingEncoder:
    return CachingEncoder(Vocabulary.from_file().definition)


def encode_texts(encoder, texts) -> list[list[int]]:
    token_ids, end_offsets = encoder.encode(
        pa.array(["not part of the slice", *texts])[1:]
    )
    return [chunk.tolist() for chunk in np.split(token_ids, end_offsets[:-1])]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(encoder(), texts) == [
        reference_token_ids(text)[:-1] for text in texts
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 100)
    for text in (prose(1, 300), prose(2, 300), ""):
        assert encode_texts(encoder(), [text]) == [reference_token_ids(text)[:-1]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Some  Words, and more.", ""]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(CachingEncoder(vocabulary.definition), texts) == expected
