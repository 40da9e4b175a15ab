import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feelift.llm import queries
from feelift.llm.lm_scoring import NgramModel, cross_entropy_difference
from feelift.llm.tallies import ButterflyNetwork, unpacked
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose


def reference_bit_scores(rows, model: NgramModel) -> dict[int, tuple[float, float]]:
    """Return leave-one-out (target, background) cross-entropy per document. IDs divisible by 3 form the target set."""
    punctuation = f"[{re.escape(string.punctuation)}]"
    tokens = {
        doc_id: re.sub(punctuation, r" \g<0> ", (text or "").lower()).split()
        for doc_id, text in rows
    }
    target_token_counts = Counter(
        token for doc_id in tokens if doc_id % 3 == 0 for token in tokens[doc_id]
    )
    vocabulary = {
        token
        for token, count in target_token_counts.items()
        if count >= model.min_count
    }
    sequences = {
        key: ["<s>", *(t if t in vocabulary else "<unk>" for t in tokens[key]), "</s>"]
        for key in tokens
    }

    def get_ngrams(sequence, pos):
        return [
            tuple(sequence[pos - context_len : pos + 1])
            for context_len in range(min(model.order, pos + 1))
        ]

    def count_ngrams(doc_ids):
        ngrams = [
            ngram
            for key in doc_ids
            for pos in range(1, len(sequences[key]))
            for ngram in get_ngrams(sequences[key], pos)
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def cross_entropy(sequence, counts, context_counts, scale):
        total_bits = 0
        for pos in range(1, len(sequence)):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in get_ngrams(sequence, pos):
                prior = model.prior if len(ngram) > 1 else len(vocabulary) + 2
                probability = (scale * counts[ngram] + prior * probability) / (
                    scale * context_counts[ngram[:-1]] + prior
                )
            total_bits -= math.log2(probability)
        return total_bits / (len(sequence) - 1)

    scores = {}
    for doc_id, sequence in sequences.items():
        other_ids = [key for key in sequences if key != doc_id]
        target = count_ngrams(key for key in other_ids if key % 3 == 0)
        background = count_ngrams(other_ids)
        scores[doc_id] = cross_entropy(sequence, *target, 1), cross_entropy(
            sequence, *background, target[1][()] / background[1][()]
        )
    return scores


@pytest.mark.parametrize(
    "model, fan_out",
    [
        (NgramModel(1), 9),
        (NgramModel(2, min_count=5), 9),
        (NgramModel(3, prior=2.0), 2),
    ],
)
def test_cross_entropy_matches_brute_force(spark, model, fan_out):
    rows = [
        (doc_id, prose(doc_id, 2 * doc_id, 30 if doc_id % 3 else 60) + ". The END!")
        for doc_id in range(36)
    ]
    rows += [(39, None), (40, ""), (41, "w1"), (42, "w1 w1 w1 w1")]
    scored = cross_entropy_difference(
        documents(spark, rows, 5), col("doc_id") % 3 == 0, model, fan_out
    ).collect()
    expected = reference_bit_scores(rows, model)
    assert len(scored) == len(rows)
    for row in scored:
        assert (row.target_bits, row.background_bits) == pytest.approx(
            expected[row.doc_id]
        )
        assert row.score == pytest.approx(row.target_bits - row.background_bits)


@pytest.mark.parametrize(
    "blocks, levels", [(100, 2), (16_384, 2), (200_000, 3), (20_000_000, 4)]
)
def test_shuffle_rows_and_bytes_per_block_are_bounded_at_any_corpus_size(
    blocks, levels
):
    keys = np.unique(np.random.default_rng(1).integers(0, 2**36, 300_000))
    network = ButterflyNetwork.for_blocks(blocks)
    messages = network.ask(7, {"key": keys, "count": np.ones_like(keys)})
    assert network.levels == levels and blocks <= network.nodes < 1.1 * blocks
    assert len(messages) == network.fan_out <= 128 and messages.nbytes < 4 * len(keys)
    assert np.array_equal(
        np.sort(
            np.concatenate(
                [unpacked(payload)["key"] for payload in messages["content"]]
            )
        ),
        keys,
    )


def test_rare_word_in_large_target_scores_better_than_unknown_word(spark):
    # Synthetic texts: filler, a word that occurs twice in the target set, and an out-of-vocabulary word.
    rows = [(3, "w " * 2_100_000), (6, "rare"), (9, "rare"), (1, "rare"), (2, "xqzv")]
    scored = cross_entropy_difference(
        documents(spark, rows), col("doc_id") % 3 == 0
    ).collect()
    target_bits = {row.doc_id: row.target_bits for row in scored}
    assert target_bits[1] < target_bits[2] - 1


def test_long_words_with_shared_prefix_are_counted_separately(spark):
    first, second = "w" * 500 + "1", "w" * 500 + "2"
    rows = [(0, f"{first} {first} w"), (3, f"w {first}"), (1, first), (2, second)]
    scored = cross_entropy_difference(
        documents(spark, rows), col("doc_id") % 3 == 0
    ).collect()
    expected = {
        doc_id: pytest.approx(bits)
        for doc_id, bits in reference_bit_scores(rows, NgramModel()).items()
    }
    assert {
        row.doc_id: (row.target_bits, row.background_bits) for row in scored
    } == expected


def test_handles_edge_cases_and_long_document(spark):
    rows = [(1, prose(1, 300_000)), *EDGE_CASE_DOCUMENTS]
    df = documents(spark, rows, extra=("in_target", "score", "ids"))
    scored = cross_entropy_difference(df, col("doc_id") % 2 == 0).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(math.isfinite(row.score) for row in scored)
    assert {row.doc_id: row.n_tokens for row in scored}.items() >= {
        1: 300_001,
        9001: 1,
        9003: 1,
    }.items()


def test_handles_empty_target_and_empty_input(spark):
    no_target_df = cross_entropy_difference(
        documents(spark, EDGE_CASE_DOCUMENTS), lit(False)
    )
    assert {row.score for row in no_target_df.collect()} == {0}
    assert cross_entropy_difference(documents(spark, []), lit(True)).collect() == []


def test_low_quality_sample_documents_score_worse_than_high_quality(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.cross_entropy_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    good_scores, bad_scores = (
        [row.score for row in rows if row.quality == label] for label in (1, 0)
    )
    assert (
        sum(bad > good for bad in bad_scores for good in good_scores)
        / (len(good_scores) * len(bad_scores))
        > 0.8
    )
