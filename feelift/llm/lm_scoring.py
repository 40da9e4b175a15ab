"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on the target documents and a background model on the whole corpus. Both
use the same vocabulary, order and smoothing, and the background counts are scaled to the target's size.
Documents with lower cross-entropy under the target model are similar to the target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from feelift.llm.tallies import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    ButterflyNetwork,
    Columns,
    packed,
    unpacked,
)
from feelift.llm.text import split_batches_by_size, whole_text
from feelift.sources.scratch import materialize, materialize_and_aggregate
from feelift.sources.shipping import ship_library

BOUNDARY, UNKNOWN, _FIRST_WORD = 1, 2, 3

_MODELS = ("target", "background")
_BLOCK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, places binary, keys binary, words binary, "
    "target long, background long"
)
_SCORES_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_bits double, background_bits double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains every token that occurs at least ``min_count`` times in the target, with no limit on
    vocabulary size or token length. All other tokens are counted and scored as a single unknown token. N-grams are
    not pruned. Tokens are identified by their 64-bit hashes.

    Each order is smoothed towards the next lower order with a Dirichlet prior of weight ``prior``. Unigrams
    use add-one smoothing.
    """

    order: int = 2
    prior: float = 200.0
    min_count: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 3 or self.prior <= 0:
            raise ValueError("need an order of 1 to 3 and a positive prior")


def cross_entropy_difference(
    documents: DataFrame,
    is_target: Column,
    model: NgramModel = NgramModel(),
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Compute each document's mean bits per token under both models and their difference, ``score``. Lower is better.

    Columns: ``doc_id``, ``in_target``, ``n_tokens``, ``target_bits``, ``background_bits`` and ``score``.
    Tokens are lower-cased words, single punctuation marks and an end-of-text token. Scoring is leave-one-out: a
    document's own counts are subtracted from both models, so target documents have no advantage. Word ids and n-gram
    counts are computed by a ``ButterflyNetwork`` in which each block of texts sends at most ``max_fan_out`` rows.

    Null or blank text has only the end-of-text token, and a null ``is_target`` is treated as false. Every input row
    is counted and scored, even if its ``doc_id`` is null or duplicated. Other columns are ignored. Without target
    documents the models are identical and all scores are 0. Empty input produces empty output.
    """
    in_target = coalesce(is_target, lit(False)).alias("in_target")
    corpus = documents.select(
        col("doc_id").cast("long"), in_target, whole_text().alias("text")
    )
    stats = struct(
        *(zeroifnull(F.sum(name)).alias(name) for name in _MODELS), count("*")
    )
    blocks, stats = materialize_and_aggregate(_encode_blocks(corpus), stats)
    network = ButterflyNetwork.for_blocks(stats[-1], max_fan_out)
    token_totals = stats.asDict()
    word_ids, vocabulary_size, id_range = _assign_word_ids(
        blocks, network, max(model.min_count, 1)
    )
    word_ids = word_ids.withColumn("of_words", lit(True))
    num_symbols = vocabulary_size + len((BOUNDARY, UNKNOWN))

    def decode_block(row: pa.Table, responses: pa.Table) -> _TokenBlock:
        ids = network.in_key_order(
            responses.filter(pc.field("of_words")), unpacked(row["words"][0])["key"]
        )["id"]
        return _TokenBlock(row, ids, model.order, id_range)

    def request_ngram_counts(row: pa.Table, responses: pa.Table) -> pa.Table:
        return network.ask(
            row["block_id"][0].as_py(), decode_block(row, responses).tally()
        )

    def score_documents(row: pa.Table, responses: pa.Table) -> pa.Table:
        get_counts = partial(
            network.in_key_order, responses.filter(~pc.field("of_words"))
        )
        return _score_block(
            decode_block(row, responses),
            get_counts,
            token_totals,
            num_symbols,
            model.prior,
        )

    def cogroup_with_blocks(
        responses: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            blocks.groupBy("block_id")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(func, schema)
        )

    requests = cogroup_with_blocks(word_ids, request_ngram_counts, MESSAGE_SCHEMA)
    counts = network.answers(
        requests, lambda _, totals: {name: totals[name] for name in _MODELS}
    )
    return cogroup_with_blocks(
        word_ids.union(counts.withColumn("of_words", lit(False))),
        score_documents,
        _SCORES_SCHEMA,
    )


def _assign_word_ids(
    blocks: DataFrame, network: ButterflyNetwork, min_count: int
) -> tuple[DataFrame, int, int]:
    """Return responses with the ``id`` of each block's words, the vocabulary size, and an exclusive upper bound on ids.

    Ids are interleaved across nodes, which keeps them nearly contiguous without coordination between nodes.
    """

    def build_requests(min_block_count: int) -> DataFrame:
        def emit_word_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, words in zip(
                    batch["block_id"].to_pylist(), map(unpacked, batch["words"])
                ):
                    filtered_words = {
                        name: column[words["target"] >= min_block_count]
                        for name, column in words.items()
                    }
                    yield from network.ask(block_id, filtered_words).to_batches()

        return blocks.select("block_id", "words").mapInArrow(
            emit_word_counts, MESSAGE_SCHEMA
        )

    def assign_ids(node: int, totals: Columns) -> Columns:
        in_vocabulary = totals["target"] >= min_count
        return {
            "id": np.where(
                in_vocabulary,
                _FIRST_WORD + (np.cumsum(in_vocabulary) - 1) * network.nodes + node,
                UNKNOWN,
            )
        }

    sizes = network.summarise(
        build_requests(min_block_count=1),
        lambda totals: int((totals["target"] >= min_count).sum()),
    )
    total_size, max_size = sizes.agg(
        zeroifnull(F.sum("figure")), zeroifnull(F.max("figure"))
    ).first()
    return (
        materialize(network.answers(build_requests(min_block_count=0), assign_ids)),
        total_size,
        _FIRST_WORD + max_size * network.nodes,
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise the texts and return a flat array of tokens and the token count of each text."""
    token_lists = pc.utf8_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), "[[:punct:]]", r" \0 ")
    )
    is_token = pc.not_equal(token_lists.flatten(), "")
    text_indices = pc.list_parent_indices(token_lists).filter(is_token).to_numpy()
    return token_lists.flatten().filter(is_token), np.bincount(
        text_indices, minlength=len(texts)
    )


def _encode_blocks(corpus: DataFrame) -> DataFrame:
    """Dictionary-encode the corpus into one row per block of a few megabytes of text.

    ``words`` holds the block's word hashes and their counts in its target documents. ``places`` holds each token's index
    into the dictionary, which is in first-occurrence order, and ``keys`` holds each dictionary entry's index into ``words``.
    """
    ship_library(corpus.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            tokens, counts = _tokens(batch["text"])
            encoded = tokens.dictionary_encode()
            lengths = counts + 1
            words = encoded.dictionary.cast(pa.binary()).to_pylist()
            word_indices = encoded.indices.to_numpy()
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, words), np.uint64, len(words)
            )
            keys, key_indices = np.unique(hashes.view(np.int64), return_inverse=True)
            in_target = batch["in_target"].to_numpy(zero_copy_only=False)
            target_counts = np.bincount(
                key_indices[word_indices[np.repeat(in_target, counts)]],
                minlength=len(keys),
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "in_target": [in_target],
                    "lengths": [lengths],
                    "places": [packed({"place": word_indices})],
                    "keys": [packed({"place": key_indices.astype(np.int32)})],
                    "words": [packed({"key": keys, "target": target_counts})],
                    "target": [lengths[in_target].sum()],
                    "background": [lengths.sum()],
                }
            )

    return corpus.mapInArrow(encode, _BLOCK_SCHEMA).withColumn(
        "block_id", monotonically_increasing_id()
    )


class _TokenBlock:
    """A block's tokens. ``ngrams[k]`` holds the key of the ``k + 1``-gram ending at each token.

    A key packs the token ids as digits of one integer. This is collision-free for up to 4 billion ids with bigrams and
    2.6 million with trigrams. Beyond that, the key overflows and acts as a 64-bit hash, which is why the base is odd.
    """

    def __init__(
        self, row: pa.Table, word_ids: np.ndarray, order: int, id_range: int
    ) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.in_target = row["in_target"][0].values.to_numpy(zero_copy_only=False)
        word_indices, key_indices = (
            unpacked(row[name][0])["place"] for name in ("places", "keys")
        )
        ids = np.insert(
            word_ids[key_indices][word_indices], np.cumsum(self.lengths - 1), BOUNDARY
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        # A document's closing boundary token also serves as the context of its first token.
        self.previous = np.arange(len(ids)) - 1
        self.previous[self.starts] += self.lengths
        ngrams, base = [ids], id_range | 1
        while len(ngrams) < order:
            ngrams.append(ngrams[-1][self.previous] * base + ids)
        self.ngrams = np.stack(ngrams)

    def tally(self) -> Columns:
        keys, background_counts = np.unique(self.ngrams, return_counts=True)
        target_ngrams = np.sort(
            self.ngrams[:, self.in_target[self.document]], axis=None
        )
        target_counts = np.bincount(
            np.searchsorted(keys, target_ngrams), minlength=len(keys)
        )
        return {"key": keys, "target": target_counts, "background": background_counts}

    def mean_bits(
        self, counts: np.ndarray, num_tokens: np.ndarray, num_symbols: int, prior: float
    ) -> np.ndarray:
        """Return each document's cross-entropy, given the ``counts`` of ``ngrams`` in a corpus of ``num_tokens`` tokens."""
        probability = (counts[0] + 1) / (num_tokens + num_symbols)[self.document]
        for context_len in range(1, len(counts)):
            smoothed = (counts[context_len] + prior * probability) / (
                counts[context_len - 1][self.previous] + prior
            )
            if context_len > 1:
                smoothed[self.starts] = probability[self.starts]
            probability = smoothed
        return -np.add.reduceat(np.log2(probability), self.starts) / self.lengths


def _score_block(
    block: _TokenBlock,
    get_counts: Callable,
    token_totals: dict[str, int],
    num_symbols: int,
    prior: float,
) -> pa.Table:
    keys, key_indices = np.unique(block.ngrams, return_inverse=True)
    _, pair_indices, pair_counts = np.unique(
        block.document * len(keys) + key_indices,
        return_inverse=True,
        return_counts=True,
    )
    corpus_counts = get_counts(keys)
    doc_counts = pair_counts[pair_indices]

    target_tokens = token_totals["target"] - block.lengths * block.in_target
    target_counts = (
        corpus_counts["target"][key_indices]
        - doc_counts * block.in_target[block.document]
    )
    target_bits = block.mean_bits(target_counts, target_tokens, num_symbols, prior)

    scale_factor = target_tokens / np.maximum(
        token_totals["background"] - block.lengths, 1
    )
    background_counts = (
        corpus_counts["background"][key_indices] - doc_counts
    ) * scale_factor[block.document]
    background_bits = block.mean_bits(
        background_counts, target_tokens, num_symbols, prior
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_target": block.in_target,
            "n_tokens": block.lengths,
            "target_bits": target_bits,
            "background_bits": background_bits,
            "score": target_bits - background_bits,
        }
    )
