"""fastText-style document classifier on supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Word and character n-grams are hashed into an embedding table. A document is represented by the mean of its
n-gram embeddings, and a softmax layer maps that mean to class probabilities. The model is trained on a bounded
sample; scoring reads the full text of every document, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    isnotnull,
    length,
    lit,
    xxhash64,
)

from feelift.llm.text import whole_text, iter_word_chunks
from feelift.sources.scratch import materialize
from feelift.sources.shipping import ship_library

_HASH_MULTIPLIER = np.uint64(
    0x9E3779B97F4A7C15
)  # 2**64 divided by the golden ratio, for multiplicative hashing
_REPEATED_WORD_HASH = np.uint64(xxhash.xxh64_intdigest(b"same word again"))


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word unigrams, word bigrams and character n-grams into ``2**bucket_bits`` buckets.

    Words are split on ASCII whitespace. Case and punctuation are preserved because they are strong quality
    signals. A word identical to the previous one also emits an extra feature shared by all such repeats.
    """

    bucket_bits: int = 18
    character_ngrams: tuple[int, ...] = (2, 3, 4)

    def buckets(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the bucket index of every n-gram in a text, in batches of bounded size."""
        previous = np.empty(0, np.uint64)
        for words in iter_word_chunks(text):
            unigrams = np.fromiter(
                map(xxhash.xxh64_intdigest, words), np.uint64, len(words)
            )
            word_hashes = np.concatenate([previous, unigrams])
            previous = unigrams[-1:]
            repeats = np.full(
                np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
                _REPEATED_WORD_HASH,
            )
            hashes = [
                unigrams,
                word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:],
                repeats,
                *self._subwords(words),
            ]
            yield (np.concatenate(hashes) >> np.uint64(64 - self.bucket_bits)).view(
                np.int64
            )

    def _subwords(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """Yield rolling hashes of the character n-grams within each word, using spaces as word boundary markers."""
        code_points = np.frombuffer(
            f" {b' '.join(words).decode()} ".encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        hashes = code_points * _HASH_MULTIPLIER
        within_word = np.ones(len(code_points) - 1, bool)
        for size in range(2, max(self.character_ngrams, default=0) + 1):
            last_chars = code_points[size - 1 :]
            hashes = (hashes[:-1] ^ last_chars) * _HASH_MULTIPLIER
            if size in self.character_ngrams:
                yield hashes[within_word]
            within_word = (within_word & (last_chars != ord(" ")))[:-1]

    def shares(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct buckets and their relative n-gram frequencies."""
        counts = np.zeros(2**self.bucket_bits, np.int32)
        for buckets in self.buckets(text):
            np.add.at(counts, buckets, np.int32(1))
        nonzero_idx = np.flatnonzero(counts > 0).astype(np.int32)
        return nonzero_idx, (counts[nonzero_idx] / counts[nonzero_idx].sum()).astype(
            np.float32
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at ``max_rows`` untruncated texts and ``max_bytes`` in total."""

    classes: int = 2
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 1.0
    max_rows: int = 4_000
    max_bytes: int = 16 * 1024 * 1024
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Classifier:
    """Trained model. ``embeddings`` has one row per bucket, and ``output`` has one column per class."""

    features: FeatureHasher
    embeddings: np.ndarray
    output: np.ndarray

    def probability(
        self, spark: SparkSession, label: int = 1, column: str = "text"
    ) -> Column:
        """Return the probability of class ``label`` for each text. Null or blank text gets a uniform distribution."""
        ship_library(spark)
        # The output layer is linear, so it can be applied to each embedding once, before averaging.
        hasher = self.features
        broadcast_weights = spark.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            logits = np.zeros((len(texts), len(broadcast_weights.value)))
            for row, text in enumerate(texts):
                num_ngrams = 0
                for buckets in hasher.buckets(text.as_py()):
                    logits[row] += broadcast_weights.value.take(buckets, axis=1).sum(
                        axis=1
                    )
                    num_ngrams += len(buckets)
                logits[row] /= max(num_ngrams, 1)
            return pa.array(_softmax(logits)[:, label])

        return probability(whole_text(column).cast("binary"))


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    hasher: FeatureHasher = FeatureHasher(),
) -> Classifier:
    """Train a classifier on the documents listed in ``labels`` (``doc_id`` and a 0-based ``label``).

    Null or out-of-range labels, null ids and ids with conflicting labels are dropped, and label rows are
    deduplicated. Every document row with a labelled id is a training example, including duplicates, unless its
    text is null or blank. With no training examples, the classifier predicts a uniform distribution.
    """
    sample = sample_texts(documents, labels, config)
    examples = [
        (*hasher.shares(text.as_py()), label.as_py())
        for text, label in zip(sample["text"], sample["label"])
    ]
    return _fit_sgd(
        [example for example in examples if len(example[0])], config, hasher
    )


def score_documents(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a ``score`` column with the probability of class 1, overwriting any existing one.

    Only ``text`` is read, and it is never truncated. Empty input yields empty output.
    """
    return documents.withColumn("score", classifier.probability(documents.sparkSession))


def keep_good_documents(
    documents: DataFrame, classifier: Classifier, threshold: float
) -> DataFrame:
    """Filter to documents that score at least ``threshold``, leaving their columns unchanged."""
    return documents.filter(classifier.probability(documents.sparkSession) >= threshold)


def sample_texts(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample labelled texts in order of their ``doc_id`` hash, so the result is independent of partitioning."""
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & col("label").between(0, config.classes - 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label", xxhash64("doc_id", lit(config.seed)).alias("draw"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = materialize(
        texts.select("draw", "label", whole_text().cast("binary").alias("text"))
    )
    within_limits = (
        texts.groupBy("draw")
        .agg(F.sum(length("text")).alias("bytes"), count("*").alias("rows"))
        .filter((col("bytes") <= config.max_bytes) & (col("rows") <= config.max_rows))
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("draw"))
                for name in ("bytes", "rows")
            }
        )
        .filter((col("bytes") <= config.max_bytes) & (col("rows") <= config.max_rows))
    )
    sample = texts.join(broadcast(within_limits), "draw", "left_semi").toArrow()
    return sample.sort_by([("draw", "ascending"), ("text", "ascending")])


def _fit_sgd(
    examples: Sequence[tuple], config: TrainingConfig, hasher: FeatureHasher
) -> Classifier:
    """Minimize cross-entropy loss with SGD, using one document per step and linear learning rate decay.

    Each layer's update is normalized by the squared norm of its input, so long and short texts contribute equally.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**hasher.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, config.classes)
    ).astype(np.float32)
    for step in range(config.steps if examples else 0):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        buckets, frequencies, label = examples[order[step % len(examples)]]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ output)
        error[label] -= 1
        learning_rate = config.learning_rate * (1 - step / config.steps)
        embeddings[buckets] = vectors - np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)), output @ error
        )
        output -= learning_rate / (1 + mean @ mean) * np.outer(mean, error)
    return Classifier(hasher, embeddings, output)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
