"""Corpus operators configured with their production parameters, each run over a full table in a data directory.

The tables are ``<data_dir>/<name>.parquet``: ``documents`` (doc_id, text), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from feelift.llm.decontamination import mark_contamination
from feelift.llm.html_extraction import extract_main_text
from feelift.llm.licenses import LicenseScan
from feelift.llm.lm_scoring import cross_entropy_difference
from feelift.llm.neighbours import find_nearest_neighbours
from feelift.llm.packing import chunk_documents, pack_chunks
from feelift.llm.quality import Classifier, score_documents, train_classifier
from feelift.llm.sharding import assign_shards
from feelift.llm.simhash import group_near_duplicates
from feelift.llm.token_shards import write_training_shards
from feelift.llm.tokens import Vocabulary
from feelift.operators.joins import flag_matches
from feelift.sources.scratch import new_folder

SEQUENCE_LENGTH = 2048
SHARDS = 8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
QUALITY_THRESHOLD = 0.7
BENCHMARK_WINDOW = 10
NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document. The base columns cover exact phrase matches only."""
    return (
        LicenseScan(read_table(spark, data_dir, "documents"))
        .per_document()
        .select(
            "doc_id",
            "n_words",
            col("n_verbatim").alias("n_base"),
            "first_word",
            "last_word",
            array_join("verbatim_labels", ",").alias("base_labels"),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, Vocabulary.from_file(tokenizer_file), SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "host", "path", "by_consensus"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus. Lower is better."""
    good_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        flag_matches(documents, good_labels, ["doc_id"], "is_good"), col("is_good")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot.

    ``law`` names the balancing guarantee, here ``rows``: shard row counts differ by at most one. A document's
    shard therefore depends on the other documents, so ``grown_shard`` cannot be derived from its id and is null.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "overflowed",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Train a classifier on the quality labels, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return train_classifier(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``QUALITY_THRESHOLD``."""
    scored = score_documents(
        read_table(spark, data_dir, "documents"), quality_classifier(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark: matched word count, matched items and spans."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(documents, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("spans").alias("spans"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards and return each sequence's ``path``, offset and checksum."""
    shard_dir = output_dir or new_folder(spark, "training-shards")
    documents = read_table(spark, data_dir, "documents")
    sequences = write_training_shards(
        documents, Vocabulary.from_file(tokenizer_file), shard_dir, SEQUENCE_LENGTH
    )
    return sequences.withColumn("path", concat(lit(f"{shard_dir}/"), "file")).drop(
        "file"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inner-product nearest neighbours of each embedding whose id is divisible by ``QUERY_ID_DIVISOR``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_DIVISOR == 0), NEIGHBOURS
    )
