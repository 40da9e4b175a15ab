"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from feelift.llm.hamming_join import build_hamming_edges
from feelift.llm.text import whole_text, iter_word_chunks
from feelift.operators.components import connected_components
from feelift.operators.joins import KeyBloomFilter, join_group_summary
from feelift.sources.scratch import materialize, stage
from feelift.sources.shipping import ship_library

HASH_SEED = 42


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle is counted.
    A text with fewer than ``shingle_size`` words is a single shingle, and a text with no words returns 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    trailing_words = []
    for chunk in iter_word_chunks(text.lower()):
        words = trailing_words + chunk
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
        trailing_words = words[len(hashes) :]
    if trailing_words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(trailing_words), HASH_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def group_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its group.

    Two documents share an edge if their fingerprints are within Hamming distance ``max_distance``, and each
    connected component is a group. Fingerprints are deduplicated before the similarity search.

    Null and blank texts have fingerprint 0 and are matched like any other text. Returns one row per input row,
    including duplicates. ``component_id`` is null only if every ``doc_id`` in the group is null. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    members, groups = _build_members_and_groups(documents, shingle_size, max_distance)
    component_ids = groups.groupBy("component").agg(
        F.min("first")["doc_id"].alias("component_id")
    )
    labelled_groups = join_group_summary(groups, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_group_summary(members, labelled_groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each ``group_near_duplicates`` group.

    Null ids sort last, and exact duplicate rows are kept once. Ties between rows that differ only in other columns
    are broken by the JSON encoding of those columns. Documents that a bounded-size Bloom filter identifies as
    singletons bypass the shuffle.
    """
    members, groups = _build_members_and_groups(documents, shingle_size, max_distance)
    duplicate_filter = KeyBloomFilter(
        join_group_summary(members, groups.filter("NOT alone"), ["fingerprint"]),
        ["doc_id"],
    )
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    # Flat, non-null join keys let the join and the deduplication share a single shuffle of the texts.
    join_keys = {
        "id_or_zero": zeroifnull("member.doc_id"),
        "row_hash": col("member.row_hash"),
    }
    canonical_keys = (
        groups.groupBy("component")
        .agg(F.min("first").alias("member"))
        .withColumns(join_keys)
        .select(*join_keys)
    )
    candidates = (
        duplicate_filter.thin_out(rows)
        .select(_member_key().alias("member"), "row")
        .withColumns(join_keys)
    )
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    deduplicated = (
        candidates.join(canonical_keys, list(join_keys))
        .groupBy(*join_keys)
        .agg(first_row)
    )
    return deduplicated.select("row.*").union(
        duplicate_filter.strangers(rows).select("row.*")
    )


def _member_key() -> Column:
    """Build a composite key that identifies and orders rows, even when ids are null or duplicated."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("doc_id", "text").alias("row_hash"),
    )


def _build_members_and_groups(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's fingerprint, and each distinct fingerprint's ``first`` member,
    ``component`` and ``alone`` flag (true if the component contains a single row)."""
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    ship_library(documents.sparkSession)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(whole_text().cast("binary")).alias("fingerprint")
    members = stage(
        documents.select(_member_key().alias("member"), fingerprint_col), "fingerprints"
    )
    distinct = members.groupBy("fingerprint").agg(
        F.min("member").alias("first"), count("*").alias("copies")
    )
    distinct = stage(distinct, "distinct-fingerprints")
    edges = materialize(
        build_hamming_edges(distinct.selectExpr("fingerprint AS value"), max_distance)
    )
    groups = distinct.join(
        connected_components(edges), col("fingerprint") == col("node"), "left"
    )
    groups = groups.selectExpr(
        "fingerprint",
        "first",
        "ifnull(component, fingerprint) AS component",
        "copies = 1 AND node IS NULL AS alone",
    )
    return members.select("member.doc_id", "fingerprint"), groups
