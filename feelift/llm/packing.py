"""Sequence packing that minimizes the number of training sequences and only splits documents too long for one.

Chunks of equal length are interchangeable, so bin packing runs on the chunk length histogram, which has at
most ``capacity`` entries regardless of corpus size. Spark then ranks the chunks within each length and joins
them to the placements planned for that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feelift.llm.arrays import lists
from feelift.llm.bin_packing import BinPattern, plan_bins
from feelift.llm.tokens import EncodedDocuments, Vocabulary, map_encoded_documents
from feelift.operators.joins import broadcast_if_small
from feelift.operators.ranks import choose_bucket_count, with_exclusive_prefix_sum
from feelift.sources.scratch import stage
from feelift.sources.shipping import ship_library

TOKENS_PER_GROUP = 2**25

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, compact: bool = False
) -> DataFrame:
    """Tokenize each document, including its EOS token, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk may be shorter than ``capacity``. Each row has ``doc_id``, ``piece`` (0-based
    chunk index), ``start`` (token offset in the document), ``length`` and ``token_ids`` (little-endian uint32).
    Null or empty text yields one chunk containing only the EOS token. Rows with a null or duplicate ``doc_id``
    are encoded normally, and other columns are ignored.

    With ``compact``, token ids use the vocabulary's narrowest dtype, and ``ids_crc32`` holds the checksum of
    their uint32 representation.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    dtype = vocabulary.narrowest_dtype if compact else "<u4"

    def split_into_chunks(encoded: EncodedDocuments) -> pa.RecordBatch:
        chunk_counts = -(-np.diff(encoded.bounds) // capacity)
        doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = (
            np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
        )
        bounds = np.append(
            0,
            encoded.bounds[doc_idx + 1]
            - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity,
        )
        batch = pa.record_batch(
            {
                "doc_id": encoded.doc_ids.take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": bounds[:-1] - encoded.bounds[doc_idx],
                "length": np.diff(bounds),
                "token_ids": encoded.cut_at(bounds, dtype),
            }
        )
        if not compact:
            return batch
        ids = encoded.ids.astype("<u4")
        return batch.append_column(
            "ids_crc32",
            pa.array(zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)),
        )

    return map_encoded_documents(
        documents,
        vocabulary,
        split_into_chunks,
        f"{_PIECE_SCHEMA}, ids_crc32 long" if compact else _PIECE_SCHEMA,
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset``, both contiguous from 0, to rows of ``doc_id``, ``piece`` and ``length``.

    Chunk sets that dominate all alternatives are fixed first, and the remainder is packed by best fit. Ties are
    broken by ``doc_id`` and ``piece``, so the result is independent of partitioning. Duplicate rows each get
    their own placement. Other columns are passed through, and existing ``sequence_id`` and ``offset`` columns
    are overwritten. Empty input yields empty output. Raises ValueError if a length is null or outside 1 to
    ``capacity``.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = _collect_length_histogram(chunks, capacity)
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(plan_bins(histogram, capacity))
    )

    bucket_counts = ", ".join(
        str(choose_bucket_count(histogram.get(length, 0)))
        for length in range(capacity + 1)
    )
    bucket = expr(
        f"pmod(xxhash64(row.doc_id, row.piece), array({bucket_counts})[length])"
    )
    rows = chunks.select(struct("*").alias("row"), "length")
    ranked = with_exclusive_prefix_sum(
        rows, "rank", lit(1), ["length"], bucket, ["row.doc_id", "row.piece"]
    )
    return _resolve_placements(ranked.join(broadcast_if_small(placements), "length"))


def pack_in_groups(
    chunks: DataFrame, capacity: int, tokens_per_group: int = TOKENS_PER_GROUP
) -> DataFrame:
    """Pack chunks like ``pack_chunks``, but shuffle them only once, for rows that include their token ids.

    Chunks are hash-partitioned into groups of about ``tokens_per_group`` tokens. Each group is planned
    independently, so no sequence spans two tasks, at a cost of about one extra sequence per group. Output
    partitions are sorted by ``sequence_id`` and ``offset``. The ``sequence_id`` values may have gaps.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"), "pieces")
    num_groups = (
        sum(
            length * count
            for length, count in _collect_length_histogram(chunks, capacity).items()
        )
        // tokens_per_group
        + 1
    )
    group_id = pmod(xxhash64("doc_id", "piece"), lit(num_groups)).cast("int")
    rows = chunks.select(struct("*").alias("row"), "length", group_id.alias("group"))

    def plan_group(histogram: pa.Table) -> pa.Table:
        counts = dict(
            zip(histogram["length"].to_pylist(), histogram["count"].to_pylist())
        )
        placements = _build_placement_table(plan_bins(counts, capacity)).sort_by(
            "length"
        )
        entries = placements.drop_columns("length").to_struct_array().combine_chunks()
        by_length = lists(
            entries,
            np.searchsorted(placements["length"].to_numpy(), np.arange(capacity + 2)),
        )
        return pa.table(
            {
                "group": histogram["group"][:1],
                "places": lists(by_length, [0, len(by_length)]),
            }
        )

    ship_library(chunks.sparkSession)
    schema = f"group int, places array<array<struct<{', '.join(f'{name}: long' for name in _PLACEMENT_COLUMNS[1:])}>>>"
    histograms = (
        rows.groupBy("group", "length").count().repartitionById(num_groups, "group")
    )
    plans = histograms.groupBy("group").applyInArrow(plan_group, schema)
    rank = (
        row_number().over(
            Window.partitionBy("group", "length").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = rows.repartitionById(num_groups, "group").withColumn("rank", rank)
    planned = ranked.join(
        plans.repartitionById(num_groups, "group").hint("merge"), "group"
    )
    packed = _resolve_placements(
        planned.selectExpr("*", "inline(places[length])"),
        numbering=f"* {num_groups} + group",
    )
    return packed.sortWithinPartitions("sequence_id", "offset")


def _collect_length_histogram(chunks: DataFrame, capacity: int) -> dict[int, int]:
    length = col("length")
    histogram = dict(
        chunks.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _resolve_placements(candidates: DataFrame, numbering: str = "") -> DataFrame:
    """Compute each chunk's ``sequence_id`` and ``offset`` from the candidate placement that covers its rank."""
    return candidates.filter("rank BETWEEN first_rank AND last_rank").selectExpr(
        "row.*",
        f"(first_sequence + (rank - first_rank) DIV copies) {numbering} AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def _build_placement_table(patterns: list[BinPattern]) -> pa.Table:
    """Build one row per bin pattern and chunk length, with the range of chunk ranks assigned to it."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for contents, num_bins in patterns:
        offset = 0
        for length, copies in contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_bins * copies - 1,
                    copies,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += num_bins * copies
            offset += copies * length
        next_sequence += num_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
