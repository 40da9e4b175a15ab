"""Write a corpus as binary token shards, pre-shuffled into training order.

The documents' token ids are concatenated in ``doc_id`` order into one stream, which is split into
fixed-length sequences. A keyed permutation maps each sequence to its slot in the training order, and
each range of slots is written to one file of fixed-size records. A trainer reads the files sequentially
and can resume from any slot with a single seek.

A completed output directory contains:

- ``shard-000000.bin``, ...: raw little-endian token ids;
- ``sequences``: a table of each slot's file location, source sequence and checksum;
- ``documents``: a table of each document's ``start`` and ``length`` in the stream;
- ``manifest.json``: the ``ShardLayout``, written last.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feelift.llm.feistel import FeistelPermutation
from feelift.llm.tokens import EncodedDocuments, Vocabulary, map_encoded_documents
from feelift.operators.joins import broadcast_if_small, flag_matches
from feelift.operators.ranks import with_exclusive_prefix_sum
from feelift.sources.files import FileSystem
from feelift.sources.scratch import materialize_and_aggregate, stage

MANIFEST = "manifest.json"

_BUNDLE_COMPRESSION_LEVEL = 5
_BUNDLE_SCHEMA = "shard int, places array<long>, lengths array<long>, ids binary"
_SEQUENCE_SCHEMA = "slot long, sequence long, shard long, file string, byte_offset long, n_tokens long, ids_crc32 long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot and map it back to its position in the token stream."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    padding_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Permutation whose forward direction maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots(self, shard: int) -> range:
        return range(self.sequences)[
            shard * self.sequences_per_shard : (shard + 1) * self.sequences_per_shard
        ]

    @staticmethod
    def file(shard: int) -> str:
        return f"shard-{shard:06d}.bin"


def write_training_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
) -> DataFrame:
    """Write the shards to a new directory accessible to both Spark and PyArrow, and return its ``sequences`` table.

    The output bytes depend only on the documents and the parameters, so task retries are idempotent. The last
    sequence of the stream is padded with EOS tokens. A null or empty text produces only its EOS token, and a
    long text may span multiple sequences. All rows are written, including duplicates. Null ids sort first,
    and ties on ``doc_id`` are broken by the signed ``xxhash64`` of the stored token ids. Other columns are
    ignored. Empty input produces a manifest and no shards.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequences and shards cannot be empty")
    spark = documents.sparkSession
    fs = FileSystem(spark, folder)
    folder = fs.root
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    dtype = vocabulary.narrowest_dtype
    stream, num_tokens = _build_token_stream(documents, vocabulary, dtype)
    layout = ShardLayout(
        num_tokens, sequence_length, sequences_per_shard, dtype, vocabulary.end_id, key
    )

    def write_group(bundles: pa.Table) -> pa.Table:
        return _write_shard(bundles, layout, folder)

    bundles = stream.select("start", "length", "ids").mapInArrow(
        partial(_bundle_fragments, layout=layout), _BUNDLE_SCHEMA
    )
    by_shard = bundles.repartitionById(max(layout.shards, 1), "shard").groupBy("shard")
    by_shard.applyInArrow(write_group, _SEQUENCE_SCHEMA).write.parquet(
        f"{folder}/sequences"
    )
    stream.select("doc_id", "start", "length").write.parquet(f"{folder}/documents")
    fs.publish_text(folder, MANIFEST, json.dumps(asdict(layout), indent=2))
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(f"{folder}/sequences")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed directory's sequences in training order from ``first_slot``. Requires no Spark session."""
    fs, root = _open(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
        slots = layout.slots(shard)
        num_skipped = min(max(first_slot - slots.start, 0), len(slots))
        with fs.open_input_file(f"{root}/{layout.file(shard)}") as file:
            file.seek(num_skipped * layout.stride)
            for _ in slots[num_skipped:]:
                yield np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if ":/" not in folder:
        return pyarrow.fs.LocalFileSystem(), folder
    return pyarrow.fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _build_token_stream(
    documents: DataFrame, vocabulary: Vocabulary, dtype: str
) -> tuple[DataFrame, int]:
    """Return each document's token ``ids`` and ``start`` offset in the stream, and the total token count.

    Adjacent rows with consecutive ``doc_id`` values form a run that no other document can sort into. Only the
    runs are sorted and prefix-summed, so a table stored in ``doc_id`` order needs no shuffle of its tokens here.
    """

    def add_run_offsets(encoded: EncodedDocuments) -> pa.RecordBatch:
        row_indices = np.arange(len(encoded.doc_ids))
        is_consecutive = np.append(
            False, np.diff(encoded.doc_ids.fill_null(0).to_numpy()) == 1
        )
        run_starts = np.maximum.accumulate(np.where(is_consecutive, 0, row_indices))
        return pa.record_batch(
            {
                "doc_id": encoded.doc_ids,
                "row_in_run": row_indices - run_starts,
                "start_in_run": encoded.bounds[:-1] - encoded.bounds[run_starts],
                "length": np.diff(encoded.bounds),
                "ids": encoded.cut_at(encoded.bounds, dtype),
            }
        )

    schema = "doc_id long, row_in_run long, start_in_run long, length long, ids binary"
    encoded_df = map_encoded_documents(documents, vocabulary, add_run_offsets, schema)
    run_id = monotonically_increasing_id() - col("row_in_run")
    encoded_df = stage(
        encoded_df.withColumns({"run": run_id, "tie_breaker": xxhash64("ids")}),
        "token-ids",
    )

    sort_cols = ["first_id", "tie_breaker", "run", "row_in_run"]
    spans = (
        _split_into_spans(encoded_df)
        .repartitionByRange(*sort_cols)
        .withColumn("id_range", spark_partition_id())
    )
    spans, num_tokens = materialize_and_aggregate(spans, zeroifnull(F.sum("tokens")))
    run_offsets = (
        with_exclusive_prefix_sum(
            spans, "start", col("tokens"), [], col("id_range"), sort_cols
        )
        .groupBy("run")
        .agg(
            sort_array(collect_list(struct("row_in_run", "start")))["start"].alias(
                "starts"
            )
        )
    )
    start_expr = "if(size(starts) = 1, starts[0] + start_in_run, starts[int(row_in_run)]) AS start"
    return (
        encoded_df.join(broadcast_if_small(run_offsets), "run").selectExpr(
            "doc_id", start_expr, "length", "ids"
        ),
        num_tokens,
    )


def _split_into_spans(df: DataFrame) -> DataFrame:
    """Group rows into contiguous stream spans: one per run, or one per row if the run has a null or duplicate id.

    A run never extends beyond the batch it was encoded in, which bounds the number of spans per run.
    """
    ambiguous_ids = (
        df.groupBy(col("doc_id").alias("tied_id"))
        .count()
        .filter("count > 1 OR tied_id IS NULL")
    )
    runs_to_split = df.join(ambiguous_ids, expr("doc_id <=> tied_id"), "semi").select(
        "run"
    )
    row_keys = (
        when(col("broken"), col(name)).alias(name)
        for name in ("row_in_run", "tie_breaker")
    )
    return (
        flag_matches(df, runs_to_split, ["run"], "broken")
        .groupBy("run", *row_keys)
        .agg(F.min("doc_id").alias("first_id"), F.sum("length").alias("tokens"))
    )


def _bundle_fragments(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and bundle each batch's fragments into one compressed row per shard."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    for batch in batches:
        doc_starts = batch["start"].to_numpy()
        doc_lengths = batch["length"].to_numpy()
        num_fragments = (
            (doc_starts + doc_lengths - 1) // seq_len - doc_starts // seq_len + 1
        )
        doc_idx = np.repeat(np.arange(len(batch)), num_fragments)
        seq_idx = (doc_starts // seq_len - np.cumsum(num_fragments) + num_fragments)[
            doc_idx
        ] + np.arange(len(doc_idx))
        starts = np.maximum(seq_idx * seq_len, doc_starts[doc_idx])
        lengths = (
            np.minimum((seq_idx + 1) * seq_len, (doc_starts + doc_lengths)[doc_idx])
            - starts
        )
        shard, slot_in_shard = np.divmod(
            layout.order.forward(seq_idx), layout.sequences_per_shard
        )
        offsets, token_bytes = (
            slot_in_shard * seq_len + starts % seq_len,
            batch["ids"].to_pylist(),
        )
        byte_ranges = np.stack(
            [doc_idx, (starts - doc_starts[doc_idx]) * itemsize, lengths * itemsize],
            axis=1,
        )
        shard_order = np.argsort(shard, kind="stable")
        shards, bundle_starts = np.unique(shard[shard_order], return_index=True)
        bundles = np.split(shard_order, bundle_starts[1:])
        payloads = (
            b"".join(
                token_bytes[doc][pos : pos + size]
                for doc, pos, size in byte_ranges[bundle].tolist()
            )
            for bundle in bundles
        )
        yield pa.record_batch(
            {
                "shard": shards.astype(np.int32),
                "places": [offsets[bundle] for bundle in bundles],
                "lengths": [lengths[bundle] for bundle in bundles],
                "ids": list(
                    map(
                        zstandard.ZstdCompressor(_BUNDLE_COMPRESSION_LEVEL).compress,
                        payloads,
                    )
                ),
            }
        )


def _write_shard(bundles: pa.Table, layout: ShardLayout, folder: str) -> pa.Table:
    """Assemble a shard from its fragments, write it to a temporary file and rename the file once it is complete."""
    shard = bundles["shard"][0].as_py()
    slots = np.array(layout.slots(shard))
    token_ids = np.full(
        len(slots) * layout.sequence_length, layout.padding_id, layout.dtype
    )
    for offsets, lengths, payload in zip(
        bundles["places"], bundles["lengths"], bundles["ids"]
    ):
        fragments = np.frombuffer(zstandard.decompress(payload.as_py()), layout.dtype)
        read_pos = 0
        for offset, length in zip(offsets.as_py(), lengths.as_py()):
            token_ids[offset : offset + length] = fragments[
                read_pos : read_pos + length
            ]
            read_pos += length
    fs, root = _open(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(pa.py_buffer(token_ids))
    fs.move(temp_path, f"{root}/{layout.file(shard)}")

    seq_idx = layout.order.inverse(slots)
    return pa.table(
        {
            "slot": slots,
            "sequence": seq_idx,
            "shard": np.full(len(slots), shard),
            "file": [layout.file(shard)] * len(slots),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": np.minimum(
                layout.tokens - seq_idx * layout.sequence_length, layout.sequence_length
            ),
            "ids_crc32": [
                zlib.crc32(sequence) for sequence in token_ids.reshape(len(slots), -1)
            ],
        }
    )
