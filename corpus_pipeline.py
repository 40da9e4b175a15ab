"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. All stages except the last only filter rows and
preserve the input schema, including any extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]
"""

from __future__ import annotations

import argparse
import uuid
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelift.llm import queries
from feelift.llm.decontamination import drop_contaminated
from feelift.llm.packing import chunk_documents, pack_in_groups
from feelift.llm.quality import keep_good_documents
from feelift.llm.simhash import drop_near_duplicates
from feelift.llm.tokens import Vocabulary
from feelift.session import build_session
from feelift.sources.files import FileSystem, fingerprint_files
from feelift.sources.scratch import new_folder

_MADE_FROM = "_MADE_FROM"  # Marker file that flags a stage output as complete and records its input


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``. Null and blank texts are dropped."""
    return keep_good_documents(
        docs, queries.quality_classifier(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Duplicate rows and blank texts are deduplicated too."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a text window with the benchmark in ``sf_dir``. Null and blank texts are kept."""
    return drop_contaminated(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        window=queries.BENCHMARK_WINDOW,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with compact token ids, in sequence order. A null text yields only the end token."""
    chunks = chunk_documents(
        docs, Vocabulary.from_file(), queries.SEQUENCE_LENGTH, compact=True
    )
    packed = pack_in_groups(chunks, queries.SEQUENCE_LENGTH)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet and reading it back.

    Outputs go to the plain directory ``<stage>/<attempt>-<id>`` under ``output_dir``, or under a new directory in
    ``spark.checkpoint.dir``, and are never overwritten. With ``resume``, a completed stage is reused if it was
    built from the same files and parameters, and from the current output of the previous stage.
    """
    return _run_stages(spark, sf_dir, output_dir, resume)[-1]


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint that changes whenever an input file or a stage parameter changes."""
    files_fingerprint = fingerprint_files(
        *(
            queries.read_table(spark, sf_dir, name)
            for name in ("documents", "labels", "benchmark")
        )
    )
    parameters = {
        name: value
        for name, value in vars(queries).items()
        if isinstance(value, int | float)
    }
    return f"{files_fingerprint} {zlib.crc32(Vocabulary.from_file().definition.encode())} {parameters}"


def _run_stages(
    spark: SparkSession, sf_dir: str, output_dir: str | None, resume: bool
) -> list[DataFrame]:
    root = (
        new_folder(spark, "corpus")
        if output_dir is None
        else str(output_dir).rstrip("/")
    )
    fs, results = FileSystem(spark, root), []
    docs = queries.read_table(spark, sf_dir, "documents")
    input_id = _compute_input_fingerprint(spark, sf_dir)
    for name, stage_fn in STAGES:
        attempts = [
            entry
            for entry in fs.names(f"{root}/{name}")
            if entry.partition("-")[0].isdecimal()
        ]
        attempt_dir = max(
            (
                entry
                for entry in attempts
                if fs.exists(f"{root}/{name}/{entry}/{_MADE_FROM}")
            ),
            default=None,
        )
        if not (
            resume
            and attempt_dir
            and fs.read_text(f"{root}/{name}/{attempt_dir}/{_MADE_FROM}") == input_id
        ):
            attempt_number = int(attempts[-1].partition("-")[0]) + 1 if attempts else 1
            attempt_dir = f"{attempt_number:06}-{uuid.uuid4().hex[:12]}"
            stage_fn(spark, docs, sf_dir).write.parquet(
                f"{root}/{name}/{attempt_dir}", compression="zstd"
            )
            fs.publish_text(f"{root}/{name}/{attempt_dir}", _MADE_FROM, input_id)
        docs = spark.read.parquet(f"{root}/{name}/{attempt_dir}")
        input_id = attempt_dir
        results.append(docs)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the output row count of each stage."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="where each stage's result is stored under its name"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for (name, _), result in zip(
        STAGES, _run_stages(spark, options.data_dir, options.output_dir, options.resume)
    ):
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
