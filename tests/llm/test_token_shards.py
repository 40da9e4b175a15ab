import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash

from feelift.llm import queries
from feelift.llm.feistel import FeistelPermutation
from feelift.llm.token_shards import read_sequences, write_training_shards
from feelift.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    reference_token_ids,
    prose,
)


def write(df, output_dir: Path, **options):
    return sorted(
        write_training_shards(
            df, Vocabulary.from_file(), str(output_dir), 32, 50, **options
        ).collect()
    )


def read_token_stream(output_dir: Path, sequences) -> list[int]:
    stored_sequences = list(read_sequences(str(output_dir)))
    ordered_rows = sorted(sequences, key=lambda row: row.sequence)
    return [
        token
        for row in ordered_rows
        for token in stored_sequences[row.slot][: row.n_tokens].tolist()
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, key=5)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.inverse(slots).tolist()


def test_permutation_shuffles_by_key_and_supports_large_domains():
    first, second = (
        FeistelPermutation(10_000, key).forward(np.arange(10_000)) for key in (1, 2)
    )
    for a, b in [(first, second), (first, np.arange(10_000)), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.05
    large_permutation = FeistelPermutation(10**15, "run")
    indices = np.array([0, 12345, 10**15 - 1])
    assert (
        large_permutation.inverse(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(IndexError):
        large_permutation.forward(np.array([10**15]))


def test_shard_files_depend_on_key_but_not_input_order_or_partitioning(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id, doc_id % 50)) for doc_id in range(200) if doc_id % 17
    ]
    ordered_df = spark.createDataFrame(rows, "doc_id long, text string")
    sequences = write(ordered_df, tmp_path / "a")
    write(documents(spark, rows[::-1], 5), tmp_path / "b")
    write(ordered_df, tmp_path / "c", key=1)
    a, b, c = (
        [file.read_bytes() for file in sorted((tmp_path / name).glob("*.bin"))]
        for name in "abc"
    )
    assert (
        a == b != c and len(a) > 3 and {len(data) for data in a[:-1]} == {50 * 32 * 2}
    )
    assert read_token_stream(tmp_path / "a", sequences) == [
        token for _, text in rows for token in reference_token_ids(text)
    ]
    assert all(
        zlib.crc32(a[row.shard][row.byte_offset :][:64]) == row.ids_crc32
        for row in sequences
    )

    all_sequences = [ids.tolist() for ids in read_sequences(str(tmp_path / "a"))]
    for slot in (1, 50, 123, len(sequences), len(sequences) + 70):
        assert [
            ids.tolist() for ids in read_sequences(str(tmp_path / "a"), slot)
        ] == all_sequences[slot:]


def test_edge_cases_and_long_text_round_trip(spark, tmp_path):
    rows = [(1, prose(1, 20_000)), *EDGE_CASE_DOCUMENTS]
    output_dir = tmp_path / "with space"
    stream = read_token_stream(
        output_dir,
        write(documents(spark, rows, extra=("ids", "run", "start")), output_dir),
    )
    index_rows = spark.read.parquet(str(output_dir / "documents")).collect()
    actual = [
        (row.doc_id, stream[row.start : row.start + row.length]) for row in index_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    )


def test_null_and_duplicate_ids_are_ordered_deterministically(spark, tmp_path):
    consecutive_rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 7))
        for doc_id in [-2, -1, *range(1, 40), *range(50, 70)]
    ]
    null_id_rows = [(None, prose(seed, 6)) for seed in (100, 101)]
    hot_key_rows = [(20, prose(seed % 25, 4)) for seed in range(30)]
    rows = [
        *consecutive_rows[:2],
        null_id_rows[0],
        *consecutive_rows[2:],
        *hot_key_rows,
        *consecutive_rows[5:9],
        null_id_rows[1],
    ]

    def get_sort_key(row: tuple) -> tuple:
        digest = xxhash.xxh64_digest(
            np.array(reference_token_ids(row[1]), "<u2"), seed=42
        )
        return row[0] is not None, row[0] or 0, int.from_bytes(digest, signed=True)

    expected = [
        token
        for _, text in sorted(rows, key=get_sort_key)
        for token in reference_token_ids(text)
    ]
    ordered_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for name, df in {
        "in order": ordered_df,
        "scattered": documents(spark, rows[::-1], 5),
    }.items():
        assert (
            read_token_stream(tmp_path / name, write(df, tmp_path / name)) == expected
        )


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert (
        write(documents(spark, []), tmp_path)
        == []
        == list(read_sequences(str(tmp_path)))
    )
    with pytest.raises(FileExistsError):
        write(documents(spark, []), tmp_path)


def test_training_shards_query_round_trips_sample_corpus(
    spark, sample_dir, sample_documents, tmp_path
):
    sequences = queries.training_shards(spark, sample_dir, str(tmp_path)).collect()
    expected = [
        token
        for _, text in sorted(sample_documents)
        for token in reference_token_ids(text)
    ]
    assert read_token_stream(tmp_path, sequences) == expected
