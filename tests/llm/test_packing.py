import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest

from feelift.llm import queries
from feelift.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from feelift.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    pack_in_groups,
)
from feelift.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    reference_token_ids,
    prose,
)
from tests.metrics import rows_moved


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(rooms)
    placements = [
        (*rooms[:i], free - items[0], *rooms[i + 1 :])
        for i, free in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


def count_item_sizes(patterns) -> Counter:
    return Counter(
        size
        for contents, n_bins in patterns
        for size, count in contents
        for _ in range(count * n_bins)
    )


def get_bin_loads(patterns) -> list[int]:
    return sorted(
        sum(size * count for size, count in contents)
        for contents, n_bins in patterns
        for _ in range(n_bins)
    )


def assert_contiguous_packing(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_fixed_bin = random.Random(1), set()
    for _ in range(1500):
        items = [
            rng.randint(rng.choice([1, 6, 8]), rng.choice([13, 16, 30]))
            for _ in range(rng.randint(1, 9))
        ]
        fixed, remainder = reduce_by_dominance(Counter(items), 30)
        assert (
            count_item_sizes(fixed) + Counter(remainder) == Counter(items)
            and max(get_bin_loads(fixed), default=0) <= 30
        )
        remaining_items = tuple(sorted(Counter(remainder).elements(), reverse=True))
        assert len(get_bin_loads(fixed)) + fewest_bins(
            remaining_items, 30
        ) == fewest_bins(tuple(sorted(items, reverse=True)), 30)
        items_per_fixed_bin |= {
            sum(count for _, count in contents) for contents, _ in fixed
        }
    assert items_per_fixed_bin == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        items, loads = (
            rng.choices(rng.sample(range(1, 51), 8), k=rng.randrange(120)),
            [],
        )
        for item in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + item <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        patterns = best_fit_decreasing(Counter(items), 50)
        assert get_bin_loads(patterns) == sorted(loads) and count_item_sizes(
            patterns
        ) == Counter(items)


def test_plan_size_stays_bounded_for_huge_chunk_counts():
    histogram = {length: 10**12 // (length + 30) ** 2 for length in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    assert sum(len(contents) for contents, _ in patterns) < 20_000
    assert sum(
        count * n_bins for contents, n_bins in patterns for _, count in contents
    ) == sum(histogram.values())


def test_documents_round_trip_through_packed_sequences(spark):
    rows = (
        [(doc_id, prose(doc_id, doc_id % 45)) for doc_id in range(150)]
        + [(500, prose(0, 20_000))]
        + EDGE_CASE_DOCUMENTS
    )
    df = documents(spark, rows, extra=("length", "piece", "token_ids"))
    packed_df = pack_chunks(chunk_documents(df, Vocabulary.from_file(), 64), 64)
    chunks = packed_df.collect()
    assert_contiguous_packing(chunks, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(text)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected.append(
                (doc_id, chunk_index, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in chunks
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 1 + id % 40, 7) AS length",
        "'x' AS rank",
        "'y' AS offset",
    )
    first, second = (
        sorted(pack_chunks(chunks_df.repartition(partitions), 40).collect())
        for partitions in (1, 7)
    )
    assert first == second and {row.rank for row in first} == {"x"}
    assert_contiguous_packing(first, 40)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), Vocabulary.from_file(), 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )


def test_packed_pieces_query_on_sample_corpus(spark, sample_dir, sample_documents):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in sample_documents
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids_by_doc[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == (
        total_tokens := sum(map(len, ids_by_doc.values()))
    )
    assert assert_contiguous_packing(chunks, 2048) <= 1.01 * total_tokens / 2048


def test_pack_in_groups_shuffles_token_ids_once_and_keeps_sequences_contiguous(spark):
    rows = [(doc_id, prose(doc_id, doc_id * 7 % 900)) for doc_id in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    chunks_df = chunk_documents(df, Vocabulary.from_file(), 1024, compact=True)
    with rows_moved(spark) as metrics:
        packed = pack_in_groups(chunks_df, 1024, tokens_per_group=200_000).collect()
    total_tokens = sum(row.length for row in packed)
    assert metrics["shuffled_bytes"] < 1.2 * 2 * total_tokens

    sequences = [
        list(chunks) for _, chunks in groupby(packed, lambda row: row.sequence_id)
    ]
    assert (
        len(sequences)
        == len({row.sequence_id for row in packed})
        <= 1.03 * total_tokens / 1024
    )
    for chunks in sequences:
        *offsets, end = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets and end <= 1024
    ids_by_doc = defaultdict(list)
    for row in sorted(packed):
        chunk_token_ids = np.frombuffer(row.token_ids, "<u2")
        assert row.ids_crc32 == zlib.crc32(chunk_token_ids.astype("<u4"))
        ids_by_doc[row.doc_id] += chunk_token_ids.tolist()
    assert ids_by_doc == {doc_id: reference_token_ids(text) for doc_id, text in rows}
