import struct
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
import xxhash

from feelift.llm import queries
from feelift.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, to_sorted_tuples


def ring_position(*values: int) -> int:
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(struct.pack("<q", value), digest)
    return digest >> 2


def get_shard_loads(rows) -> Counter:
    loads = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in loads for slot in range(loads[shard])
    }
    return loads


def test_keys_skip_only_full_shards_on_hash_ring(spark):
    rows = assign_shards(
        spark.range(10_000).toDF("doc_id"), 5, slack=0.05, virtual_nodes=6
    ).collect()
    ring = sorted(
        (ring_position(shard, node), shard) for shard in range(5) for node in range(6)
    )
    loads = get_shard_loads(rows)
    assert max(loads.values()) == 2100 and len(rows) == 10_000
    for row in rows:
        start = bisect_left(ring, (ring_position(row.doc_id),))
        probe_order = [shard for _, shard in ring[start:] + ring[:start]]
        skipped_shards = probe_order[: probe_order.index(row.shard)]
        assert all(
            loads[shard] == 2100 for shard in skipped_shards
        ) and row.overflowed == bool(skipped_shards)


def test_adding_a_shard_reassigns_close_to_minimum_rows(spark):
    eight_shards, nine_shards = (
        sorted(assign_shards(spark.range(9001).toDF("doc_id"), num_shards).collect())
        for num_shards in (8, 9)
    )
    assert set(get_shard_loads(eight_shards).values()) == {1125, 1126} and set(
        get_shard_loads(nine_shards).values()
    ) == {1000, 1001}
    assert (
        sum(
            before.shard != after.shard
            for before, after in zip(eight_shards, nine_shards)
        )
        < 1.5 * 1000
    )


def test_adding_rows_reassigns_few_existing_rows(spark):
    original, extended = (
        sorted(assign_shards(spark.range(num_rows).toDF("doc_id"), 4).collect())
        for num_rows in (9000, 9300)
    )
    assert (
        sum(before.shard != after.shard for before, after in zip(original, extended))
        < 60
    )


def test_shards_stay_balanced_with_hot_key_and_edge_cases_for_any_partitioning(spark):
    rows = [(7, f"copy {i}") for i in range(60)] + EDGE_CASE_DOCUMENTS
    extra_columns = ("shard", "position", "row", "priority", "start")
    first, second = (
        assign_shards(
            documents(spark, rows, num_partitions, extra_columns), 3
        ).collect()
        for num_partitions in (1, 5)
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)
    assert set(get_shard_loads(first).values()) == {23} and to_sorted_tuples(
        row[:2] for row in first
    ) == to_sorted_tuples(rows)
    assert {(row.position, row.row, row.priority, row.start) for row in first} == {
        ("other",) * 4
    }


def test_handles_fewer_rows_than_shards_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    assert get_shard_loads(
        assign_shards(documents(spark, [(1, "a"), (2, "b")]), 4).collect()
    ) == {0: 1, 1: 1}
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_shard_assignment_query_balances_sample_corpus(
    spark, sample_dir, sample_documents
):
    rows = queries.shard_assignment(spark, sample_dir).collect()
    loads = get_shard_loads(rows)
    assert (
        sorted(loads) == list(range(8))
        and max(loads.values()) - min(loads.values()) <= 1
    )
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 1 for doc_id, text in sample_documents
    }


def test_shard_assignment_query_matches_sequential_reference(
    spark, sample_dir, sample_documents
):
    def get_priority(row: tuple) -> int:
        row_json = '{"doc_id":%d,"size":%d,"text_crc32":%d}' % row
        return int.from_bytes(xxhash.xxh64_digest(row_json.encode(), 42), signed=True)

    rows = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_documents
    ]
    capacities = [len(rows) // 8 + (shard < len(rows) % 8) for shard in range(8)]
    unassigned = sorted(rows, key=get_priority)
    loads = Counter()
    expected = []
    while unassigned:
        ring = sorted(
            (ring_position(s, node), s)
            for s in range(8)
            if loads[s] < capacities[s]
            for node in range(256)
        )
        queue = unassigned
        unassigned = []
        overflowed = bool(expected)
        for row in queue:
            _, shard = ring[bisect_left(ring, (ring_position(row[0]),)) % len(ring)]
            if loads[shard] < capacities[shard]:
                expected.append((*row, "rows", shard, loads[shard], None, overflowed))
                loads[shard] += 1
            else:
                unassigned.append(row)
    assert sorted(queries.shard_assignment(spark, sample_dir).collect()) == sorted(
        expected
    )
