"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split

from feelift.llm.conversations import collect_turns
from feelift.llm.parentheses import BalancedParentheses
from feelift.llm.prefix_trie import PrefixTrie
from tests.llm.corpus import create_conversations_df, to_sorted_tuples, normalize_turns


def reference_trie(rows) -> list[tuple]:
    """Enumerate all prefixes and return each node's statistics, followed by the conversation IDs ending there."""
    conv_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in rows:
        path = tuple(normalize_turns(turns))
        terminal_ids[path] += [] if conv_id is None else [conv_id]
        for depth in range(len(path) + 1):
            conv_ids[path[:depth]].append(conv_id)
            children[path[:depth]].update(
                [path[: depth + 1]] if depth < len(path) else []
            )

    def get_min_conv_id(node):
        return min(
            (conv_id for conv_id in conv_ids[node] if conv_id is not None), default=None
        )

    leaf_counts, saved_tokens, nodes = {}, {}, []
    for node in sorted(conv_ids, key=len, reverse=True):
        num_tokens = len(node[-1][1]) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        saved_tokens[node] = (len(conv_ids[node]) - 1) * num_tokens + sum(
            saved_tokens[child] for child in children[node]
        )
        stats = (
            len(conv_ids[node]),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
            num_tokens,
        )
        nodes.append(
            (
                get_min_conv_id(node),
                len(node),
                get_min_conv_id(node[:-1]) if node else None,
                *stats,
                sorted(terminal_ids[node]),
            )
        )
    return nodes


def collect_trie_nodes(trie: PrefixTrie) -> list[tuple]:
    terminal_ids = defaultdict(list)
    for row in sorted(trie.endings().collect(), key=lambda row: row.ended):
        terminal_ids[row.conv_id, row.depth] += row.ended
    return [
        (*row, terminal_ids[row.conv_id, row.depth]) for row in trie.nodes().collect()
    ]


def generate_random_conversations(count: int) -> list[tuple]:
    rng = random.Random(count)
    turns = [("user", "hi"), ("user", "hé 🙂"), ("assistant", "hi"), ("use", "rhi")]
    conv_ids = rng.sample(range(-count, count), count)
    return [
        (conv_id, rng.choices(turns, [9, 3, 2, 1], k=rng.randrange(8)))
        for conv_id in conv_ids
    ]


@pytest.mark.parametrize(
    "size, opening", [(1, 0.5), (32, 0.5), (700, 0.2), (700, 0.5), (700, 0.95)]
)
def test_find_close_and_leaf_counts_match_stack_based_reference(size, opening):
    rng = random.Random(size)
    bits = [True]
    stack = [0]
    closes = {}
    parents = {}
    while stack:
        if len(parents) < size - 1 and (len(stack) == 1 or rng.random() < opening):
            parents[len(bits)] = stack[-1]
            stack.append(len(bits))
        else:
            closes[stack.pop()] = len(bits)
        bits.append(len(bits) in parents)
    tree = BalancedParentheses(np.array(bits))
    opens = np.flatnonzero(bits)
    assert tree.find_close(opens).tolist() == [closes[i] for i in opens]
    assert tree.find_close(opens[1:], levels_up=1).tolist() == [
        closes[parents[i]] for i in opens[1:]
    ]
    text = "".join("(" if bit else ")" for bit in bits)
    assert tree.leaves_before(np.arange(len(bits))).tolist() == [
        text[: i + 1].count("()") for i in range(len(bits))
    ]


def test_small_trie_matches_expected_nodes(spark):
    system_turn = ("system", "rules")
    user_turn = ("user", "ask")
    other_user_turn = ("user", "so")
    rows = [
        (7, [system_turn, user_turn]),
        (3, [system_turn, user_turn]),
        (5, [system_turn, other_user_turn]),
        (9, [system_turn]),
        (8, []),
    ]
    assert to_sorted_tuples(
        collect_trie_nodes(PrefixTrie(create_conversations_df(spark, rows)))
    ) == [
        (3, 0, None, 5, 1, 2, 18, 0, [8]),
        (3, 1, 3, 4, 2, 2, 18, 5, [9]),
        (3, 2, 3, 2, 0, 1, 3, 3, [3, 7]),
        (5, 2, 3, 1, 0, 1, 0, 2, [5]),
    ]


@pytest.mark.parametrize("turns_per_shard", [1, 23, 100_000])
def test_nodes_match_brute_force_for_any_shard_size(spark, turns_per_shard):
    rows = generate_random_conversations(400)
    trie = PrefixTrie(
        create_conversations_df(spark, rows), turns_per_shard=turns_per_shard
    )
    assert to_sorted_tuples(collect_trie_nodes(trie)) == to_sorted_tuples(
        reference_trie(rows)
    )


def test_skewed_duplicates_are_distributed_across_shards(spark):
    rows = generate_random_conversations(600) + [
        (conv_id, [("user", "a"), ("user", "b")]) for conv_id in range(1000, 1300)
    ]
    trie = PrefixTrie(create_conversations_df(spark, rows), turns_per_shard=40)
    assert (
        trie.endings().filter("depth = 2").agg(F.max(F.size("ended"))).first()[0] <= 21
    )
    assert to_sorted_tuples(collect_trie_nodes(trie)) == to_sorted_tuples(
        reference_trie(rows)
    )


def test_handles_edge_cases_long_conversations_and_empty_input(spark):
    long_conversation = [("user", str(i)) for i in range(900)]
    rows = [
        (1, None),
        (2, [None]),
        (3, [(None, "")]),
        (4, [("", None), ("user", "x" * 10**6)]),
        (None, [("a", "b")]),
    ]
    rows += [
        (5, long_conversation),
        (6, long_conversation[:700]),
        (7, [("a", "c")]),
        (7, [("a", "c")]),
        (2**63 - 1, [("a", "d")]),
    ]
    trie = PrefixTrie(
        create_conversations_df(
            spark, rows, extra=("path", "tokens", "shard", "row_id")
        ),
        turns_per_shard=500,
    )
    assert to_sorted_tuples(collect_trie_nodes(trie)) == to_sorted_tuples(
        reference_trie(rows)
    )
    assert collect_trie_nodes(PrefixTrie(create_conversations_df(spark, []))) == []


def test_saved_tokens_use_custom_token_counter(spark):
    rows = [(conv_id, [("user", "three whole words")]) for conv_id in range(5)]
    trie = PrefixTrie(
        create_conversations_df(spark, rows),
        tokens=lambda text: F.size(split(text, " ")),
    )
    assert [row.saved_tokens for row in trie.nodes().collect()] == [12, 12]


def test_collect_turns_sorts_nulls_first_and_breaks_ties_by_role_and_text(spark):
    rows = [
        (1, 2, "a", "last"),
        (1, 1, "b", "x"),
        (1, 1, "a", "y"),
        (1, 1, "a", "y"),
        (1, None, None, None),
    ]
    df = spark.createDataFrame(
        [*rows, (None, 0, "a", "z")],
        "conv_id long, turn long, role string, text string",
    )
    assert dict(
        collect_turns(df.withColumn("turns", lit(0)).repartition(3)).collect()
    ) == {
        1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x"), ("a", "last")],
        None: [("a", "z")],
    }
