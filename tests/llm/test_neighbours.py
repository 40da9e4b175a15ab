import math

import numpy as np
import pytest

from feelift.llm import queries
from feelift.llm.neighbours import compute_recall, find_nearest_neighbours
from feelift.llm.prefix_forest import SALT_BITS, TREE_SHIFT, LSHForest, TreeRange
from tests.metrics import rows_moved

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "0 AS shard", "0 AS rank")


def brute_force_knn(rows, query_stride: int, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    result = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query][:k]
        result += [
            (int(ids[query]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("recall", [0.95, 1.0])
def test_recall_across_ranges_and_blocks_with_unequal_norms(spark, recall):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, (3000, 1))).tolist()
        )
    )
    df = create_vectors_df(spark, rows)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), 10, recall, rows_per_range=1100
    )
    assert (
        compute_recall(
            result_df,
            spark.createDataFrame(brute_force_knn(rows, 50, 10), NEIGHBOURS_SCHEMA),
        )
        >= recall
    )


def generate_clustered_vectors(num_clusters: int, cluster_size: int) -> np.ndarray:
    """Generate unit vectors where each run of ``cluster_size`` consecutive rows forms a tight cluster."""
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.normal(size=(num_clusters, 32)), cluster_size, axis=0
    ) + rng.normal(0, 0.2, (num_clusters * cluster_size, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_descent_stops_at_longest_prefix_with_enough_entries():
    vectors = generate_clustered_vectors(50, 20)
    forest = LSHForest(1, 1.0, 0)
    keys = forest.vector_keys(vectors)[:, 0]
    query_keys = forest.query_keys(vectors[::37])[:, 0]
    for key, low, high in zip(
        query_keys, *TreeRange(keys, np.arange(1000), vectors).descend(query_keys, 12)
    ):
        suffix_lengths = sorted(int(key ^ other).bit_length() for other in keys)
        assert low <= key <= high and int(high - low).bit_length() == max(
            suffix_lengths[11], SALT_BITS
        )


@pytest.mark.parametrize(
    "floor, recall", [(0.99, 0.95), (0.9, 0.9), (0.4, 0.95), (-0.5, 0.95)]
)
def test_ascent_stops_at_longest_prefixes_meeting_target_recall(floor, recall):
    low, high = LSHForest(8, 1.0, 0).ascent(
        generate_clustered_vectors(1, 1), np.array([floor]), recall
    )
    prefix_lengths = TREE_SHIFT - np.log2(high[0] - low[0] + 1)

    def collision_probability(lengths):
        return 1 - np.prod(1 - (1 - math.acos(floor) / math.pi) ** lengths)

    assert np.ptp(prefix_lengths) <= 1 and collision_probability(
        prefix_lengths + (np.arange(8) == 0)
    ) < recall <= collision_probability(prefix_lengths)


def test_builds_each_tree_once_and_shuffle_scales_linearly_on_clustered_data(spark):
    shuffle_ratios = []
    for num_clusters in (100, 400):
        df = create_vectors_df(
            spark,
            list(enumerate(generate_clustered_vectors(num_clusters, 25).tolist())),
        )
        with rows_moved(spark) as metrics:
            actual = find_nearest_neighbours(
                df, df.filter("vec_id % 20 = 0"), 3, rows_per_range=1250
            ).collect()
        assert len(actual) == 3 * num_clusters * 25 / 20 and all(
            row.query_id // 25 == row.vec_id // 25 for row in actual
        )
        shuffle_ratios.append(metrics["shuffled"] / (num_clusters * 25))
    assert shuffle_ratios[1] < 1.05 * shuffle_ratios[0] and all(
        8 < ratio < 2 * 8 for ratio in shuffle_ratios
    )


def test_recall_holds_when_clusters_span_many_ranges(spark):
    rows = list(enumerate(generate_clustered_vectors(100, 12).tolist()))
    df = create_vectors_df(spark, rows)
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 25 = 0"), 5, rows_per_range=200
    ).collect()
    exact = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(rows, 25, 5)
    }
    assert len(actual) == len(exact) and len(
        exact & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(exact)


def test_recall_holds_when_near_duplicate_is_found_before_other_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # The near-duplicate is found immediately, and runners-up can fill the top k before the other true neighbours.
    groups = np.arange(4500).reshape(300, 15)
    cosines = np.append(0.999, np.linspace(0.85, 0.7, 13))[:, None]
    for query_id, *neighbour_ids in groups:
        vectors[neighbour_ids] = (
            cosines * vectors[query_id]
            + np.sqrt(1 - cosines**2) * vectors[neighbour_ids]
        )
    df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    query_ids = groups[:, 0].tolist()
    actual = find_nearest_neighbours(
        df, df.filter(df.vec_id.isin(query_ids)), 5, rows_per_range=2000
    ).collect()
    rankings = {
        query_id: np.argsort(-vectors @ vectors[query_id]) for query_id in query_ids
    }
    exact = {
        (query_id, vec_id)
        for query_id, ranked in rankings.items()
        for vec_id in ranked[ranked != query_id][:5]
    }
    recall = len(exact & {(row.query_id, row.vec_id) for row in actual}) / len(exact)
    assert recall >= 0.95


def test_searches_in_bounded_blocks_when_a_third_of_rows_are_near_duplicates(spark):
    rng = np.random.default_rng(5)
    rows = list(
        enumerate(
            np.vstack(
                [
                    generate_clustered_vectors(100, 1),
                    0.2 + rng.normal(0, 1e-9, (50, 32)),
                ]
            ).tolist()
        )
    )
    df = create_vectors_df(spark, rows)
    actual = find_nearest_neighbours(
        df, df, 4, recall=1, trees=2, rows_per_range=16
    ).collect()
    assert sorted(actual) == brute_force_knn(rows, 1, 4)


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [2.0, -7.0]),
        (9, [-1.0, 0.0]),
    ]
    invalid = [
        (20, None),
        (21, [0.0, 0.0]),
        (22, [1.0, None]),
        (23, [math.nan, 1.0]),
        (24, [-math.inf, 1.0]),
        (25, []),
    ]
    df = create_vectors_df(
        spark, [*valid, *invalid, valid[1], (None, [9.0, 9.0]), (26, [1.0, 2.0, 3.0])]
    )
    assert sorted(find_nearest_neighbours(df, df, 20).collect()) == brute_force_knn(
        valid, 1, 20
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    rows = [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(500)]
    df = create_vectors_df(spark, rows)
    actual = find_nearest_neighbours(df, df.filter("vec_id % 100 = 0"), 3).collect()
    assert sorted(row[:3] for row in actual) == [
        row[:3] for row in brute_force_knn(rows, 100, 3)
    ]


def test_float64_queries_keep_precision_against_float32_vectors(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.5, -0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>"
    )
    actual = find_nearest_neighbours(
        vectors_df, create_vectors_df(spark, [(0, [0.1, 3.0])]), 2, recall=1, trees=1
    ).collect()
    assert sorted(actual) == [(0, 1, 1, 0.05), (0, 2, 2, 0.05)]


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for vectors_df, queries_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df, 5).collect() == []


def test_nearest_embeddings_query_on_sample_embeddings(spark, sample_dir):
    exact = brute_force_knn(
        queries.read_table(spark, sample_dir, "embeddings").collect(), 20, 20
    )
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    hits = [
        (actual[query_id, vec_id], score)
        for query_id, _, vec_id, score in exact
        if (query_id, vec_id) in actual
    ]
    assert len(actual) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert all(math.isclose(*pair, rel_tol=1e-12) for pair in hits)
