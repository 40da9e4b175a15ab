"""Approximate maximum inner product search using a single LSH forest over all vectors.

Each tree is range-partitioned by key, so a hash prefix spans consecutive ranges. In the descent phase, a query finds
its longest prefix matches in one range per tree. The best matches give a lower bound on its top scores, which sets
how far to shorten the prefixes in the ascent phase. The query is then routed only to the ranges those prefixes cover.
The cost therefore depends on how close the neighbours are, not on the number of queries times the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from feelift.llm.arrays import lists, records, prefix_sums
from feelift.llm.prefix_forest import (
    MAX_TREES,
    SALT_BITS,
    TREE_SHIFT,
    LSHForest,
    TreeRange,
)
from feelift.sources.scratch import stage
from feelift.sources.shipping import ship_library

ROWS_PER_RANGE = 8192
MAX_RANGES = (
    2**19
)  # Caps the sample size and the broadcast range boundaries; past this limit, ranges get larger

_SAMPLES_PER_RANGE = 16
_MATCHES_PER_NEIGHBOUR = (
    4  # Candidates requested from each tree per neighbour during the descent phase
)
_ROUTE_COLUMNS = ("query_id", "low", "high", "floor")
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    trees: int = 8,
    seed: int = 0,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return the top ``k`` vectors found for each query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id. Scores are exact
    double-precision inner products, with ties broken by the smaller id. The number of candidates is unbounded: the
    search ascends until each true neighbour is found with probability ``recall``, so a recall of 1 is exact. Each tree
    shuffles one copy of the vectors, and more trees let the search stop at longer prefixes.

    Identical queries are deduplicated before the search. Among identical vectors only the smallest ids can be
    returned, so only those are indexed. A task holds one range and at most ``rows_per_range`` queries at a time.

    Rows are dropped if their id is null or their vector is null, empty, zero or has a null or non-finite
    component. Duplicate ids keep their greatest vector in array order. Only vectors of the same dimension
    are compared. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1 or not 0 < trees <= MAX_TREES:
        raise ValueError(
            f"need k of at least 1, a recall above 0 and at most 1, and 1 to {MAX_TREES} trees"
        )
    ship_library(vectors.sparkSession)
    search_k = k + 1  # One of the results may be the query itself
    row_num = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    is_single_precision = all(
        dict(df.dtypes)["embedding"] == "array<float>" for df in (vectors, queries)
    )
    dtype = np.dtype("<f4" if is_single_precision else "<f8")
    vectors = (
        _prepare_vectors(vectors, dtype)
        .withColumn("place", row_num)
        .filter(col("place") <= search_k)
        .drop("place")
    )
    vectors = stage(vectors, "vectors")
    all_queries = stage(_prepare_vectors(queries, dtype), "queries")
    unique_queries = stage(
        all_queries.groupBy("embedding").agg(F.min("vec_id").alias("query_id")),
        "distinct-queries",
    )

    index = _ForestIndex(vectors, dtype, trees, seed, rows_per_range)
    neg_inf = lit(-math.inf)
    descent_hits = index.search(
        unique_queries.withColumn("floor", neg_inf), search_k, recall=None
    )
    min_scores = (
        _select_top_k(descent_hits, search_k)
        .filter(col("rank") == search_k)
        .selectExpr("query_id", "score AS floor")
    )
    bounded_queries = unique_queries.join(min_scores, "query_id", "left").withColumn(
        "floor", coalesce("floor", neg_inf)
    )
    top_hits = _select_top_k(
        index.search(bounded_queries, search_k, recall).union(descent_hits), search_k
    )
    id_map = (
        all_queries.withColumnRenamed("vec_id", "asker")
        .join(unique_queries, "embedding")
        .select("asker", "query_id")
    )
    neighbours = top_hits.join(id_map, "query_id").filter("vec_id != asker")
    return _select_top_k(
        neighbours.selectExpr("asker AS query_id", "vec_id", "score"), k
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(*join_keys).join(
        approximate.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits.select(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class _ForestIndex:
    """An LSH forest stored as one row per key range. All searches in a query plan reuse the shuffle that builds it."""

    def __init__(
        self,
        vectors: DataFrame,
        dtype: np.dtype,
        trees: int,
        seed: int,
        rows_per_range: int,
    ) -> None:
        count, max_norm = vectors.agg(F.count("*"), F.max("norm")).first()
        self._forest = LSHForest(trees, max_norm or 1.0, seed)
        self._dtype = dtype
        self._block_size = rows_per_range

        ranges_per_tree = min(count // rows_per_range + 1, MAX_RANGES // trees)
        is_sampled = (
            pmod(
                F.hash("vec_id"),
                lit(count // (_SAMPLES_PER_RANGE * ranges_per_tree) + 1),
            )
            == 0
        )
        sample = (
            self._entries(vectors.filter(is_sampled))
            .select("key")
            .toArrow()["key"]
            .to_numpy()
        )
        sample = np.sort(sample).reshape(trees, -1)
        splits = sample[
            :,
            np.arange(1, ranges_per_tree if sample.size else 0)
            * sample.shape[1]
            // ranges_per_tree,
        ]
        self._first_keys = vectors.sparkSession.sparkContext.broadcast(
            np.union1d(splits, np.arange(trees) << TREE_SHIFT)
        )

        range_starts = self._first_keys
        find_range = arrow_udf(
            lambda keys: pa.array(
                _find_range_index(range_starts.value, keys.to_numpy())
            ),
            "int",
        )
        entries = self._by_range(
            self._entries(vectors).withColumn("range", find_range("key"))
        )
        entry = struct("key", "vec_id", "embedding")
        self._ranges = entries.groupBy("range").agg(
            collect_list(entry).alias("entries")
        )

    def search(self, queries: DataFrame, k: int, recall: float | None) -> DataFrame:
        """Return each query's candidates per range for the ascent phase, or the descent phase if ``recall`` is None."""
        dtype = self._dtype

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entries, routes in zip(batch["entries"], batch["routes"]):
                    yield from _search_block(
                        entries.values, routes.values, dtype, k, descend=recall is None
                    )

        block_id = floor(
            row_number().over(Window.partitionBy("range").orderBy("low", "query_id"))
            / self._block_size
        )
        query_blocks = (
            self._by_range(self._routes(queries, recall))
            .withColumn("block", block_id)
            .groupBy("range", "block")
            .agg(collect_list(struct(*_ROUTE_COLUMNS, "embedding")).alias("routes"))
        )
        joined = query_blocks.join(self._ranges.hint("merge"), "range").select(
            "entries", "routes"
        )
        return joined.mapInArrow(
            search_blocks, "query_id long, vec_id long, score double"
        ).repartition("query_id")

    def _by_range(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(len(self._first_keys.value), "range")

    def _entries(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector and tree, with the vector's salted hash ``key`` in that tree."""
        forest, dtype = self._forest, self._dtype

        @arrow_udf("array<long>")
        def compute_keys(embeddings: pa.Array) -> pa.Array:
            keys = np.empty((len(embeddings), forest.trees), np.int64)
            for rows, matrix in _group_by_dimension(embeddings, dtype).values():
                keys[rows] = forest.vector_keys(matrix)
            return lists(keys.ravel(), np.arange(len(keys) + 1) * forest.trees)

        salt = pmod(xxhash64("vec_id"), lit(2**SALT_BITS))
        return vectors.withColumn("key", explode(compute_keys("embedding"))).withColumn(
            "key", col("key") + salt
        )

    def _routes(self, queries: DataFrame, recall: float | None) -> DataFrame:
        """Return one row per query and ``range`` to probe, with the ``low`` and ``high`` key bounds to search."""
        forest = self._forest
        dtype = self._dtype
        range_starts = self._first_keys

        @arrow_udf("array<struct<low: long, high: long, first: int, last: int>>")
        def compute_prefix_bounds(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            bounds = np.empty((2, len(embeddings), forest.trees), np.int64)
            for rows, matrix in _group_by_dimension(embeddings, dtype).values():
                group_min_scores = min_scores.to_numpy()[rows]
                bounds[:, rows] = (
                    forest.ascent(matrix, group_min_scores, recall)
                    if recall
                    else forest.query_keys(matrix)
                )
            (low, high), (first, last) = bounds.reshape(2, -1), _find_range_index(
                range_starts.value, bounds.reshape(2, -1)
            )
            return lists(
                records(low=low, high=high, first=first, last=last),
                np.arange(len(min_scores) + 1) * forest.trees,
            )

        prefixes = queries.select(
            "*", inline(compute_prefix_bounds("embedding", "floor"))
        )
        return prefixes.withColumn("range", explode(sequence("first", "last")))


def _search_block(
    entries: pa.Array, routes: pa.Array, dtype: np.dtype, k: int, descend: bool
) -> Iterator[pa.RecordBatch]:
    entries_by_dim = _group_by_dimension(entries.field("embedding"), dtype)
    for dim, (query_rows, queries) in _group_by_dimension(
        routes.field("embedding"), dtype
    ).items():
        if dim not in entries_by_dim:
            continue
        entry_rows, vectors = entries_by_dim[dim]
        tree = TreeRange(
            *(entries.field(name).to_numpy()[entry_rows] for name in ("key", "vec_id")),
            vectors,
        )
        query_ids, low, high, min_scores = (
            routes.field(name).to_numpy()[query_rows] for name in _ROUTE_COLUMNS
        )
        if descend:
            low, high = tree.descend(low, _MATCHES_PER_NEIGHBOUR * k)
        if candidates := list(tree.best(queries, low, high, min_scores, k)):
            query_indices, *columns = map(np.concatenate, zip(*candidates))
            yield pa.record_batch(
                [query_ids[query_indices], *columns], _CANDIDATE_SCHEMA
            )


def _find_range_index(range_starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (np.searchsorted(range_starts, keys, "right") - 1).astype(np.int32)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate and keep the top ``k`` per query. Several trees may return the same vector, always with the same score."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.distinct()
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return one valid row per id with its ``norm`` and binary ``embedding``, which Spark copies and compares as one value."""

    @arrow_udf("embedding binary, norm double")
    def pack_embeddings(embeddings: pa.Array) -> pa.Array:
        values = (
            embeddings.flatten().to_numpy().astype(dtype) + 0.0
        )  # Adding 0.0 normalises -0.0 to 0.0
        offsets = prefix_sums(embeddings.value_lengths().to_numpy())
        buffers = [None, pa.py_buffer(offsets * dtype.itemsize), pa.py_buffer(values)]
        data = pa.Array.from_buffers(pa.large_binary(), len(embeddings), buffers).cast(
            pa.binary()
        )
        return records(
            embedding=data,
            norm=np.hypot.reduceat(np.abs(values, dtype=np.float64), offsets[:-1]),
        )

    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        df.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .select("vec_id", pack_embeddings("embedding").alias("packed"))
        .select("vec_id", "packed.*")
    )


def _group_by_dimension(
    embeddings: pa.Array, dtype: np.dtype
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group packed embeddings by dimension, returning the row indices and the matrix of vectors for each."""
    dims = pc.binary_length(embeddings).to_numpy() // dtype.itemsize
    groups = {}
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        values = np.frombuffer(
            embeddings.take(rows).buffers()[2], dtype, len(rows) * dim
        )
        groups[dim] = rows, values.astype(np.float64).reshape(-1, dim)
    return groups
