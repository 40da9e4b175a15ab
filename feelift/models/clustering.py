"""Cluster vendors with similar economics into candidate target groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from feelift.functions.decimals import decimal_sum, safe_divide
from feelift.operators.joins import join_group_summary
from feelift.sources.scratch import materialize
from feelift.terms import COMPLETED_STATUS

PROFILE_FEATURES = {
    "avg_basket": "gfv_local",
    "avg_commission": "commission_local",
    "avg_minimum": "dps_minimum_order_value_local",
}

# The initialization grid has 41 bins per feature: fine near the mean, coarse out to 70 standard deviations.
_GRID_STEP = 0.25
_GRID_RADIUS = 20

_NUM_RESTARTS = 40
_MAX_PASSES = 100
_CONVERGENCE_FRACTION = 0.998


def cluster_vendors(
    session_orders: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each vendor's mean basket value, commission and minimum order value, and its k-means segment.

    Features are standardized within each entity so that segments are comparable across currencies.
    """
    mean_exprs = (
        safe_divide(decimal_sum(col), count(col)).cast("double").alias(name)
        for name, col in PROFILE_FEATURES.items()
    )
    vendors = materialize(
        session_orders.filter(
            (F.col("delivery_status") == COMPLETED_STATUS) & isnotnull("vendor_id")
        )
        .groupBy("entity_id", "vendor_id")
        .agg(*mean_exprs)
    )
    entity_stats = vendors.groupBy("entity_id").agg(
        *(avg(name).alias(f"{name}_mean") for name in PROFILE_FEATURES),
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(f"{name}_spread")
            for name in PROFILE_FEATURES
        ),
    )
    z_scores = {
        f"{name}_z": expr(
            f"zeroifnull(try_divide({name} - {name}_mean, {name}_spread))"
        )
        for name in PROFILE_FEATURES
    }
    points = (
        join_group_summary(vendors, entity_stats, ["entity_id"])
        .withColumns(z_scores)
        .select(*vendors.columns, *z_scores)
    )
    points = materialize(points)
    return points.select(
        *vendors.columns,
        k_means(points, list(z_scores), num_segments, seed).alias("segment"),
    )


def k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> Column:
    """Run k-means on standardized, low-dimensional points and return the cluster assignment expression.

    With outliers, a single initialization often converges to a poor local optimum. Multiple restarts
    are therefore run on a fixed-size grid summary, and only the best is refined on the full dataset.
    """
    agg_exprs = [count("*"), *map(avg, feature_cols)]
    bins = (F.round(asinh(col) / _GRID_STEP) for col in feature_cols)
    cell = array(
        *(
            greatest(least(bin_index, lit(_GRID_RADIUS)), lit(-_GRID_RADIUS))
            for bin_index in bins
        )
    )
    cells = np.array(
        [row[1:] for row in sorted(points.groupBy(cell).agg(*agg_exprs).collect())]
    )
    if len(cells) == 0:
        return lit(0)

    centroids = _init_centroids(
        cells[:, 1:], cells[:, 0], k, np.random.default_rng(seed)
    )
    cluster = lit(-1)
    for _ in range(_MAX_PASSES):
        prev_cluster = cluster
        cluster = _nearest_centroid(
            _add_missing_centroids(centroids, points, feature_cols, k), feature_cols
        )["cluster"]
        summary = np.array(
            sorted(
                points.groupBy(cluster)
                .agg(count_if(cluster == prev_cluster), *agg_exprs)
                .collect()
            )
        )
        unchanged_counts = summary[:, 1]
        cluster_sizes = summary[:, 2]
        if (
            unchanged_counts.all()
            and unchanged_counts.sum() >= _CONVERGENCE_FRACTION * cluster_sizes.sum()
        ):
            return prev_cluster
        centroids = summary[:, 3:]
    raise RuntimeError(f"k-means did not settle in {_MAX_PASSES} passes")


def _nearest_centroid(centroids: np.ndarray, feature_cols: Sequence[str]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` index."""

    def build_distance_sql(index: int, centroid: np.ndarray) -> str:
        squared_diffs = (
            f"pow({col} - ({value:.17e}), 2)"
            for col, value in zip(feature_cols, centroid)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {index} AS cluster)"

    return array_min(
        array(
            *(
                expr(build_distance_sql(index, centroid))
                for index, centroid in enumerate(centroids)
            )
        )
    )


def _add_missing_centroids(
    centroids: np.ndarray, points: DataFrame, feature_cols: Sequence[str], k: int
) -> np.ndarray:
    """Add the farthest point as a centroid until there are ``k`` centroids or every point coincides with one."""
    while len(centroids) < k:
        farthest = F.max(
            struct(
                _nearest_centroid(centroids, feature_cols)["distance"], *feature_cols
            )
        )
        distance, *point = points.agg(farthest).first()[0]
        if distance < 1e-24:
            break
        centroids = np.vstack([centroids, point])
    return centroids


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return initial centroids from the best of several weighted k-means++ runs on the grid cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        seed_indices, sampling_weights = [], weights
        while len(seed_indices) < k and sampling_weights.sum() > 0:
            seed_indices.append(
                rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(cells[seed_indices]).min(
                axis=1
            )
        centroids = cells[seed_indices]
        for _ in range(_MAX_PASSES):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            prev_centroids = centroids
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    return min(
        (fit_once() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
