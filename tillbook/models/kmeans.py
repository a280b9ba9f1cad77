"""Deterministic k-means for low-dimensional data.

Spark ML samples its initial centroids per partition, so its clusters depend on the file layout.
Here the centroids are initialised on a fixed grid that aggregates all rows, then refined on the full data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import clamp

MAX_FEATURES = 3

# The grid spans +/-4 standard deviations in steps of 0.25: at most 33 cells per feature.
_GRID_REACH = 4.0
_GRID_STEPS = 4

_RESTARTS = 8
_GRID_ITERATIONS = 50

# Round statistics to this many decimals to hide differences caused by floating-point summation order.
_DECIMALS = 6


def cluster(
    rows: DataFrame, features: Sequence[Column], k: int, tolerance: float = 0.02
) -> Column:
    """Run k-means on the standardised features and return an expression for each row's zero-based cluster ID.

    `rows` is scanned once per iteration, until no centroid moves by more than `tolerance` standard deviations.
    Convergence is guaranteed, because every larger move reduces the within-cluster sum of squares.
    Cluster IDs follow centroid sort order. There are fewer than `k` clusters if the rows are too similar.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(f"the grid is bounded only for up to {MAX_FEATURES} features")
    scaled = _standardise_features(rows, features)
    cell = F.array(
        *(
            F.floor(clamp(feature, -_GRID_REACH, _GRID_REACH) * _GRID_STEPS)
            for feature in scaled
        )
    )
    cell_means, cell_sizes = _group_means(rows, scaled, cell)
    if len(cell_means) == 0:
        return F.lit(0)

    centroids = _best_of_restarts(cell_means, cell_sizes, min(k, len(cell_means)))
    while True:
        previous, (centroids, _) = centroids, _group_means(
            rows, scaled, _nearest_centroid(scaled, centroids)
        )
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() <= tolerance
        ):
            return _nearest_centroid(scaled, np.array(sorted(centroids.tolist())))


def _standardise_features(rows: DataFrame, features: Sequence[Column]) -> list[Column]:
    feature_stats = rows.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = []
    for feature, stats in zip(features, feature_stats):
        mean, stddev = (round(value or 0.0, _DECIMALS) for value in stats)
        scaled.append((feature - mean) / stddev if stddev else F.lit(0.0))
    return scaled


def _group_means(
    rows: DataFrame, features: Sequence[Column], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    mean = F.array(*(F.round(F.avg(feature), _DECIMALS) for feature in features))
    groups = sorted(
        rows.groupBy(group_key)
        .agg(mean.alias("mean"), F.count("*").alias("size"))
        .collect()
    )
    return np.array([row.mean for row in groups]), np.array(
        [row.size for row in groups], dtype=float
    )


def _nearest_centroid(features: Sequence[Column], centroids: np.ndarray) -> Column:
    """Return the nearest centroid's index by minimising |c|^2 / 2 - c.x, which avoids squaring each row's features."""
    scores = F.array(
        *(
            sum(-coord * feature for coord, feature in zip(centroid.tolist(), features))
            + float(centroid @ centroid) / 2
            for centroid in centroids
        )
    )
    return (F.array_position(scores, F.array_min(scores)) - 1).cast("int")


def _best_of_restarts(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means on the grid cells and return the best of several k-means++ restarts with a fixed seed."""
    rng = np.random.default_rng(0)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while (
            len(centroids) < k
            and (costs := weights * sq_distances(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(_GRID_ITERATIONS):
            labels = sq_distances(centroids).argmin(axis=1)
            cluster_masks = [labels == label for label in np.unique(labels)]
            centroids = np.array(
                [
                    np.average(points[mask], axis=0, weights=weights[mask])
                    for mask in cluster_masks
                ]
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda centroids: weights @ sq_distances(centroids).min(axis=1),
    )
