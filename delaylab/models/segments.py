"""Segment rows with k-means clustering.

K-means is sensitive to initialisation, and MLlib tries only one. This module tries several on a
bounded sample, then refines the best on the full dataset with one aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from delaylab.functions.ratios import divide_or_zero
from delaylab.operators.sampling import SEED
from delaylab.workspace import materialize, collect_aggregates

SEGMENT = "segment"

_N_INIT = 20
_SAMPLE_MAX_ITER = 100


def with_segments(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_segments: int = 5,
    tolerance: float = 0.008,
    sample_rows: int = 10_000,
    max_iter: int = 300,
) -> DataFrame:
    """Add a ``segment`` column, numbered from 1 by ascending mean of the first feature.

    Features must be finite and are scaled by their standard deviation. A row is at most
    ``tolerance`` farther from its segment's mean than from any other. Segments are never empty, so
    fewer than ``n_segments`` are returned if there are too few distinct points. Initialisation uses
    a sample of ``sample_rows`` distinct points.
    """
    profiles = materialize(df, "profiles")
    aggs = {
        name: when(F.min(name) < F.max(name), stddev_samp(name))
        for name in feature_cols
    }
    std_devs = collect_aggregates(profiles, **aggs)
    point = [
        divide_or_zero(col(name), lit(std_devs[name] or 0.0)) for name in feature_cols
    ]
    point_counts = profiles.groupBy(array(*point).alias("point")).count()
    sample = point_counts.orderBy(xxhash64("point")).take(max(sample_rows, n_segments))
    if not sample:
        return profiles.withColumn(SEGMENT, lit(1))

    centres = _init_centres(
        *map(np.array, zip(*sample, strict=True)), min(n_segments, len(sample))
    )
    for _ in range(max_iter):
        means = _update_centres(profiles, point, centres)
        if np.linalg.norm(means - centres, axis=1).max() <= tolerance / 2:
            segment_ids = np.argsort(np.argsort(means[:, 0])) + 1
            return profiles.withColumn(
                SEGMENT,
                lit(segment_ids.tolist())[_nearest_centre(point, centres).place],
            )
        centres = means
    raise ArithmeticError(f"The segments did not settle within {max_iter} steps")


def _nearest_centre(point: Sequence[Column], centres: np.ndarray) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and its index (``place``)."""
    candidates = []
    for index, centre in enumerate(centres.tolist()):
        distance = sum((x - c) * (x - c) for x, c in zip(point, centre, strict=True))
        candidates.append(struct(distance.alias("distance"), lit(index).alias("place")))
    return array_min(array(*candidates))


def _update_centres(
    df: DataFrame, point: Sequence[Column], centres: np.ndarray
) -> np.ndarray:
    """Compute cluster means, reseeding empty clusters with the point farthest from its centre."""
    assigned = df.select(
        array(*point).alias("point"), _nearest_centre(point, centres).alias("to")
    )
    cluster_stats = assigned.groupBy("to.place").agg(
        array(*[avg(col("point")[axis]) for axis in range(len(point))]).alias("mean"),
        F.max(struct("to.distance", "point")).alias("farthest"),
    )
    clusters = {cluster.place: cluster for cluster in cluster_stats.collect()}
    farthest = max(cluster.farthest for cluster in clusters.values()).point
    return np.array(
        [clusters[i].mean if i in clusters else farthest for i in range(len(centres))]
    )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, n_centres: int
) -> np.ndarray:
    """Return the lowest-inertia centres of several k-means++ runs on distinct, weighted points."""
    rng = np.random.default_rng(SEED)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, [axis]] - centres[:, axis]) ** 2
            for axis in range(points.shape[1])
        )

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(points, 1)
        while len(centres) < n_centres:
            costs = weights * sq_distances(centres).min(axis=1)
            centres = np.vstack((centres, rng.choice(points, p=costs / costs.sum())))
        for _ in range(_SAMPLE_MAX_ITER):
            membership = weights * (
                sq_distances(centres).argmin(axis=1) == np.arange(n_centres)[:, None]
            )
            sizes = membership.sum(axis=1, keepdims=True)
            if not sizes.all() or np.allclose(
                means := membership @ points / sizes, centres
            ):
                break
            centres = means
        return centres

    return min(
        (run_kmeans() for _ in range(_N_INIT)),
        key=lambda c: weights @ sq_distances(c).min(axis=1),
    )
