"""Exact nearest-centroid search that prunes centroids using Ptolemy's inequality.

For any points x, c, p and q in a Euclidean space, |xc| |pq| >= |xp| |cq| - |xq| |cp|. With p and q drawn from a
few fixed pivots, a point's precomputed pivot distances give a lower bound on its distance to any centroid.
Points and centroids have integer components, so the squared distances that determine the result are exact.
"""

from itertools import permutations
from typing import NamedTuple

import numpy as np

# Bounds are computed in float32, with a relative error of at most 2^-24 per operation. Each of the two products
# is scaled in the conservative direction by this tolerance, which far exceeds the accumulated error.
ROUNDING_TOLERANCE = 2.0**-18


class NearestCentroids(NamedTuple):
    cluster: np.ndarray
    distance: np.ndarray
    exact_checks: int


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the corresponding row of `others`, or to a single point."""
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)


def select_farthest_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct candidates by farthest-first traversal."""
    selected = [0]
    min_distances = squared_distances(candidates, candidates[0])
    while len(selected) < count and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, squared_distances(candidates, candidates[selected[-1]])
        )
    return candidates[selected]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per point and one column per pivot."""
    return np.sqrt(
        np.stack([squared_distances(points, pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


class CentroidSearch:
    """Nearest-centroid search for points with precomputed distances to `pivots`, which must be distinct."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        centroid_pivot_dists = pivot_distances(centroids, pivots)
        inter_pivot_dists = pivot_distances(pivots, pivots)
        pivot_pairs = list(permutations(range(len(pivots)), 2))
        # Each pivot pair's bound is linear in a point's pivot distances, so store it as a (pivots, centroids) matrix.
        self._weights = np.zeros(
            (len(pivot_pairs), len(pivots), len(centroids)), np.float32
        )
        for weights, (p, q) in zip(self._weights, pivot_pairs):
            weights[p] = (
                centroid_pivot_dists[:, q]
                / inter_pivot_dists[p, q]
                * (1 - ROUNDING_TOLERANCE)
            )
            weights[q] = (
                -centroid_pivot_dists[:, p]
                / inter_pivot_dists[p, q]
                * (1 + ROUNDING_TOLERANCE)
            )

    def lower_bounds(self, point_pivot_dists: np.ndarray) -> np.ndarray:
        """Return an integer lower bound on the squared distance between each point and each centroid."""
        bounds = np.zeros((len(point_pivot_dists), len(self.centroids)), np.float32)
        for weights in self._weights:
            np.maximum(bounds, point_pivot_dists @ weights, out=bounds)
        return np.square(bounds, dtype=np.float64).astype(np.int64)

    def nearest(
        self, points: np.ndarray, point_pivot_dists: np.ndarray
    ) -> NearestCentroids:
        """Return each point's nearest centroid and its squared distance, breaking ties by lowest centroid index.

        The centroid with the smallest lower bound is evaluated first. Any other centroid is pruned if its bound
        exceeds the best distance found so far.
        """
        bounds = self.lower_bounds(point_pivot_dists)
        initial_cluster = bounds.argmin(axis=1)
        cluster = initial_cluster.copy()
        best_dists = squared_distances(points, self.centroids[initial_cluster])
        exact_checks = len(points)
        for centroid_id, centroid in enumerate(self.centroids):
            candidates = np.flatnonzero(
                (bounds[:, centroid_id] <= best_dists)
                & (initial_cluster != centroid_id)
            )
            dists = squared_distances(points[candidates], centroid)
            current_best = best_dists[candidates]
            is_better = (dists < current_best) | (
                (dists == current_best) & (centroid_id < cluster[candidates])
            )
            cluster[candidates[is_better]], best_dists[candidates[is_better]] = (
                centroid_id,
                dists[is_better],
            )
            exact_checks += len(candidates)
        return NearestCentroids(cluster, best_dists, exact_checks)
