"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2014)."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 12


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``num_clusters`` centroids. Empty clusters, such as those caused by duplicate points, are dropped."""
    centroids = rng.choice(points, num_clusters, replace=False)
    for _ in range(_ITERATIONS):
        assignments = _distances(points, centroids).argmin(axis=1)
        centroids = np.stack(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored in breadth-first order. The children of node i are ``range(children[i], children[i + 1])``."""

    centres: np.ndarray
    children: list[int]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: int, seed: int = 0
    ) -> KMeansTree:
        """Recursively cluster non-empty ``points`` until each leaf has at most ``leaf_points`` distinct points."""
        rng = np.random.default_rng(seed)
        points = np.unique(points, axis=0)
        centroids = [points.mean(axis=0)]
        child_offsets = [1]
        queue = deque([points])
        while queue:
            node_points = queue.popleft()
            if len(node_points) > leaf_points:
                child_centroids = _k_means(
                    node_points,
                    min(
                        branching,
                        -(-2 * len(node_points) // leaf_points),
                        len(node_points),
                    ),
                    rng,
                )
                assignments = _distances(node_points, child_centroids).argmin(axis=1)
                if assignments.min() < assignments.max():
                    centroids.extend(child_centroids)
                    queue.extend(
                        node_points[assignments == child]
                        for child in range(len(child_centroids))
                    )
            child_offsets.append(len(centroids))
        return cls(np.stack(centroids), child_offsets)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, point_indices = stack.pop()
            start, end = self.children[node : node + 2]
            if start < end:
                assignments = start + _distances(
                    points[point_indices], self.centres[start:end]
                ).argmin(axis=1)
                leaves[point_indices] = assignments
                stack.extend(
                    (child, point_indices[assignments == child])
                    for child in np.unique(assignments).tolist()
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue keyed on centroid distance.

        The query's own leaf is always yielded first, since it contains any exact duplicates of the query.
        """
        query_leaf = int(self.leaves_of(query[None])[0])
        heap = [(0.0, 0)]
        yield query_leaf
        while heap:
            _, node = heapq.heappop(heap)
            start, end = self.children[node : node + 2]
            if start < end:
                for entry in zip(
                    _distances(query, self.centres[start:end]).tolist(),
                    range(start, end),
                ):
                    heapq.heappush(heap, entry)
            elif node != query_leaf:
                yield node
