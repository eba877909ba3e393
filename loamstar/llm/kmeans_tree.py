"""A hierarchical k-means tree with best-bin-first traversal, based on Muja and Lowe (2009)."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loamstar.llm.arrays import changes, find_runs

_LLOYD_ITERATIONS = 12


class KMeansTree(NamedTuple):
    """A tree stored in breadth-first order. The children of node ``i`` are ``range(children[i], children[i + 1])``.

    ``spread`` is the root mean square of the per-dimension standard deviations of a node's points.
    """

    centroids: np.ndarray
    spread: np.ndarray
    children: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.children[node : node + 2]
            leaves[rows] = node
            if start < end:
                nearest = _nearest_centroid(vectors[rows], self.centroids[start:end])
                stack += [
                    (start + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-bin-first order, using one priority queue for the unexplored branches of all levels.

        A branch's score is the query's inner product with its centroid, plus two standard deviations.
        """
        query = query / np.abs(query).max()
        margin = 2 * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.children[node]
            end = self.children[node + 1]
            if start == end:
                yield node
                continue
            scores = self.centroids[start:end] @ query + margin * self.spread[start:end]
            for entry in zip((-scores).tolist(), range(start, end)):
                heapq.heappush(queue, entry)


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the row indices of each non-empty cluster."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _nearest_centroid(points, centroids)
        order = nearest.argsort(kind="stable")
        clusters = np.split(order, find_runs(changes(nearest[order]))[0][1:])
        centroids = np.array([points[rows].mean(axis=0) for rows in clusters])
    return clusters


def fit_kmeans_tree(
    sample: np.ndarray, branching_factor: int, max_leaf_size: int, seed: int = 0
) -> KMeansTree:
    """Split the sample with k-means until each leaf has at most ``max_leaf_size`` points or only identical points."""
    rng = np.random.default_rng(seed)
    nodes = [np.arange(len(sample))]
    centroids = []
    spread = []
    children = [1]
    for rows in nodes:
        points = sample[rows]
        centroids.append(points.mean(axis=0))
        spread.append(math.sqrt(points.var(axis=0).mean()))
        num_clusters = min(branching_factor, math.ceil(len(rows) / max_leaf_size))
        if num_clusters > 1 and len(clusters := _kmeans(points, num_clusters, rng)) > 1:
            nodes += [rows[cluster] for cluster in clusters]
        children.append(len(nodes))
    return KMeansTree(np.array(centroids), np.array(spread), np.array(children))
