"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10
# Standard deviations by which a cluster's best vectors are expected to outscore its centroid.
_EXPLORATION_FACTOR = 3.0


@dataclass
class _Node:
    """An internal node's clusters. Each child is a node index, or ``~leaf_id`` for a leaf."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[int]


class KMeansTree:
    """Recursively splits a sample ``branching`` ways into leaves of up to ``leaf_size`` vectors."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int) -> None:
        self.leaf_count = 0
        self._nodes: list[_Node] = []
        rng = np.random.default_rng(0)
        pending = {0: sample}
        while pending:
            vectors = pending.pop(len(self._nodes))
            num_clusters = min(branching, -(-2 * len(vectors) // leaf_size))
            centroids = _fit_kmeans(vectors, num_clusters, rng)
            labels = _assign_clusters(vectors, centroids)
            node = _Node(centroids, np.zeros(len(centroids)), [])
            self._nodes.append(node)
            for label, centroid in enumerate(centroids):
                members = vectors[labels == label]
                if len(members):
                    node.spreads[label] = np.sqrt(np.mean((members - centroid) ** 2))
                if leaf_size < len(members) < len(vectors):
                    node.children.append(len(self._nodes) + len(pending))
                    pending[node.children[-1]] = members
                else:
                    node.children.append(~self.leaf_count)
                    self.leaf_count += 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node_id, rows = stack.pop()
            if node_id < 0:
                leaf_ids[rows] = ~node_id
            elif len(rows):
                node = self._nodes[node_id]
                labels = _assign_clusters(vectors[rows], node.centres)
                stack += [
                    (child, rows[labels == label])
                    for label, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, prioritising clusters by their estimated best inner product."""
        exploration_weight = _EXPLORATION_FACTOR * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node_id = heapq.heappop(queue)
            if node_id < 0:
                yield ~node_id
                continue
            node = self._nodes[node_id]
            scores = node.centres @ query + exploration_weight * node.spreads
            for entry in zip((-scores).tolist(), node.children):
                heapq.heappush(queue, entry)


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids using Lloyd's algorithm with k-means++ seeding."""
    seeds = [vectors[rng.integers(len(vectors))]]
    distances = np.full(len(vectors), np.inf)
    while len(seeds) < num_clusters:
        distances = np.minimum(distances, ((vectors - seeds[-1]) ** 2).sum(axis=1))
        if not 0 < distances.sum() < np.inf:
            break
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _assign_clusters(vectors, centroids)
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)
