"""The in-memory part of a vector index: balanced centroids and their neighbor graph."""

from dataclasses import dataclass

import numpy as np

SPLIT_ITERATIONS = 8
NEAR_LINKS, FAR_LINKS = 16, 3
NUM_ENTRY_POINTS = 16
# Graph search also expands centroids that exceed the distance ratio by up to this factor, to escape local minima.
SEARCH_SLACK_FACTOR = 1.1
# Work is batched to keep each temporary array to roughly this many elements at most.
MAX_BATCH_ELEMENTS = 2**21


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast, but imprecise for near-identical vectors."""
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0)


def fit_balanced_centroids(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of ``num_clusters`` equal-sized clusters, found by recursively bisecting the sample."""
    if num_clusters == 1:
        return sample.mean(axis=0, keepdims=True)
    split_index = len(sample) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=sample.shape[1])
    for _ in range(SPLIT_ITERATIONS):
        left, right = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, num_clusters // 2, rng),
            fit_balanced_centroids(right, -(-num_clusters // 2), rng),
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A graph with one centroid per posting list. ``links`` holds each centroid's adjacency list."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int = 0) -> "CentroidGraph":
        """Link each centroid to its nearest neighbors, a few random ones, and its successor to ensure connectivity."""
        rng = np.random.default_rng(seed)
        centroids = fit_balanced_centroids(sample, num_lists, rng)
        nearest, _ = _find_nearest_centroids(centroids, centroids, NEAR_LINKS + 1)
        successors = (np.arange(num_lists)[:, None] + 1) % num_lists
        return cls(
            centroids,
            np.hstack(
                [
                    nearest[:, 1:],
                    rng.integers(num_lists, size=(num_lists, FAR_LINKS)),
                    successors,
                ]
            ),
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, boundary_ratio: float
    ) -> list[np.ndarray]:
        """Return each vector's nearest list, then up to ``replicas - 1`` more at most ``boundary_ratio`` times as far."""
        nearest, distances = _find_nearest_centroids(vectors, self.centroids, replicas)
        return [
            list_ids[mask]
            for list_ids, mask in zip(
                nearest, distances <= boundary_ratio * distances[:, :1]
            )
        ]

    def select(
        self, queries: np.ndarray, ratio: float, vector_counts: np.ndarray, needed: int
    ) -> list[np.ndarray]:
        """Return the posting lists to probe for each query: those at most ``ratio`` times as far as the nearest.

        More lists are added, nearest first, until their ``vector_counts`` sum to at least ``needed``.
        """
        entry_points = np.argsort(-vector_counts, kind="stable")[
            : max(NUM_ENTRY_POINTS, needed)
        ]
        selected = []
        for batch in _blocks(queries, self.centroids.size):
            for distances in self._walk(batch, ratio, entry_points):
                visited = np.flatnonzero(distances < np.inf)
                visited = visited[np.argsort(distances[visited], kind="stable")]
                within_ratio = distances[visited] / ratio <= distances[visited[0]]
                selected.append(
                    visited[
                        within_ratio
                        | (
                            np.cumsum(vector_counts[visited]) - vector_counts[visited]
                            < needed
                        )
                    ]
                )
        return selected

    def _walk(
        self, queries: np.ndarray, ratio: float, entry_points: np.ndarray
    ) -> np.ndarray:
        """Search from the entry points and return ``distances[query, list]``, with infinity for unvisited lists."""
        distances = np.full((len(queries), len(self.centroids)), np.inf)
        min_distances = np.full(len(queries), np.inf)
        query_ids = np.repeat(np.arange(len(queries)), len(entry_points))
        list_ids = np.tile(entry_points, len(queries))
        while len(query_ids):
            distances[query_ids, list_ids] = frontier_distances = np.linalg.norm(
                queries[query_ids] - self.centroids[list_ids], axis=1
            )
            np.minimum.at(min_distances, query_ids, frontier_distances)
            should_expand = (
                frontier_distances / ratio
                <= SEARCH_SLACK_FACTOR * min_distances[query_ids]
            )
            candidates = np.unique(
                query_ids[should_expand, None] * len(self.centroids)
                + self.links[list_ids[should_expand]]
            )
            query_ids, list_ids = np.divmod(
                candidates[distances.flat[candidates] == np.inf], len(self.centroids)
            )
        return distances


def _blocks(rows: np.ndarray, elements_per_row: int) -> list[np.ndarray]:
    batch_size = max(MAX_BATCH_ELEMENTS // elements_per_row, 1)
    return np.split(rows, range(batch_size, len(rows), batch_size))


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices = []
    distances = []
    for batch in _blocks(vectors, len(centroids)):
        sq_distances = squared_distances(batch, centroids)
        rows = np.arange(len(batch))[:, None]
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        indices.append(nearest[rows, np.argsort(sq_distances[rows, nearest], axis=1)])
        distances.append(np.sqrt(sq_distances[rows, indices[-1]]))
    return np.vstack(indices), np.vstack(distances)
