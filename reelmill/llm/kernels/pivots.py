"""Exact maximum inner product search over one block of integer vectors, using pivot distances to prune candidates."""

import numpy as np

# Distances are stored as float32, so bounds are relaxed by this tolerance relative to the vector norms.
_DISTANCE_TOLERANCE = 1e-6
_INITIAL_STEP_SIZE = 64
_INT64_INFO = np.iinfo(np.int64)


class PivotTable:
    """Precomputed distances from each vector to a set of pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_pivots: int):
        self._ids, self._vectors = ids, vectors
        points = vectors.astype(np.float64)
        self._squares = np.einsum("ij,ij->i", points, points)
        pivot_indices = []
        distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(num_pivots, len(ids))):
            pivot_indices.append(min_distances.argmax())
            distances.append(_distances(points, points[pivot_indices[-1]]))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = points[pivot_indices]
        self._table = np.array(distances, np.float32)
        self._longest = np.sqrt(self._squares.max())
        self.evaluated = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by inner product, breaking ties by smallest ID.

        Vectors are scored in growing batches, by descending upper bound, until no candidate can enter the top ``k``.
        """
        query_norm = np.linalg.norm(query.astype(np.float64))
        bounds = self._upper_bounds(query, query_norm)
        candidates = np.argsort(-bounds)
        candidates = candidates[self._ids[candidates] != excluded_id]
        ids = scores = np.empty(0, np.int64)
        batch_size = max(k, _INITIAL_STEP_SIZE)
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_scores = self._scores(batch, query, query_norm)
            meets_cutoff = batch_scores >= (
                scores[-1] if len(scores) == k else _INT64_INFO.min
            )
            ids = np.append(ids, self._ids[batch[meets_cutoff]])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            candidates = candidates[bounds[candidates] >= scores[-1]]
            batch_size *= 2
        return ids, scores

    def _upper_bounds(self, query: np.ndarray, query_norm: float) -> np.ndarray:
        """Return an upper bound on each vector's inner product with ``query``.

        Uses ``2 dot(q, x) = |q|^2 + |x|^2 - d(q, x)^2`` and ``d(q, x) >= |d(q, p) - d(x, p)|`` for every pivot ``p``.
        """
        diffs = (
            self._table - _distances(self._pivots, query).astype(np.float32)[:, None]
        )
        max_distance = query_norm + self._longest
        min_distances = np.maximum(
            np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
            - _DISTANCE_TOLERANCE * max_distance,
            0,
        )
        return (query_norm**2 + self._squares - min_distances**2) / 2 + (
            _DISTANCE_TOLERANCE * max_distance
        ) ** 2

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        self.evaluated += len(rows)
        vectors = self._vectors.take(rows, axis=0)
        if query_norm * self._longest < _INT64_INFO.max / 2:
            return np.einsum("ij,j->i", vectors, query)
        return (
            (vectors.astype(object) @ query.astype(object))
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    differences = points - origin
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
