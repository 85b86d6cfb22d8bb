"""A summary of the dataset as a few hundred weighted points, used to initialise k-means.

This follows "Scalable K-Means++" (Bahmani et al., 2012): a few passes oversample points far from those
already sampled, one pass computes their weights, and k-means++ then runs on that small set.
"""

import math
from dataclasses import dataclass

import numpy as np

from reelmill.learning.kmeans.lloyd import evaluate
from reelmill.learning.kmeans.point_set import PointSet

POINTS_PER_CENTRE = 30

_SAMPLING_ROUNDS = 3


@dataclass(frozen=True)
class Sketch:
    """Representative points ``means``, with ``weights`` counting the points that each one summarises."""

    means: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, points: PointSet, k: int) -> "Sketch":
        """Build a sketch sized for ``k`` centres. It has at least ``k`` entries, given enough distinct points."""
        sampled = np.empty((0, points.dimensions))
        n_rounds = 0
        while n_rounds < _SAMPLING_ROUNDS or len(sampled) < k:
            new_points = points.draw(
                k * POINTS_PER_CENTRE // _SAMPLING_ROUNDS, sampled, n_rounds
            )
            if not len(new_points):
                break
            sampled = np.vstack([sampled, new_points])
            n_rounds = n_rounds + 1
        clustering = evaluate(points, sampled)
        # Averaging duplicates of one point would introduce rounding error.
        return cls(
            np.where(clustering.costs[:, None] > 0, clustering.means, sampled),
            clustering.sizes.astype(float),
        )

    def __add__(self, other: "Sketch") -> "Sketch":
        return Sketch(
            np.vstack([self.means, other.means]), np.append(self.weights, other.weights)
        )

    def spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Select up to ``k`` initial centres by greedy k-means++. Any prefix is a valid seeding for a smaller ``k``."""
        selected = []
        min_dists = np.full(len(self.means), np.inf)
        scores = self.weights
        while len(selected) < k and scores.any():
            candidates = rng.choice(
                len(scores),
                2 + int(math.log(k)) if selected else 1,
                p=scores / scores.sum(),
            )
            candidate_dists = np.minimum(
                min_dists, self._distances(self.means[candidates])
            )
            best = (candidate_dists @ self.weights).argmin()
            selected.append(candidates[best])
            min_dists = candidate_dists[best]
            scores = min_dists * self.weights
        return self.means[selected]

    def merged_around(self, centres: np.ndarray) -> "Sketch":
        """Merge entries by nearest centre. A centre with no assigned entries is kept with zero weight."""
        membership = (
            self._distances(centres).argmin(axis=0) == np.arange(len(centres))[:, None]
        ) * self.weights
        weights = membership.sum(axis=1, keepdims=True)
        fractions = np.divide(
            membership, weights, out=np.zeros_like(membership), where=weights > 0
        )
        return Sketch(
            np.where(weights > 0, fractions @ self.means, centres), weights.ravel()
        )

    def settle(self, centres: np.ndarray, max_iterations: int = 50) -> np.ndarray:
        """Run Lloyd's iterations on the sketch."""
        for _ in range(max_iterations):
            centres, prev_centres = self.merged_around(centres).means, centres
            if np.array_equal(centres, prev_centres):
                break
        return centres

    def best_centres(
        self, k: int, restarts: int, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Fit the sketch ``restarts`` times and return the centres, deduplicated and sorted by ascending cost."""
        fits = (self.settle(self.spread_out(k, rng)) for _ in range(restarts))
        by_cost = {self.cost(centres): centres for centres in fits}
        return [by_cost[cost] for cost in sorted(by_cost)]

    def cost(self, centres: np.ndarray) -> float:
        """Return the weighted sum of squared distances to the nearest centre."""
        return float(self._distances(centres).min(axis=0) @ self.weights)

    def _distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances, capped so that extreme outliers keep a finite sampling weight and cost."""
        with np.errstate(over="ignore"):
            return np.minimum(((centres[:, None] - self.means) ** 2).sum(axis=2), 1e280)
