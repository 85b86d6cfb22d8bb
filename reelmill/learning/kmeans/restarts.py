"""K-means with restarts, and a sweep for choosing the number of clusters.

All fits share one pass over the points per iteration, so the number of passes doesn't grow
with the number of restarts or of cluster counts tried.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.learning.kmeans.lloyd import Clustering, evaluate, evaluate_all
from reelmill.learning.kmeans.point_set import PointSet, point_set
from reelmill.learning.kmeans.sketch import POINTS_PER_CENTRE, Sketch
from reelmill.workspace import create_local_df

CLUSTER_COUNTS = range(2, 27)
MAX_ITERATIONS = 20

# A fit has converged once updating its centres would lower the cost by less than this fraction.
TOLERANCE = 1e-5

_NUM_TOP_CANDIDATES = 3


def fit_kmeans(
    df: DataFrame,
    id_column: str,
    point: Column,
    dimensions: int,
    k: int = 5,
    restarts: int = 30,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> Clustering:
    """Fit ``k`` centres to an array column, or fewer if there are fewer than ``k`` distinct points.

    A single initialisation often ends in a poor local optimum, so many are tried on a sketch of the points
    and the best are refined on the full dataset. The returned sizes and costs are exact.
    """
    with point_set(
        df, id_column, point, dimensions, k * POINTS_PER_CENTRE // 4, seed
    ) as points:
        sketch = Sketch.of(points, k)
        if not points.count:
            return evaluate(points, sketch.means)
        candidates = sketch.best_centres(k, restarts, np.random.default_rng(seed))
        near_best = [
            centres
            for centres in candidates
            if sketch.cost(centres) <= 1.1 * sketch.cost(candidates[0])
        ]
        return min(
            refine_centres(points, near_best[:_NUM_TOP_CANDIDATES], max_iterations),
            key=lambda fit: fit.cost,
        )


def sweep_cluster_counts(
    df: DataFrame,
    id_column: str,
    point: Column,
    dimensions: int,
    counts: Sequence[int] = CLUSTER_COUNTS,
    restarts: int = 10,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute elbow and silhouette curves: ``mean_cost``, ``min_cost`` and ``mean_silhouette`` for each ``k``.

    Every fit runs over all points from its own random initialisation. Any ``k`` above the number of distinct
    points is omitted.
    """
    with point_set(
        df, id_column, point, dimensions, sum(counts) * restarts, seed
    ) as points:
        sketch = Sketch.of(points, max(counts))
        rng = np.random.default_rng(seed)
        seedings = [sketch.spread_out(max(counts), rng) for _ in range(restarts)]
        initial_models = [
            seeding[:k] for k in counts for seeding in seedings if k <= len(seeding)
        ]
        fits = (
            refine_centres(points, initial_models, max_iterations)
            if initial_models
            else []
        )
        scores = compute_silhouette_scores(points, fits)
    metrics_by_k = defaultdict(list)
    for fit, score in zip(fits, scores):
        metrics_by_k[len(fit.centres)].append((fit.cost, score))
    curves = []
    for k, metrics in metrics_by_k.items():
        (mean_cost, mean_score), min_cost = np.mean(metrics, axis=0), min(metrics)[0]
        curves.append((k, max(mean_cost, min_cost), min_cost, mean_score))
    schema = "k INT, mean_cost DOUBLE, min_cost DOUBLE, mean_silhouette DOUBLE"
    return create_local_df(df.sparkSession, curves, schema)


def refine_centres(
    points: PointSet, initial_models: Sequence[np.ndarray], max_iterations: int
) -> list[Clustering]:
    """Run Lloyd's iterations from each set of initial centres. Converged fits are skipped in later iterations."""
    models, active = list(initial_models), list(range(len(initial_models)))
    for _ in range(max_iterations):
        fits = dict(
            zip(
                active,
                evaluate_all(points, [models[i] for i in active], exact_costs=False),
            )
        )
        for i, fit in fits.items():
            models[i] = fit.means
        active = [
            i for i, fit in fits.items() if fit.gains.sum() > TOLERANCE * abs(fit.cost)
        ]
        if not active:
            break
    return evaluate_all(points, models)


def compute_silhouette_scores(
    points: PointSet, fits: Sequence[Clustering]
) -> np.ndarray:
    """Compute each fit's mean silhouette score over all points in one pass, using squared Euclidean distance."""
    stats = [
        (
            fit.centres,
            fit.sizes,
            fit.means,
            (fit.costs - fit.gains).clip(0) / fit.sizes.clip(1),
        )
        for fit in fits
    ]
    return points.total(
        lambda block: block.silhouette_sums(*zip(*stats)), (len(fits),)
    ) / max(points.count, 1)
