"""Tests that pruning distant centres in multi-model passes gives the same results as an exhaustive search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.learning.kernels.points import PointBlock
from reelmill.learning.kmeans.lloyd import evaluate, evaluate_all
from reelmill.learning.kmeans.point_set import point_set
from reelmill.learning.kmeans.restarts import compute_silhouette_scores


def test_pruning_distant_centres_preserves_results(spark):
    df = spark.range(0, 180_000, numPartitions=1)
    features_col = F.expr("array(double(id * 7919 % 1000), double(id % 7))")
    models = [
        np.array([[x, 3.0] for x in range(0, 1000, step)])
        for step in (1000, 500, 100, 20)
    ]
    with point_set(df, "id", features_col, 2) as points:
        expected = [evaluate(points, centres) for centres in models]
        expected_scores = [
            compute_silhouette_scores(points, [fit])[0] for fit in expected
        ]
    with point_set(df, "id", features_col, 2, centres_per_pass=3500) as points:
        actual = evaluate_all(points, models)
        assert compute_silhouette_scores(points, actual) == pytest.approx(
            expected_scores, abs=1e-9
        )
        n_comparisons = points.total(
            lambda block: len(block.keys) * sum(map(len, block.contenders(models))),
            (1,),
        )
    assert n_comparisons[0] < 0.25 * 180_000 * sum(map(len, models))
    for fit, expected_fit in zip(actual, expected):
        assert np.array_equal(fit.sizes, expected_fit.sizes) and np.array_equal(
            fit.means, expected_fit.means
        )
        assert fit.costs == pytest.approx(expected_fit.costs, rel=1e-12)


@pytest.mark.parametrize("offset", [0.0, 1e9, -1e15])
@pytest.mark.parametrize("width", [1, 2, 9])
def test_ties_resolve_to_first_centre(offset, width):
    rng = np.random.default_rng(width)
    x = rng.integers(0, width, (3, 200)) + offset
    models = [rng.integers(-4, 8, (k, 3)) + offset for k in range(1, 30)]
    distances = [((x.T[:, None] - centres) ** 2).sum(axis=2) for centres in models]
    sums = PointBlock(x, np.arange(200)).cluster_sums(models, exact=True)
    assert np.array_equal(
        sums[:, -2],
        np.hstack([np.bincount(d.argmin(axis=1), None, d.shape[1]) for d in distances]),
    )
    assert sums[:, -1] == pytest.approx(
        np.hstack([np.bincount(d.argmin(1), d.min(1), d.shape[1]) for d in distances])
    )
