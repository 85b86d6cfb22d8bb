"""Brute-force reference implementations for checking the library's results on small inputs."""

import itertools
from collections import Counter, defaultdict

import numpy as np


def pair_counts(likes) -> Counter:
    """Count the users who liked both movies, for every ordered pair of movies."""
    baskets = defaultdict(set)
    for user, movie in likes:
        baskets[user].add(movie)
    return Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.permutations(basket, 2)
    )


def top_partners(likes, k: int) -> list[tuple]:
    """Return ``(movie, rank, partner, count)`` for each movie's top ``k`` partners by co-occurrence."""
    candidates_by_movie = defaultdict(list)
    for (movie, partner), n in pair_counts(likes).items():
        candidates_by_movie[movie].append((-n, partner))
    return [
        (movie, rank, partner, -n)
        for movie, candidates in candidates_by_movie.items()
        for rank, (n, partner) in enumerate(sorted(candidates)[:k], start=1)
    ]


def best_partners(likes) -> list[tuple]:
    """Return ``(movie, partner, count)`` for each movie's top partner."""
    return [(movie, partner, n) for movie, _, partner, n in top_partners(likes, 1)]


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    return ((x[:, None] - centres) ** 2).sum(axis=2)


def fit_lloyd_kmeans(
    x: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's k-means algorithm from the given initial centres."""
    for _ in range(max_iterations):
        nearest, old_centres = squared_distances(x, centres).argmin(axis=1), centres
        centres = np.array(
            [
                x[nearest == i].mean(axis=0) if i in nearest else c
                for i, c in enumerate(centres)
            ]
        )
        if np.array_equal(centres, old_centres):
            break
    return centres


def run_kmeans_restarts(x: np.ndarray, k: int, restarts: int = 15) -> list[np.ndarray]:
    """Fit k-means++ ``restarts`` times and return each fit's squared point-to-centre distances."""
    rng, fit_distances = np.random.default_rng(0), []
    for _ in range(restarts):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < k:
            sq_distances = squared_distances(x, centres).min(axis=1)
            centres = np.vstack(
                [centres, x[rng.choice(len(x), p=sq_distances / sq_distances.sum())]]
            )
        fit_distances.append(squared_distances(x, fit_lloyd_kmeans(x, centres, 50)))
    return fit_distances


def best_kmeans_cost(x: np.ndarray, k: int) -> float:
    """Return the lowest cost among the fits from :func:`run_kmeans_restarts`."""
    return min(distances.min(axis=1).sum() for distances in run_kmeans_restarts(x, k))


def within_cluster_sum_of_squares(x: np.ndarray, clusters: np.ndarray) -> float:
    """Return the within-cluster sum of squares."""
    return sum(
        x[clusters == c].var(axis=0).sum() * (clusters == c).sum()
        for c in set(clusters)
    )


def silhouette_scores(x: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared distances."""
    membership = clusters[:, None] == np.unique(clusters)
    totals = sum((column[:, None] - column) ** 2 for column in x.T) @ membership
    sizes = membership.sum(axis=0)
    num_others = membership @ sizes - 1
    a = totals[membership] / num_others.clip(1)
    b = np.where(membership, np.inf, totals / sizes).min(axis=1)
    return np.divide(
        b - a,
        np.maximum(a, b),
        out=np.zeros(len(x)),
        where=(num_others > 0) & (np.maximum(a, b) > 0),
    )


def roc_auc(scores, labels, tie_weight: float = 0.5) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs that are ranked correctly."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    return float(((positive > negative) + tie_weight * (positive == negative)).mean())


def squared_error(y: np.ndarray) -> float:
    """Return the sum of squared deviations from the mean; for 0/1 labels, half the weighted Gini impurity."""
    return float(y.var() * len(y)) if len(y) else 0.0


def best_categorical_split_error(features: np.ndarray, y: np.ndarray) -> float:
    """Return the lowest squared error over all binary splits of any single feature's categories."""
    errors = [squared_error(y)]
    for column in features.T:
        _, *other_categories = sorted(set(column))
        for size in range(1, len(other_categories) + 1):
            for subset in itertools.combinations(other_categories, size):
                left = np.isin(column, subset)
                errors.append(squared_error(y[left]) + squared_error(y[~left]))
    return min(errors)


def tree_predictions(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, depth: int, thresholds
) -> np.ndarray:
    """Fit a greedy squared-error tree on ``x`` and predict ``x_test``; values below a threshold go left."""
    predictions = np.full(len(x_test), y.mean())
    best_split = None
    best_error = squared_error(y)
    for j, candidates in enumerate(thresholds if depth else []):
        for threshold in candidates:
            left = x[:, j] < threshold
            error = squared_error(y[left]) + squared_error(y[~left])
            if error < best_error - 1e-11:
                best_split, best_error = (j, threshold), error
    if best_split:
        left = x[:, best_split[0]] < best_split[1]
        left_test = x_test[:, best_split[0]] < best_split[1]
        for mask, mask_test in ((left, left_test), (~left, ~left_test)):
            predictions[mask_test] = tree_predictions(
                x[mask], y[mask], x_test[mask_test], depth - 1, thresholds
            )
    return predictions


def bin_features(x: np.ndarray, edges) -> np.ndarray:
    """Return each value's bin index: the number of its column's edges that are less than or equal to it."""
    return np.column_stack(
        [
            (column[:, None] >= col_edges).sum(axis=1)
            for column, col_edges in zip(x.T, edges)
        ]
    )


def predictions_by_depth(
    bins: np.ndarray, y: np.ndarray, bins_test: np.ndarray, depth: int
) -> np.ndarray:
    """Like :func:`tree_predictions` for each max depth from 0 to ``depth``, sorting each node's rows to find splits."""
    predictions = np.full((depth + 1, len(bins_test)), y.mean())
    if depth and len(y) > 1 and len(bins_test):
        order = bins.T.argsort(axis=1)
        sizes = np.arange(1, len(y))
        sorted_bins = np.take_along_axis(bins.T, order, axis=1)
        gains = (
            (y - y.mean())[order].cumsum(axis=1)[:, :-1] ** 2
            / (sizes * sizes[::-1])
            * (np.diff(sorted_bins) > 0)
        )
        if gains.max() > 0:
            j, split_idx = np.argwhere(gains >= gains.max() * (1 - 1e-9))[0]
            left = bins[:, j] <= sorted_bins[j, split_idx]
            left_test = bins_test[:, j] <= sorted_bins[j, split_idx]
            for mask, mask_test in ((left, left_test), (~left, ~left_test)):
                predictions[1:, mask_test] = predictions_by_depth(
                    bins[mask], y[mask], bins_test[mask_test], depth - 1
                )
    return predictions
