"""Gradient-boosted trees with log loss (Friedman, 2001), fitted on a bounded sample and compiled to SQL for scoring."""

from dataclasses import dataclass

import numpy as np

# Added to each node's Hessian sum to shrink the values of leaves with little support.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Node:
    """A tree node: either a leaf with a ``value`` or a split on whether ``feature`` is at most ``limit``."""

    value: float
    feature: int = 0
    limit: int = 0
    branches: tuple["Node", "Node"] | None = None

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        """Return the leaf value for each row."""
        if not self.branches:
            return self.value
        return np.where(
            features[:, self.feature] <= self.limit,
            *(node.predict(features) for node in self.branches),
        )

    def sql(self, features_sql: str) -> str:
        """Build SQL that computes the leaf value for the feature array ``features_sql``."""
        if not self.branches:
            return f"{self.value!r}D"
        left, right = (node.sql(features_sql) for node in self.branches)
        return f"if({features_sql}[{self.feature}] <= {self.limit}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose leaf values sum to the predicted log-odds."""

    trees: tuple[Node, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 30,
        max_depth: int = 4,
        learning_rate: float = 0.5,
    ) -> "BoostedTrees":
        """Fit boolean labels with Newton boosting. Features must be small non-negative integers."""
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            log_odds += trees[-1].predict(features)
        return cls(tuple(trees))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return sum(
            (tree.predict(features) for tree in self.trees), np.zeros(len(features))
        )

    def sql(self, features_sql: str) -> str:
        """Build SQL that computes the log-odds for the feature array ``features_sql``."""
        return " + ".join(tree.sql(features_sql) for tree in self.trees)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Node:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = (
        residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + _L2_REGULARIZATION
    )
    split = None
    for feature, column in enumerate(features.T if max_depth and len(features) else ()):
        left_residual, left_hessian = (
            np.bincount(column, weights).cumsum() for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _L2_REGULARIZATION
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            split = (feature, int(gains.argmax()))
    value = float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    if split is None:
        return Node(value)
    left_mask = features[:, split[0]] <= split[1]
    branches = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (left_mask, ~left_mask)
    )
    return Node(value, *split, tuple(branches))
