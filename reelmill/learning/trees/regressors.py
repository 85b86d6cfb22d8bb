"""Regression trees and gradient-boosted trees on unscaled features, with hyperparameter tuning for single trees.

Labelled input must have an ``id``, the feature columns and a numeric ``label``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.learning.scaling import as_vector
from reelmill.learning.trees import deep
from reelmill.learning.trees.growth import MAX_DEPTH
from reelmill.learning.tuning import TuningResult, rank_settings
from reelmill.operators.sampling import with_fold
from reelmill.workspace import plan_partitions, get_shared_dir

# Default hyperparameter grid.
DEPTHS = (2, 5, 10, 20, 30)
BIN_LIMITS = (10, 40, 100)

_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class TreeRegressor:
    """An MLlib tree or ensemble that reads its ``features`` from plain columns."""

    features: Sequence[str]
    model: DecisionTreeRegressionModel | GBTRegressionModel

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, plus ``leaf`` for single-tree models."""
        scored_df = self.model.transform(
            rows.withColumn("features", as_vector(self.features))
        ).drop("features")
        return (
            scored_df.withColumn("leaf", F.col("leaf").cast("int"))
            if self.model.getLeafCol()
            else scored_df
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total reduction in squared error."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )


def fit_tree(
    rows: DataFrame,
    features: Sequence[str],
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = DEFAULT_SEED,
) -> TreeRegressor | deep.DistributedTree:
    """Fit a regression tree that minimizes squared error.

    Beyond ``MAX_DEPTH`` the tree's size scales with the data, so it is stored as a DataFrame.
    """
    if max_depth > MAX_DEPTH:
        return deep.fit_distributed_tree(rows, features, max_depth, max_bins)
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=max_bins, leafCol="leaf", seed=seed
    )
    return TreeRegressor(features, estimator.fit(_vectors(rows, features)))


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str],
    max_depth: int = 5,
    n_trees: int = 10,
    seed: int = DEFAULT_SEED,
) -> TreeRegressor:
    """Fit gradient-boosted trees: the first to the label, the rest to the gradient with a learning rate of 0.1."""
    # MLlib only checkpoints the residuals if the SparkContext has a checkpoint directory set.
    get_shared_dir(rows.sparkSession)
    estimator = GBTRegressor(
        maxDepth=max_depth, maxIter=n_trees, checkpointInterval=5, seed=seed
    )
    return TreeRegressor(features, estimator.fit(_vectors(rows, features)))


def tune_tree(
    train: DataFrame,
    features: Sequence[str],
    depths: Sequence[int] = DEPTHS,
    bin_limits: Sequence[int] = BIN_LIMITS,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> TuningResult[TreeRegressor | deep.DistributedTree]:
    """Cross-validate depths and bin limits by RMSE in shared passes, then refit with the best parameters."""
    fold_scores = deep.cross_validate(
        with_fold(train, "id", folds, seed), features, depths, bin_limits
    )
    grid_df, best_params = rank_settings(
        train.sparkSession, fold_scores, "max_depth INT, max_bins INT", "mean_rmse"
    )
    return TuningResult(
        grid_df, best_params, fit_tree(train, features, **best_params, seed=seed)
    )


def _vectors(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the ``features`` vector and ``label`` columns for MLlib.

    MLlib rejects empty input, so it is replaced with one row of zeros, which fits a single leaf that predicts 0.
    """
    rows = rows.select(*features, "label")
    row_count, current_partitions, target_partitions = plan_partitions(
        rows, _ROWS_PER_TASK
    )
    if not row_count:
        rows = rows.sparkSession.range(1).withColumns(
            {column: F.lit(0.0) for column in rows.columns}
        )
    elif current_partitions < target_partitions:
        rows = rows.repartition(target_partitions)
    return rows.select(as_vector(features).alias("features"), "label")
