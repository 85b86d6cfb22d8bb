"""Hyperparameter search over tree depth and tree count for gradient-boosted trees.

Boosting requires one sequential pass over the data per level of every tree. Fitting each depth and fold separately
would repeat those passes dozens of times, each on its own copy of the data. Instead, all ensembles are trained together
on a single copy that stores one residual per row and ensemble. This includes an ensemble trained on the full dataset
for each depth, so the best model needs no refit. Smaller ensembles are prefixes of larger ones.
Residuals are cached separately per depth, so passes for deep levels avoid reading the residuals of shallow ensembles.

Training data must contain an ``id``, the feature columns and a numeric ``label``.
"""

import itertools
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.learning.blocks import Blocks
from reelmill.learning.kernels.packing import Block, to_numpy
from reelmill.learning.kernels.trees import Level, route, to_bins
from reelmill.learning.scaling import as_point
from reelmill.learning.trees.binning import Binning, find_bins
from reelmill.learning.trees.growth import NO_FOLD, TreeSpec, grow_trees
from reelmill.learning.tuning import TuningResult, rank_settings
from reelmill.operators.sampling import with_fold

# Default hyperparameter grid.
DEPTHS = (2, 5, 10)
TREE_COUNTS = (10, 50)

BINS = 32

# Learning rate for every tree after the first. These fit the negative gradient of the squared error: twice the residual.
STEP_SIZE = 0.1

_ROWS_PER_TASK = 10_000

# A tree's levels and each leaf's contribution to the prediction.
BoostingStep = tuple[list[Level], np.ndarray]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted model that predicts ``base`` plus the sum of ``steps``, using features binned by ``edges``."""

    features: Sequence[str]
    edges: list[list[float]]
    base: float
    steps: list[BoostingStep]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Feature values must be finite."""
        edges = self.edges
        base = self.base
        steps = self.steps

        @F.arrow_udf("double")
        def predict(feature_vectors: pa.Array) -> pa.Array:
            bins = to_bins(to_numpy(feature_vectors), edges)
            return pa.array(
                base
                + sum(leaf_values[route(levels, bins)] for levels, leaf_values in steps)
            )

        return rows.withColumn("prediction", predict(as_point(self.features)))


def tune_boosted(
    train: DataFrame,
    features: Sequence[str],
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> TuningResult[BoostedTrees]:
    """Cross-validate depths and tree counts by RMSE, and return the best model fitted on all of ``train``."""
    folds_df = with_fold(train, "id", folds, seed)
    binning = find_bins(folds_df, features, [BINS])
    validation_folds = binning.folds if len(binning.folds) > 1 else []
    ensembles = itertools.product(depths, enumerate([NO_FOLD, *validation_folds]))
    specs = [
        TreeSpec(depth, fold, target_index, targets=f"residuals_{depth}")
        for depth, (target_index, fold) in ensembles
    ]

    scores = {params: [] for params in itertools.product(depths, tree_counts)}
    full_train_steps = {depth: [] for depth in depths}
    with _init_residuals(folds_df, features, binning, specs) as blocks:
        for n_trees in range(1, max(tree_counts) + 1):
            steps = _run_boosting_round(
                blocks,
                specs,
                len(features),
                weight=1.0 if n_trees == 1 else 2 * STEP_SIZE,
            )
            holdout_rmse = (
                _compute_holdout_rmse(blocks, specs) if n_trees in tree_counts else None
            )
            for index, spec in enumerate(specs):
                if spec.held_out == NO_FOLD:
                    full_train_steps[spec.max_depth].append(steps[index])
                elif holdout_rmse:
                    scores[spec.max_depth, n_trees].append(holdout_rmse[index])

    grid, best_params = rank_settings(
        train.sparkSession, scores, "max_depth INT, n_trees INT", "mean_rmse"
    )
    best_steps = full_train_steps[best_params["max_depth"]][: best_params["n_trees"]]
    return TuningResult(
        grid,
        best_params,
        BoostedTrees(features, binning.edges[BINS], binning.centre, best_steps),
    )


def _init_residuals(
    folds_df: DataFrame,
    features: Sequence[str],
    binning: Binning,
    specs: Sequence[TreeSpec],
) -> Blocks:
    """Return blocks of binned rows with the initial residuals for each ensemble."""
    edges = binning.edges[BINS]
    base_prediction = binning.centre
    ensemble_counts = Counter(spec.targets for spec in specs)

    def prepare_block(block: Block) -> Block:
        residuals = {
            key: np.tile(block["label"] - base_prediction, (count, 1))
            for key, count in ensemble_counts.items()
        }
        return {"bins": to_bins(block["x"], edges), "fold": block["fold"], **residuals}

    input_df = folds_df.select(
        as_point(features).alias("x"), "label", F.col("fold").cast("tinyint")
    )
    return Blocks(
        input_df, _ROWS_PER_TASK, prepare=prepare_block, apart=list(ensemble_counts)
    )


def _run_boosting_round(
    blocks: Blocks, specs: Sequence[TreeSpec], n_features: int, weight: float
) -> list[BoostingStep]:
    """Fit one tree to each ensemble's residuals, then subtract its weighted predictions from them."""
    trees = grow_trees(blocks, specs, [BINS] * n_features, ordered=True)
    steps = [(tree.levels, weight * tree.leaves[-1].means) for tree in trees]
    residual_locations = [(spec.targets, spec.target) for spec in specs]

    def update_residuals(block: Block) -> Block:
        residuals = {
            key: block[key].copy()
            for key, target_index in residual_locations
            if target_index == 0
        }
        for (key, target_index), (levels, leaf_values) in zip(
            residual_locations, steps
        ):
            residuals[key][target_index] -= leaf_values.take(
                route(levels, block["bins"])
            )
        return block | residuals

    blocks.update(update_residuals)
    return steps


def _compute_holdout_rmse(blocks: Blocks, specs: Sequence[TreeSpec]) -> list[float]:
    """Return each ensemble's RMSE on its holdout fold."""
    holdout_folds = np.array([[spec.held_out] for spec in specs])
    residual_keys = list(dict.fromkeys(spec.targets for spec in specs))

    def compute_error_stats(block: Block) -> np.ndarray:
        holdout_mask = block["fold"] == holdout_folds
        return np.array(
            [
                holdout_mask.sum(axis=1),
                (
                    holdout_mask * np.vstack([block[key] for key in residual_keys]) ** 2
                ).sum(axis=1),
            ]
        )

    counts, squared_error_sums = blocks.total(compute_error_stats, (2, len(specs)))
    return np.sqrt(squared_error_sums / counts.clip(1)).tolist()
