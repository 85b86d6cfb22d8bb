"""Holdout evaluation and depth tuning for decision tree classifiers.

Trees grow greedily, so a shallower tree is a truncation of a deeper one. A single fit at the maximum depth
therefore covers all depths, and all folds are fitted in the same passes over the data.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.learning.blocks import Blocks
from reelmill.learning.categories import CategoryCodes
from reelmill.learning.kernels.packing import Block
from reelmill.learning.kernels.trees import route, build_histogram
from reelmill.learning.trees.classifier import (
    MAX_CATEGORIES,
    TreeClassifier,
    build_encoded_blocks,
    grow_categorical_trees,
)
from reelmill.learning.trees.growth import NO_FOLD, TreeSpec, Tree
from reelmill.learning.tuning import TuningResult, rank_settings
from reelmill.operators import classifier_quality as quality
from reelmill.operators.sampling import with_fold
from reelmill.workspace import create_local_df

log = logging.getLogger(__name__)

# Default hyperparameter grid.
DEPTHS = range(2, 11)
BIN_LIMITS = (12, 13, 14)


@dataclass(frozen=True)
class DepthSweep:
    """Validation ``metrics`` per ``max_depth``, and the total task time in ``seconds`` spent scoring each depth."""

    metrics: DataFrame
    seconds: dict[int, float]


def holdout_thresholds(tree: TreeClassifier, holdout_df: DataFrame) -> DataFrame:
    """Compute ``classifier_quality.thresholds`` from the tree's predicted probabilities (one per leaf)."""
    return quality.thresholds(
        tree.transform(holdout_df).selectExpr("probability AS score", "label"),
        few_scores=True,
    )


def sweep_depths(
    train_df: DataFrame,
    holdout_df: DataFrame,
    features: Sequence[str],
    depths: Sequence[int] = DEPTHS,
    max_categories: int = MAX_CATEGORIES,
) -> DepthSweep:
    """Compute classification metrics and scoring time on the holdout set for each depth."""
    codes = CategoryCodes.fit(train_df, features)
    combined_df = train_df.withColumn("fold", F.lit(0)).unionByName(
        holdout_df.withColumn("fold", F.lit(1))
    )
    with build_encoded_blocks(combined_df, codes, max_categories) as blocks:
        [tree] = grow_categorical_trees(
            blocks, codes, [TreeSpec(max(depths), held_out=1)]
        )
        scores_df, seconds = _score_holdout_folds(blocks, {1: tree}, depths)
    log.info("seconds to score the validation rows, by depth: %s", seconds)
    return DepthSweep(
        quality.compute_confusion_metrics(scores_df, ["max_depth"]), seconds
    )


def tune_tree_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    depths: Sequence[int] = DEPTHS,
    bin_limits: Sequence[int] = BIN_LIMITS,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    max_categories: int = MAX_CATEGORIES,
) -> TuningResult[TreeClassifier]:
    """Cross-validate depths and bin limits by ROC AUC, and return the best model fitted on all of ``train_df``.

    The whole grid takes one pass per tree level. Bin limits don't affect the result, because every category
    always gets its own bin.
    """
    codes = CategoryCodes.fit(train_df, features)
    specs = [TreeSpec(max(depths), held_out=fold) for fold in [NO_FOLD, *range(folds)]]
    with build_encoded_blocks(
        with_fold(train_df, "id", folds, seed), codes, max_categories
    ) as blocks:
        refit_tree, *fold_trees = grow_categorical_trees(blocks, codes, specs)
        scores_df, _ = _score_holdout_folds(blocks, dict(enumerate(fold_trees)), depths)

    group_keys = ["fold", "max_depth"]
    auc_rows = quality.compute_roc_auc(
        quality.thresholds(scores_df, group_keys, few_scores=True), group_keys
    ).collect()
    fold_aucs = {
        (depth, max_bins): [
            row.auc_linear for row in auc_rows if row.max_depth == depth
        ]
        for depth in depths
        for max_bins in bin_limits
    }
    schema = "max_depth INT, max_bins INT"
    grid_df, best_params = rank_settings(
        train_df.sparkSession, fold_aucs, schema, "mean_auc", higher_is_better=True
    )
    return TuningResult(
        grid_df,
        best_params,
        TreeClassifier.from_tree(refit_tree.cut(best_params["max_depth"]), codes),
    )


def _score_holdout_folds(
    blocks: Blocks, trees: dict[int, Tree], depths: Sequence[int]
) -> tuple[DataFrame, dict[int, float]]:
    """Score each holdout fold with its tree at every depth, in one pass.

    Returns the weighted scores by ``fold`` and ``max_depth`` (two rows per leaf) and the seconds spent per depth.
    """
    truncated_trees = {
        (fold, depth): tree.cut(depth)
        for depth in depths
        for fold, tree in trees.items()
    }
    plans = [
        (fold, tree.levels, len(tree.leaves[-1].n))
        for (fold, _), tree in truncated_trees.items()
    ]
    folds = list(trees)
    end_offsets = np.cumsum([2 * n_leaves for *_, n_leaves in plans])

    def score_block(block: Block) -> np.ndarray:
        holdout_indices = {
            fold: np.flatnonzero(block["fold"] == fold) for fold in folds
        }
        bins = {
            fold: block["bins"].take(holdout_indices[fold], axis=1) for fold in folds
        }
        histograms, seconds = [], []
        for fold, levels, n_leaves in plans:
            start_time = time.perf_counter()
            leaf_indices = route(levels, bins[fold])
            seconds.append(time.perf_counter() - start_time)
            histograms.append(
                build_histogram(
                    leaf_indices, block["targets"][0, holdout_indices[fold]], n_leaves
                ).ravel()
            )
        return np.concatenate([*histograms, seconds])

    *histograms, seconds = np.split(
        blocks.total(score_block, (end_offsets[-1] + len(plans),)), end_offsets
    )
    rows = []
    for (key, tree), histogram in zip(truncated_trees.items(), histograms):
        for score, n, n1 in zip(
            tree.leaves[-1].means.tolist(),
            *histogram.reshape(2, -1).astype(int).tolist()
        ):
            rows += [(*key, score, 0, n - n1), (*key, score, 1, n1)]
    scores_df = create_local_df(
        blocks.spark,
        rows,
        "fold INT, max_depth INT, score DOUBLE, label INT, weight BIGINT",
    )
    return scores_df, dict(
        zip(depths, seconds.reshape(len(depths), -1).sum(axis=1).tolist())
    )
