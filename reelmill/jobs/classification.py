"""Train a decision tree on labelled categorical data and classify unlabelled rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.learning.trees.classifier import TreeClassifier
from reelmill.learning.trees.classifier_search import tune_tree_classifier
from reelmill.learning.tuning import TuningResult
from reelmill.operators.classifier_quality import compute_confusion_metrics
from reelmill.operators.cleaning import is_labelled, select_labelled_categories
from reelmill.operators.sampling import train_and_validation
from reelmill.sources.outputs import write_predictions
from reelmill.sources.tables import (
    CATEGORIES,
    CATEGORY_SCHEMA,
    CLASS,
    ROW_ID,
    read_feature_table,
)
from reelmill.workspace import create_local_df

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "max_depth INT, max_bins INT, mean_auc DOUBLE, depth INT, n_nodes INT, n_train BIGINT, "
    "tp BIGINT, fp BIGINT, tn BIGINT, fn BIGINT, precision DOUBLE, recall DOUBLE, f_beta DOUBLE"
)


@dataclass(frozen=True)
class TreeSelection:
    """Tuning results with the refitted tree's ``depth``, ``node_count`` and ``validation`` metrics."""

    tuning: TuningResult[TreeClassifier]
    depth: int
    node_count: int
    validation: dict

    def report(self) -> DataFrame:
        """Return a one-row summary of the best hyperparameters, tree size, training row count and metrics."""
        root = self.tuning.model.nodes[1]
        metrics = ("tp", "fp", "tn", "fn", "precision", "recall", "f_beta")
        tree_stats = (
            *self.tuning.winner.values(),
            self.depth,
            self.node_count,
            root.n0 + root.n1,
        )
        return create_local_df(
            self.tuning.grid.sparkSession,
            [(*tree_stats, *map(self.validation.get, metrics))],
            _REPORT_SCHEMA,
        )


@dataclass(frozen=True)
class ClassificationReport:
    """The output ``predictions``, the selected tree, and the per-class and dropped counts of labelled rows."""

    predictions: DataFrame
    selection: TreeSelection
    class_counts: dict[int, int]
    dropped_rows: int


def filter_valid_examples(labelled: DataFrame) -> DataFrame:
    """Return the ``id``, features and ``label`` of the categorical rows that are valid for training."""
    return select_labelled_categories(labelled, ROW_ID, CATEGORIES, CLASS)


def select_tree(examples_df: DataFrame, seed: int = DEFAULT_SEED) -> TreeSelection:
    """Tune a decision tree on 80% of the examples and evaluate it on the held-out 20%."""
    train_df, val_df = train_and_validation(examples_df, "id", seed=seed)
    tuning = tune_tree_classifier(train_df, CATEGORIES, seed=seed)
    tree = tuning.model
    metrics = (
        compute_confusion_metrics(
            tree.transform(val_df).selectExpr("probability AS score", "label")
        )
        .first()
        .asDict()
    )
    depth, node_count = tree.depth, len(tree.nodes)
    log.info(
        "best tree %s has depth %d and %d nodes; validation: %s",
        tuning.best,
        depth,
        node_count,
        metrics,
    )
    return TreeSelection(tuning, depth, node_count, metrics)


def classify_table(
    spark: SparkSession,
    labelled: str,
    unlabelled: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> ClassificationReport:
    """Tune a decision tree and write ``id,prediction`` for every unlabelled row.

    Both inputs are headerless CSV or Parquet with an id, 22 categorical features and a label.
    """
    labelled_df = read_feature_table(spark, labelled, CATEGORY_SCHEMA)
    label = F.when(is_labelled(CATEGORIES, CLASS), F.col(CLASS).try_cast("int"))
    class_counts = dict(labelled_df.groupBy(label).count().collect())
    dropped_count = class_counts.pop(None, 0)
    log.info(
        "labelled rows per class: %s; dropped as unusable: %d",
        class_counts,
        dropped_count,
    )
    if not class_counts:
        log.warning(
            "%s has no usable row to learn from, so every prediction is 0", labelled
        )

    selection = select_tree(filter_valid_examples(labelled_df), seed)
    scored_df = selection.tuning.model.transform(
        read_feature_table(spark, unlabelled, CATEGORY_SCHEMA)
    )
    scored_df = scored_df.selectExpr(ROW_ID, "double(prediction) AS prediction")
    predictions_df = write_predictions(scored_df, output, ROW_ID, "prediction")
    return ClassificationReport(predictions_df, selection, class_counts, dropped_count)
