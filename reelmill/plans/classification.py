"""Decision tree training, evaluation, tuning and explanation on the categorical dataset."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.jobs.classification import classify_table, select_tree
from reelmill.learning.trees import classifier_search
from reelmill.learning.trees.classifier import TreeClassifier
from reelmill.learning.trees.classifier_search import holdout_thresholds, sweep_depths
from reelmill.learning.tuning import rank_features
from reelmill.operators import classifier_quality
from reelmill.operators.sampling import train_and_validation, with_split
from reelmill.plans import inputs
from reelmill.sources.tables import CATEGORIES, ROW_ID, load, table_path
from reelmill.workspace import new_scratch_path


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 decision tree on the training set and score every labelled row."""
    examples = inputs.categorical_examples(spark, data_dir)
    tree = TreeClassifier.fit(train_and_validation(examples, "id")[0], CATEGORIES)
    scored = tree.transform(with_split(examples, "id"))
    return scored.select("id", "subset", "label", "leaf", "probability", "prediction")


def tree_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth-5 tree's confusion counts, F0.2 and ROC AUC values on the validation set."""
    return classifier_quality.report(_holdout_thresholds(spark, data_dir))


def tree_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth-5 tree's validation ROC curve under three strategies for tied scores within a leaf."""
    return classifier_quality.roc_curves(_holdout_thresholds(spark, data_dir))


def depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation precision, recall and F0.2 for depths 2 to 10, and log scoring times."""
    train, validation = train_and_validation(
        inputs.categorical_examples(spark, data_dir), "id"
    )
    return sweep_depths(train, validation, CATEGORIES).metrics


def tune_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated ROC AUC for 27 hyperparameter combinations; refit and validate the best."""
    return select_tree(inputs.categorical_examples(spark, data_dir)).tuning.grid


def tuned_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters with the refitted tree's size and validation metrics."""
    return select_tree(inputs.categorical_examples(spark, data_dir)).report()


def tuned_tree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and the training and validation class counts for each node of the tuned tree."""
    tree, validation = _tuned_tree(spark, data_dir)
    nodes = tree.node_profile(spark).withColumnsRenamed(
        {"n0": "train_n0", "n1": "train_n1"}
    )
    validation_counts = tree.class_counts(validation).toDF(
        "node", "validation_n0", "validation_n1"
    )
    return nodes.join(validation_counts, "node", "left").fillna(
        0, validation_counts.columns[1:]
    )


def tuned_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned tree's decision path for each unlabelled row."""
    tree, _ = _tuned_tree(spark, data_dir)
    return tree.decision_paths(load(spark, data_dir, "class_predict"), ROW_ID)


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on all labelled rows and return the decision path for each unlabelled row."""
    tree = TreeClassifier.fit(inputs.categorical_examples(spark, data_dir), CATEGORIES)
    return tree.decision_paths(load(spark, data_dir, "class_predict"), ROW_ID)


def tree_node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on all labelled rows and return each node's rule and class counts."""
    return TreeClassifier.fit(
        inputs.categorical_examples(spark, data_dir), CATEGORIES
    ).node_profile(spark)


def category_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by importance in a tree fitted on all labelled rows; most are never split on."""
    tree = TreeClassifier.fit(inputs.categorical_examples(spark, data_dir), CATEGORIES)
    return rank_features(spark, tree.importances(CATEGORIES))


def classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classification job and read back its predictions."""
    train_path = table_path(data_dir, "class_train")
    predict_path = table_path(data_dir, "class_predict")
    return classify_table(
        spark, train_path, predict_path, new_scratch_path(spark, "classes")
    ).predictions


def _tuned_tree(spark: SparkSession, data_dir: str) -> tuple[TreeClassifier, DataFrame]:
    train, validation = train_and_validation(
        inputs.categorical_examples(spark, data_dir), "id"
    )
    return classifier_search.tune_tree_classifier(train, CATEGORIES).model, validation


def _holdout_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    train, validation = train_and_validation(
        inputs.categorical_examples(spark, data_dir), "id"
    )
    return holdout_thresholds(TreeClassifier.fit(train, CATEGORIES), validation)
