"""Tests for decision tree classifiers: optimal splits, accurate explanations, and tuning without data leakage."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from reelmill.jobs.classification import classify_table
from reelmill.learning.categories import CategoryCodes
from reelmill.learning.trees import growth
from reelmill.learning.trees.classifier import TreeClassifier
from reelmill.learning.trees.classifier_search import sweep_depths, tune_tree_classifier
from reelmill.operators.classifier_quality import compute_confusion_metrics
from reelmill.operators.sampling import train_and_validation, with_fold, with_split
from reelmill.plans import classification, inputs
from reelmill.sources.tables import CATEGORIES, load
from tests import brute_force, odd_rows
from tests.support import assert_rows_equal, collect_sorted_rows, read_sorted_lines

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def planted(table):
    """Synthetic data with skewed categories, where a rare category can have the highest positive rate."""
    rng = np.random.default_rng(0)
    codes = np.minimum(rng.geometric(0.4, size=(3000, 4)) - 1, 5)
    logits = rng.normal(size=(4, 6))[np.arange(4), codes].sum(axis=1)
    labels = rng.random(3000) < 1 / (1 + np.exp(-logits))
    rows = [
        (str(i), *("uvwxyz"[code] for code in codes[i]), int(labels[i]))
        for i in range(3000)
    ]
    return table("id STRING, a STRING, b STRING, c STRING, d STRING, label INT", rows)


def _get_decision_path(profile, row):
    node, path = 1, [1]
    while profile[node].feature:
        node = 2 * node + (
            row[profile[node].feature] not in json.loads(profile[node].rule)
        )
        path.append(node)
    return path


@pytest.mark.parametrize("cells_per_pass", [growth.CELLS_PER_PASS, 60])
def test_every_split_maximizes_gini_decrease(
    spark, planted, monkeypatch, cells_per_pass
):
    monkeypatch.setattr(growth, "CELLS_PER_PASS", cells_per_pass)
    profile = {
        row.node: row
        for row in TreeClassifier.fit(planted, FEATURES, 3)
        .node_profile(spark)
        .collect()
    }
    rows = planted.collect()
    paths = [_get_decision_path(profile, row) for row in rows]
    x = np.array([row[1:5] for row in rows])
    y = np.array([row.label for row in rows])
    masks = {node: np.array([node in path for path in paths]) for node in profile}
    for node, row in profile.items():
        assert [row.n0, row.n1] == np.bincount(y[masks[node]], minlength=2).tolist()
        assert (row.parent, row.depth) == (node // 2 or None, node.bit_length() - 1)
        if row.depth < 3:
            node_ids = [2 * node, 2 * node + 1] if row.feature else [node]
            error = sum(
                brute_force.squared_error(y[masks[node_id]]) for node_id in node_ids
            )
            assert error == pytest.approx(
                brute_force.best_categorical_split_error(x[masks[node]], y[masks[node]])
            )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_decision_paths_match_node_profile_rules(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = {
        row.node: row
        for row in classification.tree_node_profile(spark, data_dir).collect()
    }
    expected = []
    for row in load(spark, data_dir, "class_predict").collect():
        path = [profile[node] for node in _get_decision_path(profile, row)]
        prediction = int(path[-1].n1 > path[-1].n0)
        expected += [
            (
                row.c0,
                step.depth,
                step.node,
                step.feature,
                step.feature and row[step.feature],
                prediction,
            )
            for step in path
        ]
    assert_rows_equal(classification.decision_paths(spark, data_dir), expected)


def test_tuned_tree_reports_match_node_profile_rules(spark, medium_tables):
    profile = {
        row.node: row
        for row in classification.tuned_tree_profile(spark, medium_tables).collect()
    }
    predictions = {
        node: int(row.train_n1 > row.train_n0) for node, row in profile.items()
    }
    node_counts = Counter()
    confusion_counts = Counter()
    for row in with_split(
        inputs.categorical_examples(spark, medium_tables), "id"
    ).collect():
        path = list(_get_decision_path(profile, row))
        node_counts.update((node, f"{row.subset}_n{row.label}") for node in path)
        confusion_counts[row.subset, predictions[path[-1]], row.label] += 1
    assert all(
        row[name] == node_counts[node, name]
        for node, row in profile.items()
        for name in row.__fields__[5:]
    )

    grid = classification.tune_tree_classifier(spark, medium_tables).collect()
    best = min(grid, key=lambda row: (-row.mean_auc, row.max_depth, row.max_bins))
    assert len(grid) == 27 and [row for row in grid if row.is_best] == [best]
    tp, fp, tn, fn = (
        confusion_counts["validation", *cell]
        for cell in [(1, 1), (1, 0), (0, 0), (0, 1)]
    )
    precision, recall = tp / (tp + fp), tp / (tp + fn)
    tree_stats = (
        max(row.depth for row in profile.values()),
        len(profile),
        profile[1].train_n0 + profile[1].train_n1,
    )
    metrics = (
        tp,
        fp,
        tn,
        fn,
        precision,
        recall,
        1.04 * precision * recall / (0.04 * precision + recall),
    )
    assert_rows_equal(
        classification.tuned_classifier_report(spark, medium_tables),
        [(*best[:3], *tree_stats, *metrics)],
    )

    expected = []
    for row in load(spark, medium_tables, "class_predict").collect():
        *_, leaf = path = [profile[node] for node in _get_decision_path(profile, row)]
        steps = (
            (
                entry.depth,
                entry.node,
                entry.feature,
                entry.feature and row[entry.feature],
            )
            for entry in path
        )
        expected += [(row.c0, *step, predictions[leaf.node]) for step in steps]
    assert_rows_equal(classification.tuned_tree_paths(spark, medium_tables), expected)


def test_max_categories_is_configurable(table):
    df = table("a STRING, label INT", [("x", 0), ("y", 1), ("z", 1)])
    assert TreeClassifier.fit(df, ["a"], max_categories=3).depth == 1
    with pytest.raises(ValueError, match="max_categories"):
        TreeClassifier.fit(df, ["a"], max_categories=2)


def test_probabilities_and_report_match_leaf_statistics(spark, medium_tables):
    scored = classification.tree_classifier(spark, medium_tables).toPandas()
    positive_rates = scored[scored.subset == "train"].groupby("leaf").label.mean()
    assert scored.probability.tolist() == pytest.approx(
        positive_rates[scored.leaf].tolist()
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()

    holdout = scored[scored.subset == "validation"]
    counts = [
        int(((holdout.prediction == p) & (holdout.label == y)).sum())
        for p, y in [(1, 1), (1, 0), (0, 0), (0, 1)]
    ]
    aucs = [
        brute_force.roc_auc(holdout.probability, holdout.label, tie_weight)
        for tie_weight in (0, 0.5, 1)
    ]
    report = classification.tree_holdout_report(spark, medium_tables)
    assert_rows_equal(report.drop("precision", "recall", "f_beta"), [(*counts, *aucs)])
    assert (holdout.prediction == holdout.label).mean() > 0.9


def test_depth_sweep_matches_separate_fits(planted):
    train, validation = train_and_validation(planted, "id")
    sweep = sweep_depths(train, validation, FEATURES, [1, 3, 6])
    expected = []
    for depth in (1, 3, 6):
        scored = TreeClassifier.fit(train, FEATURES, depth).transform(validation)
        expected.append(
            (
                depth,
                *compute_confusion_metrics(
                    scored.withColumnRenamed("probability", "score")
                ).first(),
            )
        )
    assert_rows_equal(sweep.metrics, expected)
    assert list(sweep.seconds) == [1, 3, 6] and min(sweep.seconds.values()) > 0


def test_cross_validation_matches_separate_fits_per_setting_and_fold(planted):
    folds_df = with_fold(planted, "id", 2)
    aucs = {1: [], 3: []}
    for depth in aucs:
        for fold in (0, 1):
            tree = TreeClassifier.fit(
                folds_df.where(F.col("fold") != fold), FEATURES, depth
            )
            holdout = tree.transform(folds_df.where(F.col("fold") == fold)).toPandas()
            aucs[depth].append(brute_force.roc_auc(holdout.probability, holdout.label))
    tuning = tune_tree_classifier(
        planted, FEATURES, depths=[1, 3], bin_limits=[2, 40], folds=2
    )
    assert_rows_equal(
        tuning.grid,
        [
            (d, bins, np.mean(aucs[d]), (d, bins) == (3, 2))
            for d in aucs
            for bins in (2, 40)
        ],
    )
    assert max(node.depth for node in tuning.model.nodes.values()) == 3


def test_probabilities_match_mllib_regression_tree(planted):
    vectors = CategoryCodes.fit(planted, FEATURES).with_vector(planted)
    tree = TreeClassifier.fit(planted, FEATURES, 3)
    mllib_tree = DecisionTreeRegressor(maxDepth=3).fit(vectors)
    expected = collect_sorted_rows(
        mllib_tree.transform(vectors).select("id", "prediction")
    )
    assert_rows_equal(tree.transform(planted).select("id", "probability"), expected)
    assert list(tree.importances(FEATURES).values()) == pytest.approx(
        mllib_tree.featureImportances.toArray()
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_only_split_features_have_nonzero_importance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_features = {
        row.feature
        for row in classification.tree_node_profile(spark, data_dir).collect()
    } - {None}
    importances = {
        row.feature: row.importance
        for row in classification.category_importances(spark, data_dir).collect()
    }
    assert (
        len(importances) == 22
        and {feature for feature in importances if importances[feature]}
        == split_features
    )


def test_unseen_categories_use_majority_branch(spark, table, tmp_path):
    schema = "a STRING, label INT"
    tree = TreeClassifier.fit(
        table(schema, [("", 0), ('"\\é😀', 0)] + [("common", 1)] * 3), ["a"]
    )
    tree.save(spark, str(tmp_path))
    test_df = table(
        schema, [("", 0), ('"\\é😀', 0), ("common", 1), ("unseen", 1), (None, 1)]
    )
    scored = TreeClassifier.load(spark, str(tmp_path)).transform(test_df)
    assert_rows_equal(scored.select("a", "prediction"), collect_sorted_rows(test_df))


def test_holdout_roc_curve_matches_reported_auc(spark, small_tables):
    curves = (
        classification.tree_roc_curve(spark, small_tables)
        .toPandas()
        .sort_values("seq")
        .groupby("ties")
    )
    report = classification.tree_holdout_report(spark, small_tables).first()
    assert set(curves.groups) == {"pessimistic", "linear", "optimistic"}
    for ties, curve in curves:
        assert curve[["fpr", "tpr"]].iloc[[0, -1]].to_numpy().tolist() == [
            [0, 0],
            [1, 1],
        ]
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            report[f"auc_{ties}"]
        )


def test_empty_training_set_produces_empty_leaf(spark, empty_tables):
    assert_rows_equal(
        classification.tree_node_profile(spark, empty_tables),
        [(1, None, 0, None, None, 0, 0)],
    )
    assert_rows_equal(
        classification.tree_holdout_report(spark, empty_tables),
        [(0,) * 4 + (None,) * 6],
    )
    assert_rows_equal(
        classification.tuned_tree_profile(spark, empty_tables),
        [(1, None, 0, None, None, 0, 0, 0, 0)],
    )
    assert classification.tuned_classifier_report(spark, empty_tables).first()[2:6] == (
        None,
        0,
        1,
        0,
    )
    assert classification.depth_sweep(spark, empty_tables).count() == 9
    assert classification.classification_job(spark, empty_tables).isEmpty()


def test_single_row_produces_single_leaf(table):
    df = table("id STRING, a STRING, label INT", [("only", "x", 1)])
    assert_rows_equal(
        TreeClassifier.fit(df, ["a"]).decision_paths(df, "id"),
        [("only", 0, 1, None, None, 1)],
    )


def test_classification_job_from_csv_to_csv(spark, medium_tables, tmp_path):
    for name in ("class_train", "class_predict"):
        df = load(spark, medium_tables, name)
        df.write.csv(
            str(tmp_path / name),
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    report = classify_table(
        spark,
        *(str(tmp_path / name) for name in ("class_train", "class_predict", "out")),
    )
    predictions = dict(report.predictions.collect())
    baseline = TreeClassifier.fit(
        inputs.categorical_examples(spark, medium_tables), CATEGORIES
    ).transform(df)
    assert (
        np.mean([predictions[row.c0] == row.prediction for row in baseline.collect()])
        > 0.95
    )
    assert read_sorted_lines(tmp_path / "out") == sorted(
        f"{name},{value}" for name, value in predictions.items()
    )
    assert (
        sum(report.class_counts.values()) + report.dropped_rows
        == load(spark, medium_tables, "class_train").count()
    )
    assert (
        report.selection.tuning.grid.count() == 27
        and report.selection.validation["f_beta"] > 0.9
    )


def test_classification_job_scores_edge_case_rows(spark, odd_tables):
    predictions = dict(classification.classification_job(spark, odd_tables).collect())
    assert set(predictions) == {
        row[0] for row in odd_rows.CLASSIFIER_PREDICT_ROWS
    } and set(predictions.values()) <= {0.0, 1.0}
