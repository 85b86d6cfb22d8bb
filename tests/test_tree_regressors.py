"""Tests for regression trees and boosting against a recursive reference implementation and MLlib's CrossValidator."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from reelmill.jobs.regression import SEARCHES, compare_regressors
from reelmill.learning import linear
from reelmill.learning.scaling import as_vector
from reelmill.learning.trees import deep, regressors
from reelmill.learning.trees.binning import find_bins
from reelmill.learning.trees.boosting import tune_boosted
from reelmill.operators.moments import compute_moments
from reelmill.operators.sampling import train_and_validation, with_fold, with_split
from reelmill.plans import inputs, regression
from reelmill.sources.tables import MEASURES, table_path
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows, write_tables

FEATURES = ["a", "b", "c"]

# Integer-valued features, so fine-grained bins hold one value each. A third of the rows share one feature vector.
_RNG = np.random.default_rng(0)
X = np.vstack([_RNG.integers(-2, 4, size=(400, 3)), np.ones((200, 3))])
Y = 1e6 + X[:, 0] * X[:, 1] + 2 * X[:, 2] + _RNG.normal(size=600)
THRESHOLDS = [range(-2, 4)] * 3


@pytest.fixture(scope="module")
def grid_rows(table):
    rows = [(str(i), *X[i], Y[i]) for i in range(600)]
    return table("id STRING, a DOUBLE, b DOUBLE, c DOUBLE, label DOUBLE", rows)


@pytest.mark.parametrize(
    ("crown_depth", "branch_cells"), [(10, 10_000), (2, 12), (0, 10_000)]
)
def test_deep_cross_validation_matches_recursive_reference(
    grid_rows, monkeypatch, crown_depth, branch_cells
):
    """All three node-splitting strategies break ties the same way."""
    monkeypatch.setattr(deep, "CROWN_DEPTH", crown_depth)
    monkeypatch.setattr(deep, "BRANCH_CELLS", branch_cells)
    folds_df = grid_rows.selectExpr("*", "int(id) % 2 AS fold")
    depths = [0, 2, 5, 30]
    scores = deep.cross_validate(folds_df, FEATURES, depths, [100])
    for depth in depths:
        expected = []
        for fold in (0, 1):
            holdout = np.arange(600) % 2 == fold
            predictions = brute_force.tree_predictions(
                X[~holdout], Y[~holdout] - 1e6, X[holdout], depth, THRESHOLDS
            )
            expected.append(np.sqrt(np.mean((predictions + 1e6 - Y[holdout]) ** 2)))
        assert sorted(scores[depth, 100]) == pytest.approx(sorted(expected))


@pytest.mark.parametrize("depth", [6, 30])
def test_distributed_tree_predictions_match_recursive_reference(
    grid_rows, monkeypatch, capsys, depth
):
    monkeypatch.setattr(deep, "CROWN_DEPTH", 3)
    monkeypatch.setattr(deep, "BRANCH_CELLS", 30)
    scored = deep.fit_distributed_tree(grid_rows, FEATURES, depth, 100).transform(
        grid_rows
    )
    expected = brute_force.tree_predictions(X, Y - 1e6, X, depth, THRESHOLDS) + 1e6
    assert_rows_equal(
        scored.select("id", "prediction"),
        zip(map(str, range(600)), expected),
        tolerance=1e-12,
    )
    scored.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_tree_grid_search_matches_reference_trees(spark, medium_tables):
    train = with_fold(
        train_and_validation(inputs.numeric_examples(spark, medium_tables), "id")[0],
        "id",
        5,
    )
    pdf = train.toPandas()
    edges_by_max_bins = find_bins(train, MEASURES, regressors.BIN_LIMITS).edges
    x = pdf[list(MEASURES)].to_numpy()
    y = pdf.label.to_numpy()
    expected = []
    for max_bins, edges in edges_by_max_bins.items():
        bins, errors = brute_force.bin_features(x, edges), []
        for holdout in (pdf.fold.to_numpy() == fold for fold in range(5)):
            predictions = brute_force.predictions_by_depth(
                bins[~holdout], y[~holdout], bins[holdout], 30
            )
            errors.append(np.sqrt(np.mean((predictions - y[holdout]) ** 2, axis=1)))
        expected += [
            (depth, max_bins, np.mean(errors, axis=0)[depth])
            for depth in regressors.DEPTHS
        ]
    assert len(pdf) >= 2000
    assert_rows_equal(
        regression.tune_tree_regressor(spark, medium_tables).drop("is_best"),
        expected,
        tolerance=1e-6,
    )


def test_leaves_predict_training_mean_with_low_error(spark, medium_tables):
    scored = regression.tree_regressor(spark, medium_tables).toPandas()
    train = scored[scored.subset == "train"]
    assert scored.prediction.tolist() == pytest.approx(
        train.groupby("leaf").label.mean()[scored.leaf].tolist()
    )
    x = (
        inputs.numeric_examples(spark, medium_tables)
        .toPandas()
        .set_index("id")
        .loc[train.id, list(MEASURES)]
    )
    x, y = x.to_numpy(), train.label.to_numpy()
    fine_bin_predictions = brute_force.tree_predictions(
        x, y, x, 5, np.quantile(x, np.linspace(0, 1, 120), axis=0).T
    )
    assert np.linalg.norm(train.prediction - y) <= 1.05 * np.linalg.norm(
        fine_bin_predictions - y
    )


def test_importances_are_normalized_and_ranked(spark, medium_tables):
    importances = [
        row.importance
        for row in regression.feature_importances(spark, medium_tables)
        .sort("rank")
        .collect()
    ]
    assert (
        len(importances) == 7
        and sum(importances) == pytest.approx(1)
        and importances == sorted(importances, reverse=True)
    )


def test_importances_map_to_correct_features(spark, tmp_path):
    x = np.random.default_rng(0).integers(0, 2, (2000, 7)).astype(float)
    rows = [
        (str(i), *row, 3 * row[4] + 2 * row[1] + row[5])
        for i, row in enumerate(x.tolist())
    ]
    top_features = regression.feature_importances(
        spark, write_tables(tmp_path, regress_train=rows)
    ).where("rank <= 3")
    assert_rows_equal(
        top_features,
        [("c5", 9 / 14, 1), ("c2", 4 / 14, 2), ("c6", 1 / 14, 3)],
        tolerance=0.03,
    )


def test_holdout_report_matches_scored_rows(spark, small_tables):
    examples = inputs.numeric_examples(spark, small_tables)
    linear_model = linear.elastic_net(
        compute_moments(train_and_validation(examples, "id")[0], [*MEASURES, "label"]),
        0.3,
        0.8,
    )
    scored = {
        "linear": linear_model.transform(with_split(examples, "id")),
        "tree": regression.tree_regressor(spark, small_tables),
        "boosted": regression.boosted_regressor(spark, small_tables),
    }
    expected = []
    for model, df in scored.items():
        for subset, subset_pdf in df.toPandas().groupby("subset"):
            mse = ((subset_pdf.prediction - subset_pdf.label) ** 2).mean()
            expected.append(
                (
                    model,
                    subset,
                    len(subset_pdf),
                    mse**0.5,
                    1 - mse / subset_pdf.label.var(ddof=0),
                )
            )
    assert len(expected) == 6 and expected[4][3] < expected[2][3]
    assert_rows_equal(
        regression.regressor_holdout_report(spark, small_tables), expected
    )


def test_deep_boosting_matches_reference_fit(spark, medium_tables):
    examples = inputs.numeric_examples(spark, medium_tables)
    folds_df = with_fold(examples, "id", 2)
    edges, folds_df = find_bins(folds_df, MEASURES, [32]).edges[32], folds_df.toPandas()
    bins = brute_force.bin_features(folds_df[list(MEASURES)].to_numpy(), edges)
    expected = []
    for depth in (5, 10):
        errors = []
        for holdout in (folds_df.fold.to_numpy() == fold for fold in range(2)):
            residuals = folds_df.label.to_numpy()
            for weight in (1, 0.2, 0.2, 0.2):
                residuals = (
                    residuals
                    - weight
                    * brute_force.predictions_by_depth(
                        bins[~holdout], residuals[~holdout], bins, depth
                    )[-1]
                )
            errors.append(np.sqrt(np.mean(residuals[holdout] ** 2)))
        expected.append((depth, 4, np.mean(errors)))
    assert_rows_equal(
        tune_boosted(examples, MEASURES, [5, 10], [4], folds=2).grid.drop("is_best"),
        expected,
        tolerance=1e-6,
    )


def test_full_grid_search_results_are_consistent_across_reports(
    spark, medium_tables, monkeypatch
):
    """These queries all tune on the same split, so each grid search runs once and its result is cached."""
    tuning_cache = {}

    def run_cached_search(family, search, *args, **kwargs):
        return tuning_cache.get(family) or tuning_cache.setdefault(
            family, search(*args, **kwargs)
        )

    for family, search in SEARCHES.items():
        monkeypatch.setitem(
            SEARCHES, family, partial(run_cached_search, family, search)
        )
    grid = {
        row[:2]: row for row in regression.tune_boosted(spark, medium_tables).collect()
    }
    [best] = [row for row in grid.values() if row.is_best]
    assert len(grid) == 6 and best.mean_rmse == min(
        row.mean_rmse for row in grid.values()
    )
    assert grid[2, 50].mean_rmse < grid[2, 10].mean_rmse

    report = {
        row.model: row
        for row in regression.tuned_regressor_report(spark, medium_tables).collect()
    }
    ranking = {
        row.model: row
        for row in regression.regressor_selection_job(spark, medium_tables).collect()
    }
    assert report["boosted"][1:8] == (
        None,
        None,
        None,
        best.max_depth,
        None,
        best.n_trees,
        best.mean_rmse,
    )
    assert len(ranking) == 18 and len(report) == 3
    validation = train_and_validation(
        inputs.numeric_examples(spark, medium_tables), "id"
    )[1]
    for family, tuning in tuning_cache.items():
        scored = tuning.model.transform(validation).toPandas()
        rmse = ((scored.prediction - scored.label) ** 2).mean() ** 0.5
        assert report[family][8:] == pytest.approx(
            (len(scored), rmse, 1 - rmse**2 / scored.label.var(ddof=0))
        )
        assert (
            ranking[family].rmse == pytest.approx(rmse)
            and tuning.best.items() <= report[family].asDict().items()
        )


def test_boosting_matches_manual_residual_fitting(grid_rows):
    expected = brute_force.tree_predictions(X, Y - 1e6, X, 2, THRESHOLDS)
    for _ in range(3):
        expected += 0.1 * brute_force.tree_predictions(
            X, 2 * (Y - 1e6 - expected), X, 2, THRESHOLDS
        )
    df = grid_rows.withColumn("label", grid_rows.label - 1e6)
    scored = regressors.fit_boosted(df, FEATURES, max_depth=2, n_trees=4).transform(df)
    assert_rows_equal(
        scored.select("id", "prediction"), zip(map(str, range(600)), expected)
    )


def test_boosted_search_matches_mllib_cross_validator(grid_rows):
    df = grid_rows.withColumn("label", grid_rows.label - 1e6)
    tuning = tune_boosted(df, FEATURES, depths=[1, 2], tree_counts=[1, 3], folds=2)
    gbt = GBTRegressor()
    grid = (
        ParamGridBuilder()
        .addGrid(gbt.maxDepth, [1, 2])
        .addGrid(gbt.maxIter, [1, 3])
        .build()
    )
    validator = CrossValidator(
        estimator=gbt,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        numFolds=2,
        foldCol="fold",
    )
    cv_model = validator.setParallelism(4).fit(
        with_fold(df, "id", 2).withColumn("features", as_vector(FEATURES))
    )
    expected = [
        (*params.values(), rmse) for params, rmse in zip(grid, cv_model.avgMetrics)
    ]
    assert_rows_equal(tuning.grid.drop("is_best"), expected)
    assert tuning.best == {"max_depth": 2, "n_trees": 3}


def test_boosted_search_model_matches_direct_fit(grid_rows):
    df = grid_rows.withColumn("label", grid_rows.label - 1e6)
    best_model = tune_boosted(df, FEATURES, depths=[2], tree_counts=[12], folds=2).model
    assert_rows_equal(
        best_model.transform(df),
        collect_sorted_rows(regressors.fit_boosted(df, FEATURES, 2, 12).transform(df)),
    )


def test_empty_training_set_produces_no_splits_and_null_metrics(spark, empty_tables):
    assert regression.tree_regressor(spark, empty_tables).isEmpty()
    assert_rows_equal(
        regression.feature_importances(spark, empty_tables),
        zip(MEASURES, [0.0] * 7, range(1, 8)),
    )
    assert {
        row.mean_rmse
        for row in regression.tune_tree_regressor(spark, empty_tables).collect()
    } == {None}
    for query, n_rows in (
        (regression.regressor_holdout_report, 6),
        (regression.tuned_regressor_report, 3),
    ):
        assert_rows_equal(
            query(spark, empty_tables).select("n", "rmse", "r2"),
            [(0, None, None)] * n_rows,
        )
    ranking = regression.regressor_selection_job(spark, empty_tables)
    assert_rows_equal(
        ranking.select("n", "rmse", "rank"), [(0, None, rank) for rank in range(1, 19)]
    )


def test_compare_regressors_supports_distributed_tree(spark, small_tables):
    searches = {
        **SEARCHES,
        "tree": partial(regressors.tune_tree, depths=[20], bin_limits=[10], folds=2),
        "boosted": partial(tune_boosted, depths=[1], tree_counts=[1], folds=2),
    }
    comparison = compare_regressors(
        spark, table_path(small_tables, "regress_train"), searches=searches
    )
    errors = {row.model: row.rmse for row in comparison.ranking.collect()}
    assert isinstance(comparison.tunings["tree"].model, deep.DistributedTree)
    assert errors["linear"] < errors["tree"] < errors["boosted"]


def test_model_families_and_blends_are_ranked_on_same_rows(spark, small_tables):
    searches = {
        **SEARCHES,
        "boosted": partial(tune_boosted, depths=[2], tree_counts=[2, 4]),
    }
    comparison = compare_regressors(
        spark, table_path(small_tables, "regress_train"), searches=searches
    )
    ranking = comparison.ranking.sort("rank").collect()
    errors = {row.model: row.rmse for row in ranking}
    assert len(errors) == 18 and len({row.n for row in ranking}) == 1
    assert ranking == sorted(ranking, key=lambda row: (row.rmse, row.model))
    assert (
        errors["blend_0"] == errors["linear"] < min(errors["tree"], errors["boosted"])
    )
    assert max(errors[f"blend_{weight}"] for weight in range(15)) <= errors["boosted"]
    assert comparison.tunings["tree"].grid.count() == 15
