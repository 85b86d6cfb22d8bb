"""Tests that linear models fitted from aggregated moments match models fitted directly to the rows."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from reelmill.jobs.regression import regress_table
from reelmill.learning import linear
from reelmill.learning.scaling import Scaler
from reelmill.operators.moments import compute_moments, compute_moments_by_group
from reelmill.operators.sampling import train_and_validation, with_fold
from reelmill.plans import inputs, regression
from reelmill.sources.tables import MEASURES, load, table_path
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    read_sorted_lines,
    write_tables,
)


@pytest.fixture(scope="module")
def examples(spark, medium_tables):
    return inputs.numeric_examples(spark, medium_tables).toPandas()


def _build_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf[list(MEASURES)]])


def _fit_least_squares(pdf):
    coefficients = np.linalg.lstsq(_build_design_matrix(pdf), pdf.label)[0]
    return coefficients, np.sqrt(
        np.mean((_build_design_matrix(pdf) @ coefficients - pdf.label) ** 2)
    )


def test_moments_are_mergeable_and_stable_with_large_offset(table):
    values = np.random.default_rng(0).normal(size=(300, 2)) + [1e9, 0]
    df = table("a DOUBLE, b DOUBLE", values.tolist())
    moments_by_group = compute_moments_by_group(df, ["a", "b"], F.col("b") > 0)
    for moments in (
        compute_moments(df, ["a", "b"]),
        moments_by_group[True] + moments_by_group[False],
    ):
        assert moments.scatter / 299 == pytest.approx(np.cov(values.T), abs=1e-6)


def test_summary_matches_ols_formulas(spark, medium_tables, examples):
    scaled_pdf = examples.assign(
        **{feature: examples[feature] / examples[feature].std() for feature in MEASURES}
    )
    (coefficients, rmse), n, design = (
        _fit_least_squares(scaled_pdf),
        len(scaled_pdf),
        _build_design_matrix(scaled_pdf),
    )
    std_errors = np.sqrt(
        np.linalg.inv(design.T @ design).diagonal() * rmse**2 * n / (n - 8)
    )
    fit_stats = (n, rmse, 1 - rmse**2 / scaled_pdf.label.var(ddof=0))
    expected = [
        (*term, *fit_stats)
        for term in zip(["intercept", *MEASURES], coefficients, std_errors)
    ]
    assert_rows_equal(regression.linear_summary(spark, medium_tables), expected)


def test_save_and_load_preserves_predictions(spark, small_tables, tmp_path):
    model = linear.elastic_net(
        compute_moments(
            inputs.numeric_examples(spark, small_tables), [*MEASURES, "label"]
        )
    )
    assert linear.LinearModel.load(spark, str(tmp_path)) is None
    model.save(spark, str(tmp_path))
    input_df = load(spark, small_tables, "regress_predict")
    assert_rows_equal(
        linear.LinearModel.load(spark, str(tmp_path)).transform(input_df),
        collect_sorted_rows(model.transform(input_df)),
        0,
    )


def test_refit_drops_exactly_the_outliers(spark, medium_tables, examples):
    x = examples[list(MEASURES)]
    variants = {
        "all": examples,
        "inliers": examples[((x - x.mean()).abs() <= 5 * x.std()).all(axis=1)],
    }
    assert len(variants["inliers"]) < len(examples)
    expected = [
        (variant, term, coefficient, len(pdf), _fit_least_squares(pdf)[1])
        for variant, pdf in variants.items()
        for term, coefficient in zip(
            ["intercept", *MEASURES], _fit_least_squares(pdf)[0]
        )
    ]
    assert_rows_equal(regression.refit_without_outliers(spark, medium_tables), expected)


@pytest.mark.parametrize("place", ["first", "last", "repartitioned"])
@pytest.mark.parametrize("far", [1e8, 999_999_999.0, 1e12])
def test_inlier_fit_is_numerically_stable_with_outliers_in_any_position(
    spark, examples, tmp_path, place, far
):
    rows = list(examples.itertuples(index=False))
    outliers = [(f"stray {row.id}", far, *row[2:]) for row in rows[:60]]
    data_dir = write_tables(
        tmp_path, regress_train=rows + outliers if place == "last" else outliers + rows
    )
    if place == "repartitioned":
        repartitioned_df = load(spark, data_dir, "regress_train").repartition(5)
        data_dir = f"{data_dir}/dealt"
        repartitioned_df.write.parquet(table_path(data_dir, "regress_train"))
    train_pdf = inputs.numeric_examples(spark, data_dir).toPandas()
    x = train_pdf[list(MEASURES)]
    coefficients, rmse = _fit_least_squares(
        train_pdf[((x - x.mean()).abs() <= 5 * x.std()).all(axis=1)]
    )
    result_df = (
        regression.refit_without_outliers(spark, data_dir)
        .where("variant = 'inliers'")
        .drop("variant", "n")
    )
    assert_rows_equal(
        result_df,
        [(*term, rmse) for term in zip(["intercept", *MEASURES], coefficients)],
    )


def test_tuned_profile_scores_holdout_with_model_fitted_on_training_split(
    spark, medium_tables, examples
):
    profile_pdf = regression.tuned_linear_profile(spark, medium_tables).toPandas()
    c3_pdf = profile_pdf[profile_pdf.feature == "c3"].sort_values("seq")
    holdout_pdf = examples[examples.id.isin(c3_pdf.id)].sort_values(["label", "id"])
    assert (
        len(profile_pdf) == 7 * len(holdout_pdf)
        and abs(len(holdout_pdf) - 0.2 * len(examples)) < 2 * len(examples) ** 0.5
    )
    assert (
        c3_pdf.seq.tolist() == list(range(1, len(holdout_pdf) + 1))
        and c3_pdf.value.tolist() == holdout_pdf.c3.tolist()
    )
    expected = (
        _build_design_matrix(holdout_pdf)
        @ _fit_least_squares(examples.drop(holdout_pdf.index))[0]
    )
    assert (
        np.sqrt(np.mean((c3_pdf.prediction - expected) ** 2))
        < 0.02 * examples.label.std()
    )


def test_profile_orders_rows_by_label_and_id(spark, medium_tables, examples):
    scored_pdf = examples.assign(
        prediction=_build_design_matrix(examples) @ _fit_least_squares(examples)[0]
    ).sort_values(["label", "id"])
    expected = [
        (row.id, feature, seq, getattr(row, feature), row.label, row.prediction)
        for seq, row in enumerate(scored_pdf.itertuples(), start=1)
        for feature in MEASURES
    ]
    assert_rows_equal(regression.prediction_profile(spark, medium_tables), expected)


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
@pytest.mark.parametrize(
    "query",
    [
        regression.linear_summary,
        regression.refit_without_outliers,
        regression.prediction_profile,
    ],
)
def test_returns_no_rows_without_unique_solution(spark, request, query, tables):
    assert query(spark, request.getfixturevalue(tables)).isEmpty()


def test_collinear_features_have_no_unique_solution(table):
    rows = [
        (a, b, 0.1 * a - 0.7 * b + 3, y)
        for a, b, y in np.random.default_rng(0).normal(size=(50, 3))
    ]
    assert (
        linear.fit_least_squares(
            compute_moments(
                table("a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE", rows), "abcy"
            )
        )
        is None
    )


def test_elastic_net_matches_mllib(spark, medium_tables):
    examples_df = inputs.numeric_examples(spark, medium_tables)
    features_df = examples_df.withColumn(
        "features", Scaler.fit(examples_df, MEASURES).vector()
    )
    model = LinearRegression(
        regParam=0.3, elasticNetParam=0.8, maxIter=500, tol=1e-12
    ).fit(features_df)
    terms = zip(["intercept", *MEASURES], [model.intercept, *model.coefficients])
    expected = [
        (*term, model.summary.rootMeanSquaredError, model.summary.r2) for term in terms
    ]
    assert 0.0 in model.coefficients.toArray()
    assert_rows_equal(
        regression.elastic_net_fit(spark, medium_tables), expected, tolerance=1e-4
    )


def test_cross_validation_matches_refitting_each_fold(spark, medium_tables):
    train_df, _ = train_and_validation(
        inputs.numeric_examples(spark, medium_tables), "id"
    )
    folds_pdf = with_fold(train_df, "id", 4).toPandas()
    fold_rmses = []
    for fold, holdout_pdf in folds_pdf.groupby("fold"):
        fold_rmses.append(
            np.sqrt(
                np.mean(
                    (
                        _build_design_matrix(holdout_pdf)
                        @ _fit_least_squares(folds_pdf[folds_pdf.fold != fold])[0]
                        - holdout_pdf.label
                    )
                    ** 2
                )
            )
        )
    grid = regression.tune_linear(spark, medium_tables).collect()
    assert len(grid) == 24 and min(grid).mean_rmse == pytest.approx(
        np.mean(fold_rmses), rel=1e-6
    )
    assert [row for row in grid if row.is_best] == [
        min(grid, key=lambda row: (row.mean_rmse, *row))
    ]


def test_regression_job_from_csv_to_csv(spark, medium_tables, examples, tmp_path):
    for name in ("regress_train", "regress_predict"):
        load(spark, medium_tables, name).write.csv(str(tmp_path / name))
    report = regress_table(
        spark,
        *(str(tmp_path / name) for name in ("regress_train", "regress_predict", "out")),
    )
    input_pdf = load(spark, medium_tables, "regress_predict").toPandas().set_index("c0")
    predictions = (
        report.predictions.toPandas().set_index("id").prediction[input_pdf.index]
    )
    is_complete = np.isfinite(input_pdf[list(MEASURES)]).all(axis=1)
    diffs = (
        predictions[is_complete]
        - _build_design_matrix(input_pdf[is_complete]) @ _fit_least_squares(examples)[0]
    )
    assert (predictions.notna() == is_complete).all() and np.sqrt(
        np.mean(diffs**2)
    ) < 0.05 * examples.label.std()
    assert len(read_sorted_lines(tmp_path / "out")) == len(input_pdf)
    assert report.incomplete_rows == load(
        spark, medium_tables, "regress_train"
    ).count() - len(examples)
    assert report.outlier_rows > 0 and report.selection.validation["r2"] > 0.8


def test_regression_job_scores_every_complete_row_in_source_table(
    spark, medium_tables, examples
):
    predictions = (
        regression.regression_job(spark, medium_tables)
        .toPandas()
        .set_index("id")
        .prediction
    )
    input_pdf = (
        load(spark, medium_tables, "regress_predict")
        .toPandas()
        .set_index("c0")
        .loc[predictions.index, list(MEASURES)]
    )
    is_complete = np.isfinite(input_pdf).all(axis=1)
    assert len(input_pdf) == load(
        spark, medium_tables, "regress_predict"
    ).count() and predictions.notna().equals(is_complete)
    diffs = (
        predictions[is_complete]
        - _build_design_matrix(input_pdf[is_complete]) @ _fit_least_squares(examples)[0]
    )
    assert np.sqrt(np.mean(diffs**2)) < 0.02 * examples.label.std()
