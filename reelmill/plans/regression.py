"""Linear, decision tree and boosted tree regression on the numeric dataset."""

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs.regression import (
    SEARCHES,
    compare_regressors,
    regress_table,
    report_best_models,
    select_model,
)
from reelmill.learning import linear
from reelmill.learning.trees.regressors import fit_boosted, fit_tree
from reelmill.learning.tuning import rank_features
from reelmill.operators import outliers, profiles
from reelmill.operators.moments import (
    Moments,
    compute_moments,
    compute_moments_by_group,
)
from reelmill.operators.regressor_quality import regression_metrics
from reelmill.operators.sampling import (
    TRAIN,
    VALIDATION,
    train_and_validation,
    with_split,
)
from reelmill.plans import inputs
from reelmill.sources.tables import MEASURES, table_path
from reelmill.workspace import run_concurrently, new_scratch_path, create_local_df

log = logging.getLogger(__name__)

_COLUMNS = (*MEASURES, "label")


def linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares coefficients per standard deviation, their standard errors, and training metrics."""
    moments = compute_moments(inputs.numeric_examples(spark, data_dir), _COLUMNS)
    model = linear.fit_least_squares(moments)
    rows = []
    if model and moments.n > len(_COLUMNS):
        stderr = linear.standard_errors(model, moments)
        metrics = (moments.n, model.rmse(moments), model.r2(moments))
        rows = [
            (term, coef, stderr[term], *metrics)
            for term, coef in model.terms(scaled=True).items()
        ]
    schema = "term STRING, coefficient DOUBLE, std_error DOUBLE, n BIGINT, rmse DOUBLE, r2 DOUBLE"
    return create_local_df(spark, rows, schema)


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an elastic net (penalty 0.3, L1 ratio 0.8); return scaled coefficients and training metrics."""
    moments = compute_moments(inputs.numeric_examples(spark, data_dir), _COLUMNS)
    rows = []
    if moments.varies[-1]:
        model = linear.elastic_net(moments, penalty=0.3, l1_share=0.8)
        model.save(spark, model_path := new_scratch_path(spark, "elastic-net"))
        log.info("the model is stored in %s", model_path)
        rows = [
            (*term, model.rmse(moments), model.r2(moments))
            for term in model.terms(scaled=True).items()
        ]
    return create_local_df(
        spark, rows, "term STRING, coefficient DOUBLE, rmse DOUBLE, r2 DOUBLE"
    )


def refit_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares with and without five-sigma outliers to show their influence on the model."""
    examples = inputs.numeric_examples(spark, data_dir)
    empty_moments = Moments.empty(_COLUMNS)
    groups = compute_moments_by_group(
        examples, _COLUMNS, outliers.is_outlier(outliers.fit_bounds(examples, MEASURES))
    )
    inlier_moments = groups.get(False, empty_moments)
    rows = []
    for variant, moments in {
        "all": inlier_moments + groups.get(True, empty_moments),
        "inliers": inlier_moments,
    }.items():
        if model := linear.fit_least_squares(moments):
            rows += [
                (variant, *term, moments.n, model.rmse(moments))
                for term in model.terms().items()
            ]
    return create_local_df(
        spark,
        rows,
        "variant STRING, term STRING, coefficient DOUBLE, n BIGINT, rmse DOUBLE",
    )


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares predictions with their labels and features, numbered in label order."""
    examples = inputs.numeric_examples(spark, data_dir)
    model = linear.fit_least_squares(compute_moments(examples, _COLUMNS))
    scored = (
        model.transform(examples)
        if model
        else examples.filter("false").withColumn("prediction", F.lit(0.0))
    )
    return profiles.prediction_profile(scored, MEASURES)


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth five on the training set and score every labelled row."""
    examples = inputs.numeric_examples(spark, data_dir)
    tree = fit_tree(train_and_validation(examples, "id")[0], MEASURES)
    return tree.transform(with_split(examples, "id")).select(
        "id", "subset", "label", "leaf", "prediction"
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by how much their splits reduce a tree's squared error."""
    return rank_features(
        spark,
        fit_tree(inputs.numeric_examples(spark, data_dir), MEASURES).importances(),
    )


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten boosted trees on the training set and score every labelled row."""
    examples = inputs.numeric_examples(spark, data_dir)
    ensemble = fit_boosted(train_and_validation(examples, "id")[0], MEASURES)
    return ensemble.transform(with_split(examples, "id")).select(
        "id", "subset", "label", "prediction"
    )


def regressor_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and validation RMSE and R2 for the untuned elastic net, decision tree and boosted trees."""
    examples = inputs.numeric_examples(spark, data_dir)
    train = train_and_validation(examples, "id")[0]
    scored = with_split(examples, "id")
    trainers = {
        "linear": lambda: linear.elastic_net(
            compute_moments(train, _COLUMNS), penalty=0.3, l1_share=0.8
        ),
        "tree": lambda: fit_tree(train, MEASURES),
        "boosted": lambda: fit_boosted(train, MEASURES),
    }
    for family, model in zip(
        trainers, run_concurrently(spark, lambda trainer: trainer(), trainers.values())
    ):
        scored = model.transform(scored).withColumnRenamed("prediction", family)
    predictions = scored.unpivot(
        ["subset", "label"], list(trainers), "model", "prediction"
    )
    metrics = {
        row[:2]: row[2:]
        for row in regression_metrics(predictions, ["model", "subset"]).collect()
    }
    rows = [
        (*key, *metrics.get(key, (0, None, None)))
        for key in itertools.product(trainers, (TRAIN, VALIDATION))
    ]
    return create_local_df(
        spark, rows, "model STRING, subset STRING, n BIGINT, rmse DOUBLE, r2 DOUBLE"
    )


def tune_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of 24 elastic net configurations; the best is refitted and validated."""
    return select_model(
        inputs.numeric_examples(spark, data_dir), SEARCHES["linear"]
    ).tuning.grid


def tune_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of 15 decision tree configurations; the best is refitted and validated."""
    return select_model(
        inputs.numeric_examples(spark, data_dir), SEARCHES["tree"]
    ).tuning.grid


def tune_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of six boosting configurations; the best is refitted and validated."""
    return select_model(
        inputs.numeric_examples(spark, data_dir), SEARCHES["boosted"]
    ).tuning.grid


def tuned_regressor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best hyperparameters for each of the three model families, with validation RMSE and R2."""
    return report_best_models(inputs.numeric_examples(spark, data_dir))


def tuned_linear_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned linear model's validation predictions with their features, in label order."""
    train, validation = train_and_validation(
        inputs.numeric_examples(spark, data_dir), "id"
    )
    return profiles.prediction_profile(
        linear.tune_linear(train, MEASURES).model.transform(validation), MEASURES
    )


def regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regression job and read back its predictions."""
    train_path = table_path(data_dir, "regress_train")
    predict_path = table_path(data_dir, "regress_predict")
    return regress_table(
        spark, train_path, predict_path, new_scratch_path(spark, "values")
    ).predictions


def regressor_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three tuned model families and 15 blends on the same validation set."""
    return compare_regressors(spark, table_path(data_dir, "regress_train")).ranking
