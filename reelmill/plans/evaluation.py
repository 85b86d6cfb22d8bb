"""Evaluate classifiers and regressors from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import classifier_quality, regressor_quality
from reelmill.sources.tables import load

_MODEL_KEY = ["model"]


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion counts, precision, recall and F0.2 at a threshold of 0.5."""
    return classifier_quality.compute_confusion_metrics(
        _scores(spark, data_dir), _MODEL_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's full ROC curve under three tie-handling strategies."""
    return classifier_quality.roc_curves(
        _compute_thresholds(spark, data_dir), _MODEL_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each classifier and tie-handling strategy."""
    auc_df = classifier_quality.compute_roc_auc(
        _compute_thresholds(spark, data_dir), _MODEL_KEY
    )
    columns = [
        F.col(f"auc_{strategy}").alias(strategy)
        for strategy in classifier_quality.TIE_CREDITS
    ]
    return auc_df.unpivot(_MODEL_KEY, columns, "ties", "auc")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximises each classifier's F0.2."""
    return classifier_quality.best_threshold(
        _compute_thresholds(spark, data_dir), _MODEL_KEY
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guaranteed bounds on each classifier's ROC AUC, at most 0.002 apart, without sorting scores."""
    return classifier_quality.compute_roc_auc_bounds(
        _scores(spark, data_dir), _MODEL_KEY
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regressor's RMSE and R2 on the cases it scored, and rank the models."""
    metrics = regressor_quality.regression_metrics(
        _load_predictions(spark, data_dir).distinct(), _MODEL_KEY
    )
    return regressor_quality.rank_models(metrics)


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the linear and boosted predictions for each case, weighted 1:2."""
    blended = regressor_quality.blend(2).alias("prediction")
    return _load_paired_predictions(spark, data_dir).select("case_id", blended, "label")


def blend_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blend's RMSE for boosted model weights from 0 (linear model only) to 14."""
    return regressor_quality.blend_sweep(_load_paired_predictions(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_quality.clean_scores(load(spark, data_dir, "classifier_log"))


def _compute_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_quality.thresholds(_scores(spark, data_dir), _MODEL_KEY)


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_quality.clean_predictions(load(spark, data_dir, "regressor_log"))


def _load_paired_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_quality.pair_predictions(
        _load_predictions(spark, data_dir), "case_id", "linear", "boosted"
    )
