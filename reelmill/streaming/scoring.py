"""Score arriving rows with a stored model, appending each to ``<root>/predictions`` once.

The model is fitted and stored on a job's first start. Every start loads it from the root, so a restarted
job scores with the same model even if the labelled rows have changed since.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.numeric import all_finite
from reelmill.learning.linear import LinearModel, fit_least_squares
from reelmill.learning.trees.classifier import TreeClassifier
from reelmill.operators import outliers
from reelmill.operators.moments import compute_moments
from reelmill.sources.journal import Journal
from reelmill.sources.tables import CATEGORIES, MEASURES, ROW_ID
from reelmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, append_to_table

CLASS_PREDICTION_SCHEMA = "id STRING, probability DOUBLE, prediction INT"
VALUE_PREDICTION_SCHEMA = "id STRING, status STRING, prediction DOUBLE"


def score_classes(
    train_df: DataFrame,
    stream_df: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Classify rows of categorical features with a decision tree fitted to ``train_df``."""
    spark = stream_df.sparkSession
    model_dir = f"{root}/model"
    tree = TreeClassifier.load(spark, model_dir)
    if tree is None:
        TreeClassifier.fit(train_df, CATEGORIES).save(spark, model_dir)
        tree = TreeClassifier.load(spark, model_dir)
    scored = tree.transform(stream_df).select(
        F.col(ROW_ID).alias("id"), "probability", "prediction"
    )
    return append_to_table(scored, root, "predictions", trigger)


def score_values(
    train_df: DataFrame,
    stream_df: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Score rows of numeric features with a least-squares model fitted to ``train_df``.

    ``status`` is ``incomplete`` for a row that can't be scored, ``outlier`` for one outside the training data's
    five-sigma bounds, and ``ok`` otherwise. All predictions are null if the fit has no unique solution.
    """
    model_journal = Journal(stream_df.sparkSession, f"{root}/model")
    if not model_journal.length:
        model = fit_least_squares(compute_moments(train_df, [*MEASURES, "label"]))
        model_journal.append(
            {
                "model": model and asdict(model),
                "bounds": outliers.fit_bounds(train_df, MEASURES),
            }
        )
    record = model_journal.latest()
    status = (
        F.when(~all_finite(MEASURES), "incomplete")
        .when(outliers.is_outlier(record["bounds"]), "outlier")
        .otherwise("ok")
    )
    prediction = (
        LinearModel(**record["model"]).prediction()
        if record["model"]
        else F.lit(None).cast("double")
    )
    scored = stream_df.select(
        F.col(ROW_ID).alias("id"),
        status.alias("status"),
        prediction.alias("prediction"),
    )
    return append_to_table(scored, root, "predictions", trigger)
