"""Evaluation metrics for regression models and for weighted blends of two models."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.numeric import all_finite
from reelmill.functions.sqltext import double, name

BLEND_WEIGHTS = range(15)


def clean_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep rows with a finite ``estimate`` and ``target``, and rename those columns to ``prediction`` and ``label``."""
    valid_df = prediction_log.filter(all_finite(["estimate", "target"]))
    return valid_df.withColumnsRenamed({"estimate": "prediction", "target": "label"})


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``r2`` of ``prediction`` against ``label``. ``r2`` is null for a constant label."""
    mse_sql = "avg(pow(prediction - label, 2))"
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr(
            f"IF(min(label) < max(label), 1 - try_divide({mse_sql}, var_pop(label)), NULL) AS r2"
        ),
    )


def compute_rmse_by_model(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``rmse`` per ``model``, given a ``label`` column and one prediction column per model."""
    rmse_exprs = (
        f"sqrt(avg(pow({model} - label, 2))) AS {model}" for model in map(name, models)
    )
    summary = predictions.selectExpr("count(*) AS n", *rmse_exprs)
    return summary.unpivot("n", list(models), "model", "rmse").select(
        "model", "n", "rmse"
    )


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add ``rank`` to a table with one row per ``model``, ordering by ascending ``rmse``, then by name."""
    return metrics.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("rmse"), "model"))
    )


def pair_predictions(
    predictions: DataFrame, id_column: str, base_model: str, other_model: str
) -> DataFrame:
    """Return the ``base`` and ``other`` predictions and the base model's ``label`` for ids scored by both models.

    A single aggregation both deduplicates the rows and pivots the two models into columns.
    """
    is_base = F.col("model") == base_model
    is_other = F.col("model") == other_model
    grouped = predictions.filter(is_base | is_other).groupBy(id_column)
    return grouped.agg(
        F.max(F.when(is_base, F.col("prediction"))).alias("base"),
        F.max(F.when(is_other, F.col("prediction"))).alias("other"),
        F.max(F.when(is_base, F.col("label"))).alias("label"),
    ).dropna(subset=["base", "other"])


def blend(
    weight: float, base_column: str = "base", other_column: str = "other"
) -> Column:
    """Return the weighted mean of two predictions, weighting ``base_column`` by 1 and the other by ``weight``."""
    return F.expr(
        f"({name(base_column)} + {double(weight)} * {name(other_column)}) / {double(1 + weight)}"
    )


def blend_sweep(paired: DataFrame, weights: Iterable[int] = BLEND_WEIGHTS) -> DataFrame:
    """Compute the blend's ``n`` and ``rmse`` at each ``weight``, in one pass over :func:`pair_predictions` output."""
    blends = {str(weight): blend(weight) for weight in weights}
    return compute_rmse_by_model(paired.withColumns(blends), list(blends)).selectExpr(
        "int(model) AS weight", "n", "rmse"
    )
