"""Shared model selection utilities: tuning results, hyperparameter ranking and feature ranking."""

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from reelmill.workspace import create_local_df

Model = TypeVar("Model")


@dataclass(frozen=True)
class TuningResult(Generic[Model]):
    """A grid search result: the ``grid`` of scores, the ``best`` parameters, and the ``model`` refitted with them."""

    grid: DataFrame
    best: dict
    model: Model

    @property
    def winner(self) -> dict:
        """The best parameters and their cross-validated score."""
        return self.grid.filter("is_best").drop("is_best").first().asDict()


def rank_features(spark: SparkSession, importances: Mapping[str, float]) -> DataFrame:
    """Return each ``feature`` with its ``importance`` and ``rank``, ordered by descending importance, then by name."""
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    rows = [
        (feature, importances[feature], rank)
        for rank, feature in enumerate(ranked, start=1)
    ]
    return create_local_df(spark, rows, "feature STRING, importance DOUBLE, rank INT")


def rank_settings(
    spark: SparkSession,
    fold_scores: Mapping[tuple, Sequence[float | None]],
    param_schema: str,
    score_column: str,
    higher_is_better: bool = False,
) -> tuple[DataFrame, dict]:
    """Average the non-null fold scores per parameter set; return the grid, with ``is_best``, and the best parameters.

    Ties go to the lowest parameter values, which give the simplest model.
    """
    means = {}
    for params, scores in fold_scores.items():
        valid_scores = [score for score in scores if score is not None]
        means[params] = statistics.fmean(valid_scores) if valid_scores else None
    sign = -1 if higher_is_better else 1
    best_params = min(
        means,
        key=lambda params: (means[params] is None, sign * (means[params] or 0), params),
    )
    rows = [(*params, means[params], params == best_params) for params in sorted(means)]
    grid_df = create_local_df(
        spark, rows, f"{param_schema}, {score_column} DOUBLE, is_best BOOLEAN"
    )
    return grid_df, dict(zip(grid_df.columns, best_params))
