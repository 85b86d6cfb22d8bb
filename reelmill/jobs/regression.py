"""Train regressors on labelled numeric rows to score new rows or compare model families."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.functions.numeric import all_finite
from reelmill.learning.linear import tune_linear
from reelmill.learning.trees.boosting import tune_boosted
from reelmill.learning.trees.regressors import tune_tree
from reelmill.learning.tuning import TuningResult
from reelmill.operators import outliers
from reelmill.operators.cleaning import filter_finite_rows
from reelmill.operators.regressor_quality import (
    BLEND_WEIGHTS,
    blend,
    compute_rmse_by_model,
    rank_models,
    regression_metrics,
)
from reelmill.operators.sampling import train_and_validation
from reelmill.sources.outputs import write_predictions
from reelmill.sources.store import TableStore
from reelmill.sources.tables import (
    MEASURE_SCHEMA,
    MEASURES,
    ROW_ID,
    TARGET,
    read_feature_table,
)
from reelmill.workspace import run_concurrently, create_local_df

log = logging.getLogger(__name__)

Search = Callable[..., TuningResult]

SEARCHES: Mapping[str, Search] = {
    "linear": tune_linear,
    "tree": tune_tree,
    "boosted": tune_boosted,
}

_BEST_MODELS_SCHEMA = (
    "model STRING, penalty DOUBLE, l1_share DOUBLE, max_iter INT, max_depth INT, max_bins INT, n_trees INT, "
    "mean_rmse DOUBLE, n BIGINT, rmse DOUBLE, r2 DOUBLE"
)


@dataclass(frozen=True)
class ModelSelection:
    """A tuning result and the refitted model's ``validation`` metrics: ``n``, ``rmse`` and ``r2``."""

    tuning: TuningResult
    validation: dict


@dataclass(frozen=True)
class RegressionReport:
    """The written ``predictions``, the selected model, and data quality counts for the labelled rows."""

    predictions: DataFrame
    selection: ModelSelection
    incomplete_rows: int
    outlier_rows: int


@dataclass(frozen=True)
class ModelComparison:
    """The ``ranking`` of all models on the validation set, and the tuning result for each model family."""

    ranking: DataFrame
    tunings: dict[str, TuningResult]


def usable_examples(labelled: DataFrame) -> DataFrame:
    """Return ``id``, features and ``label`` for measure table rows whose features and target are all finite."""
    return filter_finite_rows(labelled, [*MEASURES, TARGET]).withColumnsRenamed(
        {ROW_ID: "id", TARGET: "label"}
    )


def select_model(
    examples: DataFrame, search: Search, seed: int = DEFAULT_SEED
) -> ModelSelection:
    """Run a hyperparameter search on 80% of the examples and evaluate the best model on the held-out 20%."""
    train, validation = train_and_validation(examples, "id", seed=seed)
    tuning = search(train, MEASURES, seed=seed)
    metrics = regression_metrics(tuning.model.transform(validation)).first().asDict()
    log.info("best setting %s; validation: %s", tuning.best, metrics)
    return ModelSelection(tuning, metrics)


def report_best_models(examples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return one row per ``model`` family with its best hyperparameters, their ``mean_rmse`` and validation metrics.

    Hyperparameters that don't apply to a family are null.
    """
    spark = examples.sparkSession
    schema = StructType.fromDDL(_BEST_MODELS_SCHEMA)
    selections = run_concurrently(
        spark, lambda search: select_model(examples, search, seed), SEARCHES.values()
    )
    records = [
        {"model": family} | s.tuning.winner | s.validation
        for family, s in zip(SEARCHES, selections)
    ]
    return create_local_df(
        spark, [list(map(record.get, schema.names)) for record in records], schema
    )


def regress_table(
    spark: SparkSession,
    labelled: str,
    unlabelled: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> RegressionReport:
    """Tune a linear model and write ``id,prediction`` for every unlabelled row.

    Both inputs are headerless CSV or Parquet with an id, seven features and a target. Outliers are
    counted but not removed; an unlabelled row with an invalid feature gets an empty prediction.
    """
    rows = read_feature_table(spark, labelled, MEASURE_SCHEMA)
    examples = usable_examples(rows)
    is_complete = all_finite([*MEASURES, TARGET])
    is_outlier = outliers.is_outlier(outliers.fit_bounds(examples, MEASURES))
    n_complete, n_incomplete, n_outliers = rows.agg(
        *map(F.count_if, [is_complete, ~is_complete, is_complete & is_outlier])
    ).first()
    log.info(
        "labelled rows dropped as incomplete: %d; kept although outliers: %d",
        n_incomplete,
        n_outliers,
    )
    if not n_complete:
        log.warning(
            "%s has no complete row to learn from, so every prediction is 0", labelled
        )

    selection = select_model(examples, tune_linear, seed)
    scored = selection.tuning.model.transform(
        read_feature_table(spark, unlabelled, MEASURE_SCHEMA)
    )
    predictions = write_predictions(scored, output, ROW_ID, "prediction")
    return RegressionReport(predictions, selection, n_incomplete, n_outliers)


def compare_regressors(
    spark: SparkSession,
    labelled: str,
    seed: int = DEFAULT_SEED,
    searches: Mapping[str, Search] = SEARCHES,
) -> ModelComparison:
    """Tune linear, tree and boosted models, and rank them alongside linear/boosted blends by validation RMSE."""
    examples = usable_examples(read_feature_table(spark, labelled, MEASURE_SCHEMA))
    train, validation = train_and_validation(examples, "id", seed=seed)
    search_results = run_concurrently(
        spark, lambda search: search(train, MEASURES, seed=seed), searches.values()
    )
    tunings = dict(zip(searches, search_results))
    for family, tuning in tunings.items():
        log.info("best %s setting: %s", family, tuning.best)
        validation = (
            tuning.model.transform(validation)
            .withColumnRenamed("prediction", family)
            .drop("leaf")
        )
    blends = {
        f"blend_{weight}": blend(weight, "linear", "boosted")
        for weight in BLEND_WEIGHTS
    }
    return ModelComparison(
        rank_models(
            compute_rmse_by_model(validation.withColumns(blends), [*tunings, *blends])
        ),
        tunings,
    )


def quarantine_outliers(
    store: TableStore, labelled: DataFrame, sigmas: float = outliers.SIGMAS
) -> int:
    """Split the complete rows of a measure table into tables ``inliers`` and ``outliers``.

    The bounds are fitted once on all complete rows. Returns the number of outliers.
    """
    complete_rows = filter_finite_rows(labelled, [*MEASURES, TARGET])
    is_outlier = outliers.is_outlier(
        outliers.fit_bounds(complete_rows, MEASURES, sigmas)
    )
    observation = Observation()
    observed_rows = complete_rows.observe(
        observation, F.count_if(is_outlier).alias("n")
    )
    columns_by_table = dict.fromkeys(("inliers", "outliers"), complete_rows.columns)
    store.replace_divided(
        observed_rows,
        F.when(is_outlier, "outliers").otherwise("inliers"),
        columns_by_table,
    )
    log.info("outliers set aside: %d", observation.get["n"])
    return observation.get["n"]
