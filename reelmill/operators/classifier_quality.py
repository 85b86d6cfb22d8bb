"""Confusion matrices, F-scores and ROC curves for binary classifiers.

The input has a ``score`` (the probability of class 1) and a ``label`` of 0 or 1. An optional ``weight`` is
the number of samples a row represents. ``group_cols`` lists the columns that identify each classifier.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.numeric import all_finite
from reelmill.functions.sqltext import double
from reelmill.operators.ordering import running_sums, top_per_group
from reelmill.workspace import materialize, materialize_summary, broadcast_if_small

# Beta for the F-score. Values below 1 favour precision over recall.
BETA = 0.2

# AUC credit for a positive-negative pair with tied scores, by tie-handling strategy.
TIE_CREDITS = {"pessimistic": 0.0, "linear": 0.5, "optimistic": 1.0}

_GRID_CELLS = 4096
_ROUNDING_MARGIN = 1e-12


def clean_scores(score_log: DataFrame) -> DataFrame:
    """Keep the rows of a score log or stream with a finite score and a 0/1 label, and deduplicate them."""
    return score_log.filter(
        all_finite(["score"]) & F.col("label").isin(0, 1)
    ).distinct()


def compute_confusion_metrics(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = 0.5,
    beta: float = BETA,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn`` and ``fn`` in one pass, predicting class 1 for scores above ``threshold``.

    Also adds ``precision``, ``recall`` and ``f_beta``, which are null where undefined.
    """
    return _with_rates(
        _with_class_counts(scored)
        .groupBy(*group_cols)
        .agg(*_confusion_cells(threshold)),
        beta,
    )


def thresholds(
    scored: DataFrame, group_cols: Sequence[str] = (), few_scores: bool = False
) -> DataFrame:
    """Compute cumulative counts per distinct score, the input to the ROC metrics.

    ``positives`` and ``negatives`` count the samples with that score, ``tp`` and ``fp`` those with at least
    that score, and ``step`` ranks the scores in descending order. Set ``few_scores`` when the model bounds
    the number of distinct scores, as a decision tree does with its leaves.
    """
    counts = (
        _with_class_counts(scored).groupBy(*group_cols, "score").agg(*_class_counts())
    )
    sums = {"tp": F.col("positives"), "fp": F.col("negatives"), "step": F.lit(1)}
    return running_sums(counts, [F.desc("score")], sums, group_cols, small=few_scores)


def roc_curves(
    threshold_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the points (``ties``, ``seq``, ``fpr``, ``tpr``) of three ROC curves from :func:`thresholds` output.

    The linear curve interpolates diagonally across tied scores. The pessimistic curve steps right and then up,
    and the optimistic curve up and then right.
    """
    points_sql = """stack(8,
        'linear',      0L,           0L,             0L,
        'pessimistic', 0L,           0L,             0L,
        'optimistic',  0L,           0L,             0L,
        'linear',      step,         fp,             tp,
        'pessimistic', 2 * step - 1, fp,             tp - positives,
        'pessimistic', 2 * step,     fp,             tp,
        'optimistic',  2 * step - 1, fp - negatives, tp,
        'optimistic',  2 * step,     fp,             tp) AS (ties, seq, across, up)"""
    return (
        threshold_counts.filter("tp_total > 0 AND fp_total > 0")
        .selectExpr("*", points_sql)
        .filter("seq > 0 OR step = 1")
        .select(
            *group_cols,
            "ties",
            "seq",
            F.expr("across / fp_total AS fpr"),
            F.expr("up / tp_total AS tpr"),
        )
    )


def compute_roc_auc(
    threshold_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each curve's exact ``auc_<ties>`` from :func:`thresholds` output; null if a class is absent."""
    return threshold_counts.groupBy(*group_cols).agg(*_auc_columns())


def report(
    threshold_counts: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = 0.5,
    beta: float = BETA,
) -> DataFrame:
    """Return the :func:`compute_confusion_metrics` and :func:`compute_roc_auc` columns from :func:`thresholds`."""
    metrics = _with_rates(
        threshold_counts.groupBy(*group_cols).agg(
            *_confusion_cells(threshold), *_auc_columns()
        ),
        beta,
    )
    return metrics.select(
        *sorted(metrics.columns, key=lambda column: column.startswith("auc_"))
    )


def best_threshold(
    threshold_counts: DataFrame, group_cols: Sequence[str] = (), beta: float = BETA
) -> DataFrame:
    """Select the threshold with the best F-score from :func:`thresholds` output; ties go to the highest threshold."""
    # Integer weights keep equal F-scores bit-identical in floating point.
    fn_weight, fp_weight = (Fraction(str(beta)) ** 2).as_integer_ratio()
    tp_weight = fn_weight + fp_weight
    candidates = (
        threshold_counts.filter("tp_total > 0")
        .select(
            *group_cols,
            F.col("score").alias("threshold"),
            "tp",
            "fp",
            F.expr("tp_total - tp AS fn"),
        )
        .selectExpr(
            "*",
            f"{tp_weight} * tp / ({tp_weight} * tp + {fp_weight} * fp + {fn_weight} * fn) AS f_beta",
        )
    )
    return top_per_group(
        candidates, group_cols, [F.desc("f_beta"), F.desc("threshold")], 1
    ).drop("rank")


def compute_roc_auc_bounds(
    scored: DataFrame, group_cols: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Bound the linear ROC AUC by ``auc_low`` and ``auc_high``, at most ``tolerance`` apart, without sorting.

    Scores are binned into a histogram. The order of two samples is known unless they share a bin with several
    distinct scores, and those pairs account for the gap between the bounds. One pass usually suffices;
    otherwise, dense bins are subdivided. ``auc`` is the midpoint and ``n`` is the number of samples.
    Classifiers missing either class are omitted.
    """
    tolerance -= 4 * _ROUNDING_MARGIN
    df = scored.selectExpr("*", "0D AS grid_low", "1D AS grid_high")
    levels: list[DataFrame] = []
    while True:
        df = df.withColumn("cell", _grid_cell())
        score_range = F.min("score").alias("low"), F.max("score").alias("high")
        bins = (
            _with_class_counts(df)
            .groupBy(*group_cols, "grid_low", "cell")
            .agg(*_class_counts(), *score_range)
        )
        bins = materialize_summary(bins, "cells")
        levels.append(bins.withColumn("level", F.lit(len(levels))))
        bounds = _aggregate_auc_bounds(reduce(DataFrame.union, levels), group_cols)
        unconverged = bounds.filter(F.col("auc_high") - F.col("auc_low") > tolerance)
        if unconverged.isEmpty():
            break
        # The gap is within tolerance once no bin with multiple scores holds more than this share of the positives.
        dense_bins = bins.join(unconverged, list(group_cols)).filter(
            (F.col("low") < F.col("high"))
            & (F.col("positives") > tolerance / 2 * F.col("all_positives"))
        )
        dense_bins = materialize_summary(
            dense_bins.select(*group_cols, "grid_low", "cell", "low", "high"), "crowded"
        )
        df = df.join(broadcast_if_small(dense_bins), [*group_cols, "grid_low", "cell"])
        df = df.select(
            *scored.columns,
            F.col("low").alias("grid_low"),
            F.col("high").alias("grid_high"),
        )
        df = materialize(df, "crowded-rows")
    return bounds.select(
        *group_cols,
        "n",
        F.expr("(auc_low + auc_high) / 2 AS auc"),
        F.greatest(F.col("auc_low") - _ROUNDING_MARGIN, F.lit(0.0)).alias("auc_low"),
        F.least(F.col("auc_high") + _ROUNDING_MARGIN, F.lit(1.0)).alias("auc_high"),
    )


def _grid_cell() -> Column:
    """Return the bin index. It is non-decreasing in the score and always differs for the grid's two endpoints."""
    normalized_score = "(score - grid_low) / (grid_high - grid_low)"
    return F.expr(f"int(least(greatest({normalized_score}, 0D), 1D) * {_GRID_CELLS})")


def _aggregate_auc_bounds(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate bin counts into AUC bounds.

    Each pair of samples is ordered at the first level that separates them, counted as a tie, or left unresolved.
    """
    grid_window = Window.partitionBy(*group_cols, "level", "grid_low")
    cumulative_negatives = F.sum("negatives").over(grid_window.orderBy("cell"))
    ranked_bins = bins.withColumns(
        {
            "below": cumulative_negatives - F.col("negatives"),
            "above": F.sum("negatives").over(grid_window) - cumulative_negatives,
            "half_tied": F.expr("IF(low = high, negatives / 2, 0D)"),
        }
    )
    totals = ranked_bins.groupBy(*group_cols).agg(
        F.expr("sum(IF(level = 0, positives, 0)) AS all_positives"),
        F.expr("sum(IF(level = 0, negatives, 0)) AS all_negatives"),
        F.expr("sum(positives * (below + half_tied)) AS won"),
        F.expr("sum(positives * (above + half_tied)) AS lost"),
    )
    return totals.filter("all_positives > 0 AND all_negatives > 0").selectExpr(
        "*",
        "all_positives + all_negatives AS n",
        "try_divide(won, double(all_positives) * all_negatives) AS auc_low",
        "1 - try_divide(lost, double(all_positives) * all_negatives) AS auc_high",
    )


def _with_class_counts(scored: DataFrame) -> DataFrame:
    """Add each row's weighted ``positives`` and ``negatives`` counts."""
    weight = "weight" if "weight" in scored.columns else "1L"
    positives = f"IF(label = 1, {weight}, 0)"
    negatives = f"IF(label = 1, 0, {weight})"
    return scored.selectExpr(
        "*", f"{positives} AS positives", f"{negatives} AS negatives"
    )


def _class_counts() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("positives", "negatives")]


def _confusion_cells(threshold: float) -> list[Column]:
    predicted_positive = f"score > {double(threshold)}"
    cells = {
        "tp": f"IF({predicted_positive}, positives, 0)",
        "fp": f"IF({predicted_positive}, negatives, 0)",
        "tn": f"IF({predicted_positive}, 0, negatives)",
        "fn": f"IF({predicted_positive}, 0, positives)",
    }
    return [
        F.expr(f"nvl(sum({count_sql}), 0) AS {cell}")
        for cell, count_sql in cells.items()
    ]


def _with_rates(counts: DataFrame, beta: float) -> DataFrame:
    rates = counts.selectExpr(
        "*", "try_divide(tp, tp + fp) AS precision", "try_divide(tp, tp + fn) AS recall"
    )
    precision = F.col("precision")
    recall = F.col("recall")
    return rates.withColumn(
        "f_beta",
        F.try_divide((1 + beta**2) * precision * recall, beta**2 * precision + recall),
    )


def _auc_columns() -> list[Column]:
    """Build the AUC aggregates: for each negative, count the higher-scoring positives plus the credit for ties."""
    num_pairs = "double(sum(positives)) * sum(negatives)"
    return [
        F.expr(
            f"try_divide(sum((tp - positives + {double(credit)} * positives) * negatives), {num_pairs}) AS auc_{strategy}"
        )
        for strategy, credit in TIE_CREDITS.items()
    ]
