"""Tests for model metrics, checked against hand-computed values, brute-force pair counting and MLlib evaluators."""

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator

from reelmill.operators import classifier_quality as quality
from reelmill.operators import regressor_quality
from reelmill.plans import evaluation, exploration, inputs
from tests import brute_force
from tests.support import assert_rows_equal

SCORES_SCHEMA = "model STRING, score DOUBLE, label INT"
TIED_SCORES = [
    ("m", *case)
    for case in [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.4, 0), (0.1, 0)]
]


def test_confusion_matrix_and_f_score_match_hand_computed_values(table):
    assert_rows_equal(
        quality.compute_confusion_metrics(
            table(SCORES_SCHEMA, TIED_SCORES), threshold=0.3
        ),
        [(3, 2, 1, 0, 0.6, 1.0, 0.609375)],
    )


def test_roc_curve_and_auc_match_hand_computed_values(table):
    thresholds_df = quality.thresholds(table(SCORES_SCHEMA, TIED_SCORES))
    assert_rows_equal(quality.compute_roc_auc(thresholds_df), [(6 / 9, 7 / 9, 8 / 9)])
    points = [(0.0, 0.0), (0.0, 1 / 3), (1 / 3, 2 / 3), (2 / 3, 1.0), (1.0, 1.0)]
    curve_df = quality.roc_curves(thresholds_df).where("ties = 'linear'").drop("ties")
    assert_rows_equal(curve_df, [(seq, *point) for seq, point in enumerate(points)])


def _generate_edge_case_scores():
    """Generate model scores that are continuous, tied, all or partly in a very narrow range, or extremely large."""
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=1500)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels)))
    multiscale_scores = np.where(
        base_scores < 0.7, 0.25 + base_scores * 1e-10, base_scores
    )
    scores = {
        "smooth": base_scores,
        "tied": base_scores.round(1),
        "sliver": 0.5 + base_scores * 1e-7,
        "nested": multiscale_scores,
    }
    scores["huge"] = (base_scores - 0.5) * 1.7e308 * 2
    rows = [
        (model, score, label)
        for model in scores
        for score, label in zip(scores[model], labels)
    ]
    return scores, labels, rows


def test_exact_auc_matches_brute_force(table, as_if_large):
    scores, labels, rows = _generate_edge_case_scores()
    auc_df = quality.compute_roc_auc(
        quality.thresholds(table(SCORES_SCHEMA, rows), ["model"]), ["model"]
    )
    assert_rows_equal(
        auc_df,
        [
            (m, *(brute_force.roc_auc(scores[m], labels, c) for c in (0, 0.5, 1)))
            for m in scores
        ],
    )


def test_auc_bounds_are_tight_and_contain_exact_auc(table):
    scores, labels, rows = _generate_edge_case_scores()
    bounds = quality.compute_roc_auc_bounds(
        table(SCORES_SCHEMA, [*rows, ("one class", 0.5, 1)]), ["model"]
    ).collect()
    assert {row.model: row.n for row in bounds} == dict.fromkeys(scores, len(labels))
    for row in bounds:
        assert (
            0
            <= row.auc_low
            <= brute_force.roc_auc(scores[row.model], labels)
            <= row.auc_high
            <= 1
        )
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.002


def test_approx_roc_auc_query_bounds_contain_exact_auc(spark, medium_tables):
    exact_auc = {
        row.model: row.auc
        for row in evaluation.roc_auc(spark, medium_tables)
        .where("ties = 'linear'")
        .collect()
    }
    estimates = evaluation.approx_roc_auc(spark, medium_tables).collect()
    assert len(estimates) == len(exact_auc) == 3
    for row in estimates:
        assert (
            row.auc_low - 1e-12
            <= exact_auc[row.model]
            <= row.auc_high + 1e-12
            <= row.auc_low + 0.002
        )


def test_approx_deciles_stay_within_rank_error_bound(spark, medium_tables):
    pdf = inputs.measures(spark, medium_tables).toPandas()
    deciles_df = exploration.approx_feature_deciles(spark, medium_tables)
    assert deciles_df.count() == 8 * 9
    for feature, decile, value in deciles_df.collect():
        rank_low = (pdf[feature] < value).sum()
        rank_high = (pdf[feature] <= value).sum()
        assert (
            rank_low - 1 <= (decile / 10 + 0.001) * len(pdf)
            and (decile / 10 - 0.001) * len(pdf) <= rank_high + 1
        )
        assert rank_low < rank_high


def test_regression_metrics_match_mllib_evaluator(table):
    scored_df = table(
        "prediction DOUBLE, label DOUBLE",
        np.random.default_rng(0).normal(size=(100, 2)).tolist(),
    )
    expected = [
        RegressionEvaluator(metricName=metric).evaluate(scored_df)
        for metric in ("rmse", "r2")
    ]
    assert_rows_equal(
        regressor_quality.regression_metrics(scored_df), [(100, *expected)]
    )


def test_blend_can_outperform_both_models(table):
    predictions_df = table(
        "base DOUBLE, other DOUBLE, label DOUBLE",
        [(11.0, 8.0, 10.0), (19.0, 22.0, 20.0)],
    )
    assert_rows_equal(
        regressor_quality.blend_sweep(predictions_df, range(3)),
        [(0, 2, 1.0), (1, 2, 0.5), (2, 2, 1.0)],
    )
