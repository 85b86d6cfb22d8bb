"""Tests that physical plans have the structure needed to scale to large and skewed inputs."""

import re

import pytest

from reelmill.plans import (
    classification,
    clustering,
    evaluation,
    rankings,
    recommendations,
    regression,
)


@pytest.fixture
def explain(spark, small_tables, capsys):
    def capture_plan(query, mode="formatted"):
        query(spark, small_tables).explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_likes_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain(recommendations.co_like_counts)
    assert "GreaterThan(rating,3.0)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        recommendations.co_like_counts,
        recommendations.top_partners,
        recommendations.user_recommendations,
        rankings.ranked_titles,
        evaluation.roc_curve,
        regression.prediction_profile,
    ],
)
def test_large_queries_avoid_single_partitions_cross_joins_and_python_udfs(
    explain, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", explain(query)
    )


@pytest.mark.parametrize(
    "query", [recommendations.top_partners, rankings.top_movies_per_genre]
)
def test_top_k_limit_is_applied_before_shuffle(explain, query):
    assert "row_number(), 10, Partial" in explain(query)


@pytest.mark.parametrize(
    "query", [clustering.assign_nearest, classification.decision_paths]
)
def test_scoring_avoids_shuffles_and_python_udfs(explain, query):
    assert not re.search("Exchange|Python|Arrow|from_json", explain(query))


@pytest.mark.parametrize(
    "query", [clustering.silhouette_and_cost, classification.tree_classifier]
)
def test_codegen_methods_stay_below_jit_size_limit(explain, configure, query):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(query, "codegen"))))
        < 8000
    )
