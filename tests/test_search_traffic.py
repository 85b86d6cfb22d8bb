"""Tests that the bytes fetched during tree hyperparameter search do not scale with the task count."""

import pytest

from reelmill.learning.trees import boosting, deep, regressors
from reelmill.sources.tables import MEASURES


@pytest.fixture
def growth(spark, fetched_bytes):
    """Return a function that computes the ratio of bytes a search fetches with 16 tasks versus 4."""
    feature_exprs = [
        f"double(pmod(xxhash64(id, '{column}'), 1000)) AS {column}"
        for column in MEASURES
    ]

    def measure_fetched_bytes(search, n_tasks):
        fetched_bytes.clear()
        df = spark.range(0, 20_000, numPartitions=n_tasks).selectExpr(
            "id", *feature_exprs
        )
        search(df.selectExpr("*", f"{' + '.join(MEASURES)} AS label"))
        return sum(fetched_bytes)

    return lambda search: measure_fetched_bytes(search, 16) / measure_fetched_bytes(
        search, 4
    )


def test_tree_search_fetched_bytes_do_not_scale_with_task_count(growth, monkeypatch):
    monkeypatch.setattr(deep, "_ROWS_PER_TASK", 10)
    assert (
        growth(
            lambda df: regressors.tune_tree(df, MEASURES, depths=[7], bin_limits=[100])
        )
        < 1.2
    )


def test_boosting_search_fetched_bytes_do_not_scale_with_task_count(
    growth, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 10)
    assert (
        growth(
            lambda df: boosting.tune_boosted(df, MEASURES, depths=[8], tree_counts=[1])
        )
        < 1.2
    )
