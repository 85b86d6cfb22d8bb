"""Tests that quantiles meet their error bound under any partitioning and that no single task merges all sketches."""

import numpy as np
import pytest

from reelmill.operators import quantiles as settings
from reelmill.operators.quantiles import quantiles
from tests.support import assert_rows_equal


@pytest.mark.parametrize("teams", [1, 5, 256])
def test_rank_error_is_bounded_with_sorted_values_ties_and_skewed_partitions(
    spark, monkeypatch, teams
):
    monkeypatch.setattr(settings, "TEAMS", teams)
    ids_df = spark.range(0, 30_000, numPartitions=2).union(
        spark.range(30_000, 31_000, numPartitions=10)
    )
    df = ids_df.selectExpr(
        "id AS rising",
        "if(id % 3 = 0, 7, id % 100) AS tied",
        "xxhash64(id) / 1e9D AS random",
    )
    sorted_values = {
        column: np.sort(values) for column, values in df.toPandas().items()
    }
    actual = quantiles(df, df.columns, [4, 10], accuracy=200).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 3 * (3 + 9)
    for feature, n_buckets, quantile_index, value in actual:
        rank_low, rank_high = (
            np.searchsorted(sorted_values[feature], value, side) / 31_000
            for side in ("left", "right")
        )
        assert (
            rank_low < rank_high
            and rank_low - 2 / 200 <= quantile_index / n_buckets <= rank_high + 2 / 200
        )


def test_quantiles_are_exact_for_small_input_and_ignore_nulls(table):
    df = table("`a.b` INT, nothing DOUBLE", [(1, None), (None, None), (2, None)])
    expected = [("a.b", 4, 1, 1.0), ("a.b", 4, 2, 1.0), ("a.b", 4, 3, 2.0)]
    assert_rows_equal(quantiles(df, df.columns, [4], accuracy=100), expected)
    assert quantiles(df.limit(0), df.columns, [4], accuracy=100).isEmpty()


def test_plan_has_no_single_partition_stage(spark, capsys):
    quantiles(spark.range(100), ["id"], [10], accuracy=100).explain()
    assert "SinglePartition" not in capsys.readouterr().out
