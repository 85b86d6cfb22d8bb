"""Cached blocks produce the same sums regardless of partitioning and are unpersisted on exit."""

import numpy as np
import pytest

from reelmill.learning import blocks as block_settings
from reelmill.learning.blocks import Blocks


def _sum_ids(blocks):
    return blocks.total(lambda block: block["id"].sum(keepdims=True), (1,)).item()


def _count_persisted_rdds(spark):
    return len(spark.sparkContext._jsc.getPersistentRDDs())


def test_single_partition_is_repartitioned_across_cores(spark):
    with Blocks(
        spark.range(0, 1000, numPartitions=1), rows_per_task=100, block_rows=50
    ) as blocks:
        assert blocks.scan(lambda _: iter(()), "n INT").rdd.getNumPartitions() == 4
        assert (blocks.count, _sum_ids(blocks)) == (1000, 499_500)


def test_many_partial_sums_are_aggregated_on_executors(spark, monkeypatch):
    monkeypatch.setattr(block_settings, "DIRECT_SUM_LIMIT", 0)
    with Blocks(spark.range(0, 1000, numPartitions=20), rows_per_task=1) as blocks:
        assert _sum_ids(blocks) == 499_500


def test_fetched_bytes_do_not_grow_with_task_count(spark, fetched_bytes):
    vector = np.random.default_rng(0).random(150_000)
    with Blocks(spark.range(0, 1200, numPartitions=12), rows_per_task=1) as blocks:
        total = blocks.total(lambda block: vector * block["id"][-1], vector.shape)
    assert np.array_equal(
        total, sum(vector * last_id for last_id in range(99, 1200, 100))
    )
    assert sum(fetched_bytes) < 1.1 * vector.nbytes


def test_total_preserves_integers_and_edge_case_floats(spark):
    vector = np.array(
        [0, 1, 65_535, 65_536, 65_537, -1, 0.5, 1.5, 1e300, np.inf, -np.inf, np.nan]
    )
    with Blocks(spark.range(0, 1, numPartitions=1), rows_per_task=1) as blocks:
        assert np.array_equal(
            blocks.total(lambda _: vector, vector.shape), vector, equal_nan=True
        )


def test_updates_survive_cache_eviction(spark):
    with Blocks(spark.range(10), rows_per_task=10) as blocks:
        for step in range(1, 4):
            blocks.update(lambda block: {"id": block["id"] + 1})
            assert _sum_ids(blocks) == 45 + 10 * step
        spark.catalog.clearCache()
        assert _sum_ids(blocks) == 75


def test_cache_is_released_on_exception(spark):
    initial_count = _count_persisted_rdds(spark)
    with pytest.raises(KeyError), Blocks(spark.range(77), rows_per_task=10) as blocks:
        blocks.update(dict)
        raise KeyError
    assert _count_persisted_rdds(spark) <= initial_count


def test_blocks_from_same_dataframe_are_cached_independently(spark):
    df = spark.range(5)
    with Blocks(df, rows_per_task=10) as outer:
        with Blocks(df, rows_per_task=10):
            pass
        assert (
            "InMemoryTableScan"
            in outer.scan(iter, "n INT")._jdf.queryExecution().toString()
        )


def test_empty_input_sums_to_zero(spark):
    with Blocks(spark.range(0), rows_per_task=10) as blocks:
        assert blocks.count == 0 and np.array_equal(
            blocks.total(len, (2, 3)), np.zeros((2, 3))
        )


def test_total_prunes_unneeded_columns(spark):
    with Blocks(
        spark.range(5).selectExpr("id", "id AS a", "id AS b").coalesce(1),
        10,
        apart=["a", "b"],
    ) as blocks:
        for required_cols, expected in ((["b"], [1, 0, 1]), (None, [1, 1, 1])):
            actual = blocks.total(
                lambda block: np.array([name in block for name in ("id", "a", "b")]),
                (3,),
                required_cols,
            )
            assert actual.tolist() == expected
