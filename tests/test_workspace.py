"""Tests that intermediate results are written to the shared directory and collects to the driver are bounded."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmill import workspace
from tests.support import collect_sorted_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = workspace.materialize(spark.range(5), "numbers")
    assert collect_sorted_rows(materialized) == [(i,) for i in range(5)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_scratch_scope_removes_only_data_materialized_in_scope(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    existing_dir = get_data_dir(workspace.materialize(spark.range(5), "before"))
    with workspace.scratch_scope(spark):
        scoped_dirs = workspace.run_concurrently(
            spark,
            lambda n: get_data_dir(workspace.materialize(spark.range(n), "in")),
            [1, 2],
        )
        assert all(path.exists() for path in scoped_dirs)
    assert existing_dir.exists() and not any(path.exists() for path in scoped_dirs)


@pytest.mark.parametrize("n", [3, 30])
def test_summary_is_computed_once_regardless_of_size(spark, monkeypatch, n):
    monkeypatch.setattr(workspace, "LOCAL_ROWS", 10)
    rows_processed = spark.sparkContext.accumulator(0)
    df = spark.range(n).mapInArrow(
        lambda batches: (rows_processed.add(len(b)) or b for b in batches), "id BIGINT"
    )
    assert collect_sorted_rows(
        workspace.materialize_summary(df, "summary")
    ) == collect_sorted_rows(spark.range(n))
    assert rows_processed.value == n


@pytest.mark.parametrize(
    ("n", "join"), [(10, "BroadcastHashJoin"), (11, "ShuffledHashJoin")]
)
def test_broadcasts_only_within_row_limit(spark, monkeypatch, capsys, n, join):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 10)
    spark.range(100).join(
        workspace.broadcast_if_small(workspace.materialize(spark.range(n), "ids")),
        "id",
        "left",
    ).explain()
    assert join in capsys.readouterr().out


def _mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(_mock_session_without_checkpoint_dir(master))


def test_local_mode_reuses_one_temp_dir():
    session = _mock_session_without_checkpoint_dir("local[*]")
    assert (
        workspace.get_shared_dir(session)
        == workspace.get_shared_dir(session)
        is not None
    )


def test_collect_if_small_respects_row_limit(spark):
    assert len(workspace.collect_if_small(spark.range(3), 3)) == 3
    assert workspace.collect_if_small(spark.range(4), 3) is None
