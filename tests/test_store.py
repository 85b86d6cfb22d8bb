"""Tests that stored tables are updated atomically."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelmill.sources import store as store_module
from reelmill.sources.journal import Journal
from reelmill.sources.store import TableStore
from tests.support import assert_rows_equal

SCHEMA = "k INT, v STRING"


def test_journal_returns_latest_record(spark, tmp_path):
    assert Journal(spark, str(tmp_path / "absent")).latest() is None
    for number in range(1, 12):
        Journal(spark, str(tmp_path)).append(
            {"number": number, "text": "霧", "third": 1 / 3}
        )
        assert Journal(spark, str(tmp_path)).latest() == {
            "number": number,
            "text": "霧",
            "third": 1 / 3,
        }


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"})
    assert Journal(spark, str(tmp_path)).latest() == {"by": "first"}


def test_upserts_replace_by_key_across_compaction(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    expected = {}
    for changes in [
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {2: None},
        {},
        {1: "e", 4: "f"},
    ]:
        store = TableStore(spark, str(tmp_path))
        with store.commit():
            store.upsert("t", table(SCHEMA, changes.items()), ["k"])
        expected |= changes
        assert_rows_equal(TableStore(spark, str(tmp_path)).read("t"), expected.items())
        assert_rows_equal(
            store.lookup("t", table("k INT", [(2,), (9,)])), [(2, expected[2])]
        )


def test_single_key_upsert_reads_and_rewrites_only_its_partition(
    spark, table, tmp_path, monkeypatch
):
    def get_partitions(files):
        return {Path(file).parent.name for file in files}

    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = TableStore(spark, str(tmp_path))
    expected = dict.fromkeys(range(100), "old")
    with store.commit():
        store.replace("t", table(SCHEMA, expected.items()), ["k"], partition_by=["k"])
    initial_files = set(tmp_path.rglob("*.parquet"))
    for value in "abc":
        with store.commit():
            store.upsert("t", table(SCHEMA, [(7, value)]), ["k"])
    matched_df = TableStore(spark, str(tmp_path)).lookup("t", table("k BIGINT", [(7,)]))
    assert_rows_equal(matched_df, [(7, "c")])
    assert (
        len(get_partitions(initial_files)) == 4
        and len(get_partitions(matched_df.inputFiles())) == 1
    )
    assert get_partitions(
        set(tmp_path.rglob("*.parquet")) - initial_files
    ) == get_partitions(matched_df.inputFiles())

    store.remove_replaced()
    assert len(list((tmp_path / "t").iterdir())) == 3
    assert_rows_equal(
        TableStore(spark, str(tmp_path)).read("t"), (expected | {7: "c"}).items()
    )


def test_lookup_prunes_on_either_partition_column(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(a, b) for a in range(10) for b in range(10)]
    with store.commit():
        store.append("t", table("a INT, b INT", rows), partition_by=["a", "b"])
    for position, column in enumerate("ab"):
        matched_df = store.lookup("t", table(f"{column} INT", [(3,)]))
        assert_rows_equal(matched_df, [row for row in rows if row[position] == 3])
        assert 2 * len(matched_df.inputFiles()) == len(store.read("t").inputFiles())
    assert store.lookup("t", table("a INT", [])).isEmpty()


def test_failed_commit_leaves_all_tables_unchanged(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.commit(step=1):
        store.replace("t", table(SCHEMA, [(1, "old")]), ["k"])
    with pytest.raises(Exception, match="lost executor"), store.commit(step=2):
        store.upsert("t", table(SCHEMA, [(1, "new")]), ["k"])
        store.append(
            "u",
            spark.range(4).select(
                F.raise_error(F.lit("lost executor")).cast("int").alias("k")
            ),
        )
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert_rows_equal(reader.read("t"), [(1, "old")])
        assert "u" not in reader and reader.notes == {"step": 1}


def test_write_outside_commit_raises(spark, table, tmp_path):
    with pytest.raises(RuntimeError):
        TableStore(spark, str(tmp_path)).append("t", table(SCHEMA, []))
