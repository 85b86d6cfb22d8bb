"""Tests that incremental updates to ratings, pairs and partners avoid redundant scans of large tables."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from reelmill import workspace
from reelmill.jobs import refresh
from reelmill.jobs.delivery import apply_ratings, get_movie_stats
from reelmill.operators import co_likes
from reelmill.plans import recommendations, recommendations_sql, streams
from reelmill.sources.store import TableStore
from reelmill.sources.tables import SCHEMAS
from reelmill.workspace import materialize
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    generate_skewed_likes,
    write_tables,
)

LIKES = [(1, 10), (1, 20), (2, 20), (2, 30), (3, 20), (3, 30), (4, 20), (4, 40)]

# Extracts the stored table name or intermediate table label from a file path.
_TABLE_PATH_PATTERN = re.compile(r".*/([a-z_-]+)(?:/\d{6}-[0-9a-f]{8}|-[0-9a-f]{12})/")


def get_scanned_tables(df: DataFrame) -> list[str]:
    leaves = df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    files = (next(iter(scan.relation().inputFiles()), "") for scan in scans)
    return [match[1] for match in map(_TABLE_PATH_PATTERN.match, files) if match]


@pytest.fixture
def scans(spark, monkeypatch):
    """Count scans of each stored or intermediate table across the query plans a test runs."""
    counts = Counter()

    def count_scans(cls, action, get_df=lambda df: df):
        original_method = getattr(cls, action)

        def wrapper(target, *args, **kwargs):
            counts.update(get_scanned_tables(get_df(target)))
            return original_method(target, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("collect", "count", "isEmpty", "persist", "toArrow"):
        count_scans(type(spark.range(0)), action)
    count_scans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return counts


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def rated(table):
    def make_ratings(keys, rating=4.0, day=1):
        return table(
            SCHEMAS["ratings"], [(*key, rating, datetime(2020, 1, day)) for key in keys]
        )

    return make_ratings


@pytest.fixture(params=["both", "ratings", "rating_lines"])
def untidy_tables(spark, request, tmp_path):
    """Synthetic data with nulls, duplicates and malformed lines; either of the two tables may be empty."""
    history = [(*like, 4.0, None) for like in LIKES * 2]
    history += [
        (None, 10, 5.0, None),
        (1, None, 5.0, None),
        (1, 30, None, None),
        (4, 10, float("nan"), None),
    ]
    lines = [
        "2,30,1.0,9",
        "2,30,1.0,9",
        "1,40,5,",
        "1,40,5,x",
        "1,10,4,9",
        "5,10,4,9",
        "5,20,4,9",
        ",10,5,9",
        "",
    ]
    tables = {
        "ratings": history,
        "rating_lines": [
            (line_no, "a.csv", line) for line_no, line in enumerate(lines)
        ],
    }
    return write_tables(
        tmp_path,
        **{
            name: rows
            for name, rows in tables.items()
            if request.param in ("both", name)
        }
    )


def test_initial_ratings_load_skips_intermediate_copy(store, rated, scans):
    apply_ratings(store, rated(LIKES), "stored")
    assert scans["current_ratings"] and not scans["rating-changes"]


def test_reranking_after_co_like_count_decrease_scans_stored_pairs_once(
    store, rated, scans
):
    apply_ratings(store, rated(LIKES), "stored")
    scans.clear()
    apply_ratings(store, rated([(2, 30), (3, 30)], 1.0, day=2), "delivered")
    # One scan of the existing pairs, two of the changed pairs, and one to look up their counts.
    assert scans["counted_pairs"] == 4
    expected = [
        (10, 1, 4.0, 20, 1),
        (20, 4, 4.0, 10, 1),
        (30, 2, 1.0, None, 0),
        (40, 1, 4.0, 20, 1),
    ]
    assert_rows_equal(get_movie_stats(store), expected)


def test_delivery_job_matches_full_rebuild_on_dirty_data(spark, untidy_tables):
    movie_stats = recommendations.rating_delivery_job(spark, untidy_tables)
    assert_matches_sql(
        movie_stats, untidy_tables, recommendations_sql.CURRENT_MOVIE_FIGURES
    )


def test_new_likes_batch_is_scanned_only_for_join_and_ranking(store, rated, scans):
    likes = generate_skewed_likes(1)
    for batch in (likes[::2], likes):
        scans.clear()
        with store.commit():
            refresh.merge_partners(store, rated(batch))
    assert [
        scans[name] for name in ("offered-likes", "pair-changes", "counted_pairs")
    ] == [2, 2, 2]
    assert_rows_equal(store.read("partners"), brute_force.best_partners(likes))


@pytest.mark.parametrize(
    "keys, n_partitions", [([], 0), ([7] * 500, 1), ([None, *range(50, 150)], 4)]
)
def test_staged_key_lookup_prunes_partitions(store, table, keys, n_partitions):
    with store.commit():
        store.replace(
            "numbers", table("k INT", zip(range(100))), ["k"], partition_by=["k"]
        )
    staged_keys, _, partitions = store.stage(
        "numbers", table("k INT", zip(keys)), "wanted"
    )
    assert len(partitions) == n_partitions
    assert_rows_equal(staged_keys, zip(keys))
    assert_rows_equal(
        store.lookup("numbers", staged_keys, partitions),
        zip(set(keys) & set(range(100))),
    )


def test_distinct_likes_produce_same_large_baskets_in_one_scan(
    table, scans, monkeypatch
):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 2)
    likes = [*LIKES, (1, 30), (2, None), (None, 10), (None, 20), (None, 30)]
    likes = materialize(table("user_id BIGINT, movie_id BIGINT", likes), "likes")
    assert_rows_equal(co_likes.large_baskets(likes, distinct=True), [(1, 3), (2, 3)])
    assert scans["likes"] == 1
    assert_rows_equal(co_likes.large_baskets(likes), [(1, 3), (2, 3)])


@pytest.mark.parametrize("untidy_tables", ["ratings", "rating_lines"], indirect=True)
def test_stream_matches_full_rebuild_on_dirty_data(spark, untidy_tables):
    best_partners = streams.stream_recommendations(spark, untidy_tables)
    assert_matches_sql(
        best_partners, untidy_tables, recommendations_sql.HISTORY_PARTNERS
    )


def test_small_batch_is_scanned_for_partition_pruning_and_one_join(
    store, rated, scans, monkeypatch
):
    def merge(likes):
        with store.commit():
            return refresh.merge_likes(store, rated(likes)).filter(
                "movie_id < other_id"
            )

    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 0)
    merge(LIKES)
    assert_rows_equal(
        merge([(1, 30), (1, 30), (1, 10)]), [(10, 30, 0, 1), (20, 30, 2, 3)]
    )
    assert scans["pair-changes"] == 2
    # This pair now has two stored versions; the increment must apply only to the latest count.
    assert_rows_equal(merge([(5, 20), (5, 30)]), [(20, 30, 3, 4)])


def test_large_batch_joins_stored_pairs_once(store, rated, scans, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 0)
    likes, before = generate_skewed_likes(2), {}
    # By the last batch, the stored pairs span two directories, so each needs a lookup before the join.
    for batch, n_scans in ((likes[::4], 0), (likes[::2], 1), (likes, 3)):
        scans.clear()
        with store.commit():
            changes = refresh.merge_likes(store, rated(batch))
        assert scans["pair-changes"] == n_scans
        after = brute_force.pair_counts(batch)
        assert_rows_equal(
            changes,
            [
                (*pair, before.get(pair, 0), n)
                for pair, n in after.items()
                if n > before.get(pair, 0)
            ],
        )
        before = after


def test_refresh_matches_full_rebuild_on_dirty_data(spark, untidy_tables, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 0)
    changes = recommendations.refresh_co_like_counts(spark, untidy_tables)
    assert_matches_sql(
        changes, untidy_tables, recommendations_sql.REFRESH_CO_LIKE_COUNTS
    )
