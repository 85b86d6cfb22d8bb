"""Tests for the rating jobs, covering end-to-end file processing and incremental runs."""

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelmill.jobs import merge, ratings, refresh
from reelmill.jobs.delivery import apply_ratings, deliver_ratings, get_movie_stats
from reelmill.jobs.staged_recommendation import STAGES, run_stages
from reelmill.operators import co_likes, giants, partners
from reelmill.sources.journal import Journal
from reelmill.sources.store import TableStore
from reelmill.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    generate_skewed_likes,
    read_sorted_lines,
)

# Synthetic test data, including the malformed line.
FILES = {
    "a.csv": "userId,movieId,rating,timestamp\n1,10,5.0,100\n1,20,4.0,101\n1,30,3.5,102\n2,10,4.0,103\noops\n",
    "b.csv": "2,20,4.5,104\n2,30,3.0,105\nuserId,movieId,rating,timestamp\n3,40,5.0,106\n3,20,3.5,107\n",
    "c.csv": "4,50,4.0,108\n5,10,1.5,109\n",
}


def expected_pair_counts(likes):
    return [(a, b, n) for (a, b), n in brute_force.pair_counts(likes).items() if a < b]


@pytest.fixture
def merge_partners(table):
    def run_merge(store, likes):
        with store.commit():
            refresh.merge_partners(
                store, table(SCHEMAS["ratings"], [(*like, 4.0, None) for like in likes])
            )

    return run_merge


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    for name, text in FILES.items():
        (delivery_dir / name).write_text(text)
    return str(delivery_dir)


def test_average_job_writes_means_and_counts_lines(spark, delivery, tmp_path):
    report = ratings.average_ratings(spark, delivery, str(tmp_path / "out"))
    assert read_sorted_lines(tmp_path / "out.avg") == [
        "10\t3.5",
        "20\t4.0",
        "30\t3.25",
        "40\t5.0",
        "50\t4.0",
    ]
    assert report.lines == {"valid": 10, "header": 2, "rejected": 1}


def test_recommendation_job_writes_three_output_directories(spark, delivery, tmp_path):
    report = ratings.recommend_movies(spark, delivery, str(tmp_path / "out"))
    assert read_sorted_lines(tmp_path / "out.a1") == [
        "1\t10,20,30",
        "2\t10,20",
        "3\t20,40",
        "4\t50",
    ]
    pairs = [
        "10,20\t2",
        "10,30\t1",
        "20,10\t2",
        "20,30\t1",
        "20,40\t1",
        "30,10\t1",
        "30,20\t1",
        "40,20\t1",
    ]
    assert read_sorted_lines(tmp_path / "out.a2") == pairs
    assert read_sorted_lines(tmp_path / "out.a3") == [
        "10\t20",
        "20\t10",
        "30\t10",
        "40\t20",
    ]
    assert_rows_equal(report.rows, [(10, 20, 2), (20, 10, 2), (30, 10, 1), (40, 20, 1)])


def test_lines_are_counted_when_there_are_no_likes(spark, delivery, tmp_path):
    report = ratings.recommend_movies(
        spark, delivery, str(tmp_path / "out"), threshold=5.0
    )
    assert report.lines == {"valid": 10, "header": 2, "rejected": 1}
    assert report.rows.isEmpty()


def test_failed_stage_stops_downstream_stages(spark, delivery, tmp_path):
    (tmp_path / "out.a2").mkdir()
    with pytest.raises(AnalysisException):
        ratings.recommend_movies(spark, delivery, str(tmp_path / "out"))
    assert not (tmp_path / "out.a3").exists()


def test_top_k_is_selected_before_joining_titles(spark, delivery, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n10,Ten,\n20,Twenty,\n")
    top_movies = ratings.best_movies(
        spark, delivery, str(tmp_path / "movies.csv"), k=2
    ).rows.collect()
    assert [(row.metric, row.rank, row.title) for row in top_movies] == [
        ("damped", 1, "Twenty"),
        ("damped", 2, "Ten"),
        ("mean", 2, "Twenty"),
        ("popularity", 1, "Twenty"),
        ("popularity", 2, "Ten"),
    ]
    assert [row.score for row in top_movies] == pytest.approx(
        [3.0, 2.625, 4.0, 5.545177, 4.852030]
    )


def test_staged_job_resumes_from_completed_stages(spark, delivery, tmp_path):
    root, (baskets_stage, pairs_stage, partners_stage) = tmp_path / "stages", STAGES

    def build_failing_pairs(input_df):
        count = F.when(
            F.col("movie_id") == 40, F.raise_error(F.lit("lost executor"))
        ).otherwise(F.col("n_users"))
        return pairs_stage.build(input_df).withColumn("n_users", count)

    failing_stages = [
        baskets_stage,
        replace(pairs_stage, build=build_failing_pairs),
        partners_stage,
    ]
    with pytest.raises(Exception, match="lost executor"):
        run_stages(TableStore(spark, str(root)), delivery, failing_stages)
    assert (root / "pairs").exists()

    for file in Path(delivery).iterdir():
        file.write_text("")
    report = run_stages(TableStore(spark, str(root)), delivery)
    assert_rows_equal(
        report,
        [("baskets", 4, 8, True), ("pairs", 8, 10, False), ("partners", 4, 6, False)],
    )
    files = set(root.rglob("*"))
    assert all(
        row.reused
        for row in run_stages(TableStore(spark, str(root)), delivery).collect()
    )
    assert set(root.rglob("*")) <= files
    with pytest.raises(ValueError, match="input"):
        run_stages(TableStore(spark, str(root)), f"{delivery}/a.csv")


def test_stored_baskets_are_paired_without_shuffling_by_user(
    spark, table, tmp_path, monkeypatch, capsys
):
    likes = generate_skewed_likes(3)
    co_likes.user_baskets(
        table("user_id BIGINT, movie_id BIGINT", likes)
    ).write.parquet(str(tmp_path / "baskets"))
    baskets_df = spark.read.parquet(str(tmp_path / "baskets"))
    co_likes.basket_pair_counts(baskets_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "hashpartitioning(user_id" not in plan
    for chunk_size in (1024, 20):
        monkeypatch.setattr(co_likes, "CHUNK_SIZE", chunk_size)
        assert_rows_equal(
            co_likes.basket_pair_counts(baskets_df), expected_pair_counts(likes)
        )


def test_ratings_merge_is_order_independent_and_idempotent(spark, table, tmp_path):
    early = datetime(2020, 1, 1)
    late = datetime(2021, 1, 1)
    existing_df = table(
        SCHEMAS["ratings"], [(1, 1, 5.0, late), (1, 2, 5.0, early), (1, 3, 5.0, None)]
    )
    first_df = table(
        SCHEMAS["ratings"], [(1, 1, 1.0, early), (1, 2, 1.0, early), (2, 1, 2.0, late)]
    )
    second_df = table(
        SCHEMAS["ratings"], [(1, 2, 0.5, early), (1, 3, 1.0, early), (2, 1, 3.0, None)]
    )
    expected = [
        (1, 1, 5.0, late, "stored"),
        (1, 2, 1.0, early, "delivered"),
        (1, 3, 1.0, early, "delivered"),
        (2, 1, 2.0, late, "delivered"),
    ]
    for run_id, batches in enumerate(
        [(first_df, second_df), (second_df, first_df, first_df)]
    ):
        store = TableStore(spark, str(tmp_path / str(run_id)))
        merge.init_ratings_table(store, existing_df)
        for batch_df in batches:
            merge.merge_ratings(store, batch_df)
        assert_rows_equal(store.read("current_ratings"), expected)


def test_catalogue_upsert_is_idempotent(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    merge.init_catalogue_table(
        store, table(SCHEMAS["movies"], [(1, "Old", "x"), (2, "Kept", "y")])
    )
    updates_df = table(
        f"line_id BIGINT, {SCHEMAS['movies']}",
        [(5, 1, "New", "x"), (6, 1, None, "z"), (7, 3, "A", None)],
    )
    for _ in range(2):
        merge.merge_catalogue(store, updates_df)
        assert_rows_equal(
            store.read("movies").drop("action"),
            [(1, None, "z"), (2, "Kept", "y"), (3, "A", None)],
        )


def test_redelivered_file_is_counted_once(spark, table, tmp_path):
    refresh.init_totals_table(
        TableStore(spark, str(tmp_path)),
        table(SCHEMAS["ratings"], [(1, 10, 1.0, None)]),
    )
    a = [(1, "a.csv", "1,10,2,0"), (2, "a.csv", "1,10,2,0")]
    b = [(3, "b.csv", "2,10,5,0"), (4, "b.csv", "2,20,4,0")]
    for batch in (a, a + b, b):
        refresh.add_rating_files(
            TableStore(spark, str(tmp_path)), table(SCHEMAS["rating_lines"], batch)
        )
    scores_df = refresh.get_current_scores(TableStore(spark, str(tmp_path)))
    assert_rows_equal(
        scores_df.drop("popularity"), [(10, 1, 4, 2.5, 2.0), (20, 0, 1, 4.0, 2.0)]
    )


def test_incremental_likes_merge_matches_full_rebuild(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 32)
    likes = generate_skewed_likes(8)
    store = TableStore(spark, str(tmp_path))
    for batch in (likes[::3], likes[::2], likes, likes):
        with store.commit():
            changes_df = refresh.merge_likes(
                store, table(SCHEMAS["ratings"], [(*like, 4.0, None) for like in batch])
            )
    assert collect_sorted_rows(changes_df) == []
    assert_rows_equal(store.read("baskets"), likes)
    assert_rows_equal(store.read("partners"), brute_force.best_partners(likes))
    assert_rows_equal(refresh.read_pair_counts(store), expected_pair_counts(likes))


def test_users_that_become_skewed_are_still_counted(
    spark, table, merge_partners, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 50)
    likes = generate_skewed_likes(9)
    store = TableStore(spark, str(tmp_path))
    merged_likes = []
    for batch, n_skewed_users in (
        (likes[::3], 0),
        (likes[::2], 3),
        ([(500, 7), (500, 8)], 3),
        (likes, 4),
    ):
        merge_partners(store, batch)
        merged_likes += batch
        assert len(store.notes["giants"]) == n_skewed_users
        assert_rows_equal(
            store.read("partners"), brute_force.best_partners(merged_likes)
        )
    assert_rows_equal(
        refresh.read_pair_counts(store), expected_pair_counts(merged_likes)
    )

    with store.commit():
        changes_df = refresh.merge_likes(
            store,
            table(SCHEMAS["ratings"], [(600, 7, 4.0, None), (600, 50, 4.0, None)]),
        )
    old_count = brute_force.pair_counts(merged_likes)[7, 50]
    assert_rows_equal(
        changes_df,
        [(7, 50, old_count, old_count + 1), (50, 7, old_count, old_count + 1)],
    )


def test_crossing_skew_threshold_preserves_all_pairs(spark, merge_partners, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for size in (1024, 1025):
        merge_partners(store, [(1, movie) for movie in range(size)])
        assert len(store.notes["giants"]) == size - 1024
        assert_rows_equal(
            refresh.read_pair_counts(store).groupBy("n_users").count(),
            [(1, size * (size - 1) // 2)],
        )


@pytest.mark.parametrize("order", [1, -1])
def test_largest_baskets_are_marked_skewed_in_any_arrival_order(
    spark, merge_partners, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 16)
    baskets = [
        [
            (user, movie)
            for movie in random.Random(user).sample(range(90), 20 + 3 * user)
        ]
        for user in range(15)
    ]
    store = TableStore(spark, str(tmp_path))
    ordered_baskets = baskets[::order]
    for batch in (ordered_baskets[:12], ordered_baskets[12:]):
        merge_partners(store, sum(batch, []))
    assert sorted(dict(store.notes["giants"])) == list(range(3, 15))
    assert_rows_equal(
        store.read("partners"), brute_force.best_partners(sum(baskets, []))
    )
    assert_rows_equal(
        refresh.read_pair_counts(store), expected_pair_counts(sum(baskets, []))
    )


def test_skewed_user_like_reranks_only_pairs_of_liked_movie(
    spark, merge_partners, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 50)
    likes = [*generate_skewed_likes(9), (70, 777), (70, 3)]
    store = TableStore(spark, str(tmp_path))
    ranked_pairs = []
    merge_partners(store, likes)

    def spy_top_of_counts(pairs_df, *args, original=partners.top_of_counts):
        ranked_pairs.extend(collect_sorted_rows(pairs_df))
        return original(pairs_df, *args)

    monkeypatch.setattr(partners, "top_of_counts", spy_top_of_counts)
    merge_partners(store, [(0, 777)])
    assert ranked_pairs and all(777 in pair[:2] for pair in ranked_pairs)
    assert_rows_equal(
        store.read("partners"), brute_force.best_partners([*likes, (0, 777)])
    )


def test_skewed_user_like_also_reranks_low_count_pairs_of_liked_movie(
    spark, merge_partners, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 8)
    other_movies = [3, 3, 3, 3, 2, 2, 2, *range(10, 40)]
    likes = [
        (user, movie)
        for user, other in enumerate(other_movies, 1)
        for movie in (1, other)
    ]
    likes += [(0, movie) for movie in (2, *range(10, 40))]
    store = TableStore(spark, str(tmp_path))
    ranked_pairs = []
    merge_partners(store, likes)

    def spy_top_of_counts(pairs_df, *args, original=partners.top_of_counts):
        ranked_pairs.extend(collect_sorted_rows(pairs_df))
        return original(pairs_df, *args)

    monkeypatch.setattr(partners, "top_of_counts", spy_top_of_counts)
    merge_partners(store, [(0, 1)])
    assert sorted(map(tuple, ranked_pairs)) == [
        (1, 2, 3),
        (1, 3, 4),
        *((1, other, 1) for other in range(10, 40)),
    ]
    assert_rows_equal(
        store.read("partners"), brute_force.best_partners([*likes, (0, 1)])
    )


def test_retracting_likes_matches_full_rebuild(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 28)
    monkeypatch.setattr(giants, "MAX_GIANTS", 3)
    rng = random.Random(0)
    likes = [*generate_skewed_likes(4), (200, 500), (200, 501)]
    batches = [
        dict.fromkeys(likes, 4.0) | {(201, 500): 1e300},
        {like: rng.choice([1.0, 3.0, 5.0]) for like in likes[::3]}
        | {(200, 500): 2.0, (201, 500): 0.5},
        {(3, movie): 4.5 for movie in range(200, 330)}
        | {like: 2.5 for like in likes if like[0] == 1},
        {like: 1.5 for like in likes if like[0] == 0 and like[1] < 5},
    ]
    store, current = TableStore(spark, str(tmp_path)), {}
    for day, batch in enumerate(batches, 1):
        rows = [(*key, rating, datetime(2020, 1, day)) for key, rating in batch.items()]
        apply_ratings(store, table(SCHEMAS["ratings"], rows), "delivered")
        current |= batch
        best = {
            movie: rest
            for movie, *rest in brute_force.best_partners(
                [key for key in current if current[key] > 3]
            )
        }
        by_movie = {
            movie: [current[key] for key in current if key[1] == movie]
            for _, movie in current
        }
        expected = [
            (movie, len(vals), fmean(vals), *best.get(movie, (None, 0)))
            for movie, vals in by_movie.items()
        ]
        assert_rows_equal(get_movie_stats(store), expected)


def test_delivery_resumes_after_failure_and_is_idempotent(
    spark, delivery, tmp_path, monkeypatch
):
    (tmp_path / "new.csv").write_text("2,20,1.0,200\n3,40,2.0,50\n4,40,4.5,201\n")
    paths = (delivery, str(tmp_path / "new.csv"), str(tmp_path / "store"))
    append = Journal.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Journal,
            "append",
            lambda journal, record: (
                1 / 0 if journal.length else append(journal, record)
            ),
        )
        deliver_ratings(spark, *paths)
    expected = [(10, 3, 3.5, 20, 1), (20, 3, 8.5 / 3, 10, 1), (30, 2, 3.25, 10, 1)]
    expected += [(40, 2, 4.75, 20, 1), (50, 1, 4.0, 40, 1)]
    assert_rows_equal(deliver_ratings(spark, *paths), expected)
    files = set((tmp_path / "store").rglob("*"))
    assert_rows_equal(deliver_ratings(spark, *paths), expected)
    assert set((tmp_path / "store").rglob("*")) == files
    with pytest.raises(ValueError, match="kept_by"):
        merge.merge_ratings(TableStore(spark, paths[2]), spark.range(0))
