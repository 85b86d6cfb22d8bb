"""Tests that tiled and bitmask-based pair counting exactly match brute-force counting."""

import random

import pytest
from pyspark.sql import functions as F

from reelmill import workspace
from reelmill.operators import co_likes, giants, partners
from reelmill.plans import recommendations
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows, generate_skewed_likes

LIKES_SCHEMA = "user_id BIGINT, movie_id BIGINT"


def add_duplicates(likes: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the likes plus a duplicate of every second one and 500 duplicates of one from a small basket."""
    return likes + likes[::2] + [next(like for like in likes if like[0] == 20)] * 500


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 8)


def test_tiles_count_every_pair_once(table, small_chunks):
    likes = add_duplicates(generate_skewed_likes(0))
    counts_df = co_likes.both_ways(co_likes.pair_counts(table(LIKES_SCHEMA, likes)))
    assert_rows_equal(
        counts_df, [(*pair, n) for pair, n in brute_force.pair_counts(likes).items()]
    )


def test_tile_size_is_bounded_for_large_baskets(table, small_chunks):
    likes_df = table(LIKES_SCHEMA, generate_skewed_likes(0))
    tiles_df = co_likes.tiles(likes_df, co_likes.large_baskets(likes_df))
    assert tiles_df.agg(F.max(F.size("active"))).first()[0] <= 3 * co_likes.CHUNK_SIZE


def test_incremental_counts_match_brute_force_delta(table, small_chunks):
    likes = generate_skewed_likes(1)
    random.Random(0).shuffle(likes)
    existing_likes = likes[:400]
    new_likes = likes[400:]
    flagged_df = table(
        f"{LIKES_SCHEMA}, active BOOLEAN",
        [(*like, like in new_likes) for like in likes],
    )
    delta_df = co_likes.both_ways(co_likes.pair_counts(flagged_df))
    expected_delta = brute_force.pair_counts(likes) - brute_force.pair_counts(
        existing_likes
    )
    assert_rows_equal(delta_df, [(*pair, n) for pair, n in expected_delta.items()])


@pytest.mark.parametrize(("seed", "k"), [(2, 1), (3, 3), (4, 10)])
def test_top_partners_match_brute_force_on_skewed_baskets(table, small_chunks, seed, k):
    likes = add_duplicates(generate_skewed_likes(seed))
    assert_rows_equal(
        partners.top_partners(table(LIKES_SCHEMA, likes), k),
        brute_force.top_partners(likes, k),
    )


def test_large_baskets_beyond_bitmask_limit_are_fully_counted(
    table, small_chunks, monkeypatch
):
    monkeypatch.setattr(giants, "MAX_GIANTS", 3)
    likes = add_duplicates(generate_skewed_likes(10))
    assert_rows_equal(
        partners.top_partners(table(LIKES_SCHEMA, likes), 4),
        brute_force.top_partners(likes, 4),
    )


def test_best_partners_without_broadcast_or_driver_side_list(
    table, small_chunks, as_if_large, monkeypatch
):
    monkeypatch.setattr(workspace, "LOCAL_ROWS", 2)
    likes = generate_skewed_likes(5)
    assert_rows_equal(
        partners.best_partners(table(LIKES_SCHEMA, likes)),
        brute_force.best_partners(likes),
    )


def test_catalogue_sized_baskets_are_not_exploded_into_pairs(spark, table):
    """Exploding the two large baskets would produce 50 billion pairs."""
    all_movie_likes_df = spark.range(200_000).selectExpr("1L", "id")
    even_movie_likes_df = spark.range(0, 200_000, 2).selectExpr("2L", "id")
    likes_df = (
        table(LIKES_SCHEMA, [(3, 77), (3, 501), (4, 77), (4, 501)])
        .union(all_movie_likes_df)
        .union(even_movie_likes_df)
    )
    partner_counts_df = (
        partners.best_partners(likes_df).groupBy("partner_id", "n_users").count()
    )
    assert_rows_equal(
        partner_counts_df,
        [(0, 2, 99_999), (2, 2, 1), (0, 1, 99_998), (77, 3, 1), (501, 3, 1)],
    )


def test_frequent_pairs_filters_by_min_support(table):
    likes = add_duplicates(generate_skewed_likes(6))
    n_users = len({user for user, _ in likes})
    expected = [
        (a, b, n)
        for (a, b), n in brute_force.pair_counts(likes).items()
        if a < b and n >= 0.09 * n_users
    ]
    assert expected
    assert_rows_equal(
        co_likes.frequent_pairs(table(LIKES_SCHEMA, likes), 0.09), expected
    )


@pytest.mark.parametrize("collectors", [0, 25])
def test_near_best_partners_meet_approximation_bound(table, monkeypatch, collectors):
    """One user likes all of movies 0-399. `collectors` more heavy users are the only ones to like 900 and 901."""
    monkeypatch.setattr(co_likes, "CHUNK_SIZE", 64)
    monkeypatch.setattr(partners, "LIGHT_BASKET", 32)
    rng, movies = random.Random(7), range(400)
    popularity = [1 / (1 + movie) for movie in movies]
    likes = {
        (user, movie)
        for user in range(8_000)
        for movie in rng.choices(movies, popularity, k=6)
    }
    likes |= {(-1, movie) for movie in movies}
    likes |= {
        (-2 - user, movie)
        for user in range(collectors)
        for movie in [900, 901, *rng.sample(movies, 40)]
    }
    exact_counts = brute_force.pair_counts(likes)
    best_counts = {movie: n for movie, _, n in brute_force.best_partners(likes)}
    approx_df = partners.near_best_partners(
        table(LIKES_SCHEMA, add_duplicates(sorted(likes)))
    )
    actual = {movie: rest for movie, *rest in collect_sorted_rows(approx_df)}
    assert {movie for movie in best_counts if best_counts[movie] >= 20} <= set(actual)
    for movie, (partner, n_users) in actual.items():
        assert n_users == exact_counts[movie, partner] >= 0.8 * best_counts[movie]


def test_approx_recommendations_cover_every_movie_with_enough_co_likes(
    spark, medium_tables
):
    likes = collect_sorted_rows(recommendations.liked_movies(spark, medium_tables))
    exact_counts = brute_force.pair_counts(likes)
    best_counts = {
        movie: n for movie, _, n in brute_force.best_partners(likes) if n >= 20
    }
    actual = {
        movie: rest
        for movie, *rest in recommendations.approx_recommendations(
            spark, medium_tables
        ).collect()
    }
    assert best_counts and all(
        actual[movie][1] == exact_counts[movie, actual[movie][0]] >= 0.8 * n
        for movie, n in best_counts.items()
    )
