"""Tests that adaptive query execution (AQE) splits skewed partitions when a join side is too large to broadcast."""

import pytest

from reelmill.operators import co_likes, giants, outliers
from reelmill.plans import recommendations
from reelmill.workspace import materialize
from tests.support import write_tables


@pytest.fixture
def splits_hot_keys(as_if_large, configure, capsys):
    """Return a function that executes a DataFrame and checks its final plan for a skew join.

    AQE size thresholds are lowered to suit the small test inputs.
    """
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )

    def uses_skew_join(df):
        df.collect()
        df.explain()
        return "skew=true" in capsys.readouterr().out

    return uses_skew_join


@pytest.fixture(scope="module")
def one_hit(spark, tmp_path_factory):
    """Write tables in which every user likes movie 0 (the hot key) and two movies unique to that user."""
    ratings = [
        (user, movie, 5.0, None)
        for user in range(1, 10_000)
        for movie in (0, user, -user)
    ]
    movies = [(movie, f"Title {movie}", None) for movie in range(10_000)]
    return write_tables(tmp_path_factory.mktemp("hit"), ratings=ratings, movies=movies)


@pytest.mark.parametrize(
    "query", [recommendations.best_partners, recommendations.user_recommendations]
)
def test_recommendations_use_skew_join_for_hot_movie(
    spark, one_hit, splits_hot_keys, query
):
    assert splits_hot_keys(query(spark, one_hit))


def test_pair_counts_use_skew_join_for_hot_movie(spark, splits_hot_keys):
    pairs_df = spark.range(1, 30_000).selectExpr(
        "IF(id % 3 = 0, 0, -id) AS movie_id", "id AS other_id", "1L AS n_users"
    )
    masks_df = materialize(
        spark.range(30_000).selectExpr("id AS movie_id", "1 AS mask"), "masks"
    )
    assert splits_hot_keys(giants.add_skewed_user_counts(pairs_df, masks_df))


def test_tiles_use_skew_join_for_skewed_user(spark, splits_hot_keys):
    likes_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS user_id", "id AS movie_id"
    )
    assert splits_hot_keys(
        co_likes.tiles(likes_df, co_likes.large_baskets(likes_df)).selectExpr(
            "size(active)"
        )
    )


def test_group_outliers_use_skew_join_for_dominant_class(spark, splits_hot_keys):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS kind", "sqrt(id) AS v"
    )
    assert splits_hot_keys(outliers.find_group_outliers(df, "v", ["kind"], sigmas=1))
