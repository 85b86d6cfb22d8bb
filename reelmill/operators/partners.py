"""Item-to-item recommendations: the movies most often liked by the same users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators import co_likes, giants
from reelmill.operators.ordering import top_per_group
from reelmill.workspace import materialize, broadcast_if_small

# Users with more likes than this are heavy users, excluded from the initial pair count in ``near_best_partners``.
LIGHT_BASKET = 256


def top_partners(likes: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` most often co-liked movies as ``rank``, ``partner_id`` and ``n_users``.

    If an ``active`` column flags the likes of some movies, the results are valid only for those movies.
    """
    large_baskets = co_likes.large_baskets(likes)
    skewed_users = list(giants.select_skewed_users(large_baskets))
    return top_of_counts(
        giants.count_non_skewed_pairs(likes, large_baskets, skewed_users),
        likes,
        skewed_users,
        k,
    )


def top_of_counts(
    pairs: DataFrame, likes: DataFrame, spared: Sequence[int], k: int
) -> DataFrame:
    """Like :func:`top_partners`, from ``pairs`` counted in one direction without the skewed users in ``spared``."""
    if spared:
        masks = giants.build_movie_bitmasks(likes, spared)
        top_pairs = _top_k_per_movie(
            co_likes.both_ways(giants.add_skewed_user_counts(pairs, masks)), k
        ).drop("rank")
        # Each movie now has at most 2k + 1 candidates. For duplicates, the higher count is the complete one.
        combined = top_pairs.unionByName(
            giants.find_candidate_partners(masks, k)
        ).repartition("movie_id")
        candidates = combined.groupBy("movie_id", "other_id").agg(
            F.max("n_users").alias("n_users")
        )
    else:
        candidates = co_likes.both_ways(pairs)
    return _top_k_per_movie(candidates, k).selectExpr(
        "movie_id", "rank", "other_id AS partner_id", "n_users"
    )


def best_partners(likes: DataFrame) -> DataFrame:
    """Return each movie's most often co-liked movie as ``partner_id`` and ``n_users``."""
    return top_partners(likes, 1).drop("rank")


def best_of_counts(counts: DataFrame) -> DataFrame:
    """Like :func:`best_partners`, from precomputed pair counts that include both directions."""
    return _top_k_per_movie(counts, 1).selectExpr(
        "movie_id", "other_id AS partner_id", "n_users"
    )


def near_best_partners(
    likes: DataFrame, min_users: int = 20, min_ratio: float = 0.8
) -> DataFrame:
    """Find a ``partner_id`` with at least ``min_ratio`` times the best count, without generating heavy users' pairs.

    Each movie's candidate is selected from light users only. Heavy users' likes are then joined in to make
    ``n_users`` exact and to get an upper bound on any other partner's count. A movie falls back to an exact search
    only if that bound can't guarantee the ratio. Movies whose bound is below ``min_users`` are omitted.
    """
    heavy_users = co_likes.find_heavy_users(likes, LIGHT_BASKET)
    light_likes = (
        likes
        if heavy_users is None
        else likes.join(broadcast_if_small(heavy_users), "user_id", "left_anti")
    )
    candidates = best_of_counts(
        co_likes.both_ways(co_likes.count_tile_pairs(co_likes.tiles(light_likes, None)))
    )
    if heavy_users is None:
        return candidates.filter(F.col("n_users") >= min_users)

    heavy_likes = materialize(
        likes.join(broadcast_if_small(heavy_users), "user_id", "left_semi").distinct(),
        "heavy-likes",
    )
    with_bounds = _add_heavy_user_counts(candidates, heavy_likes).filter(
        F.col("ceiling") >= min_users
    )
    with_bounds = materialize(with_bounds, "checked-partners")
    meets_ratio = F.col("n_users") >= min_ratio * F.col("ceiling")
    accepted = with_bounds.filter(meets_ratio).drop("ceiling")
    fallback_movies = with_bounds.filter(~meets_ratio).select("movie_id")
    if fallback_movies.isEmpty():
        return accepted
    fallback_movies = broadcast_if_small(fallback_movies)
    flagged_likes = likes.join(
        fallback_movies.withColumn("active", F.lit(True)), "movie_id", "left"
    ).fillna({"active": False})
    return accepted.unionByName(
        best_partners(flagged_likes).join(fallback_movies, "movie_id", "left_semi")
    )


def with_audience_share(partners: DataFrame, likes: DataFrame) -> DataFrame:
    """Add ``share``: of the users who like the movie, the fraction who also like the partner."""
    joined = partners.join(
        co_likes.like_counts(likes.distinct(), "movie_id"), "movie_id", "left"
    )
    return joined.withColumn("share", F.col("n_users") / F.col("n_likes")).drop(
        "n_likes"
    )


def recommend_to_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Recommend up to ``k`` unrated movies per user, with ``rank`` and ``score``.

    The candidates are the best partners of the user's liked movies, weighted by co-like count.
    """
    likes = co_likes.filter_likes(ratings)
    top_matches = materialize(best_partners(likes), "best-partners")
    candidates = _generate_candidates(likes.distinct(), top_matches).withColumn(
        "rated", F.lit(False)
    )
    rated = ratings.selectExpr("user_id", "movie_id", "0L AS n_users", "true AS rated")
    scores = (
        candidates.union(rated)
        .groupBy("user_id", "movie_id")
        .agg(F.sum("n_users").alias("score"), F.bool_or("rated").alias("rated"))
        .filter("NOT rated")
    )
    top_matches = top_per_group(scores, ["user_id"], [F.desc("score"), "movie_id"], k)
    return top_matches.select("user_id", "rank", "movie_id", "score")


def hit_rate(ratings: DataFrame) -> DataFrame:
    """Hold out each user's latest like and measure how often it is a candidate generated from their other likes.

    Returns one row: ``n_users`` with at least two likes, ``n_hits`` and ``hit_rate``.
    """
    timestamped_likes = ratings.filter(
        F.col("rated_at").isNotNull() & (F.col("rating") > co_likes.LIKE_THRESHOLD)
    )
    key_columns = ["user_id", "movie_id"]
    likes = materialize(
        timestamped_likes.groupBy(*key_columns).agg(
            F.min("rated_at").alias("liked_at")
        ),
        "likes",
    )
    latest_likes = likes.groupBy("user_id").agg(
        F.expr("max(struct(liked_at, movie_id)).movie_id AS movie_id"),
        F.count("*").alias("size"),
    )
    held_out = materialize(
        latest_likes.filter("size >= 2").select(*key_columns), "held-out"
    )
    train_likes = likes.select(*key_columns).join(held_out, key_columns, "left_anti")
    candidates = _generate_candidates(
        train_likes, materialize(best_partners(train_likes), "best-partners")
    )
    outcomes = held_out.join(
        candidates.groupBy(*key_columns).agg(F.count("*").alias("votes")),
        key_columns,
        "left",
    )
    return outcomes.selectExpr(
        "count(*) AS n_users",
        "count(votes) AS n_hits",
        "try_divide(count(votes), count(*)) AS hit_rate",
    )


def _generate_candidates(likes: DataFrame, partners: DataFrame) -> DataFrame:
    return likes.join(broadcast_if_small(partners), "movie_id").selectExpr(
        "user_id", "partner_id AS movie_id", "n_users"
    )


def _add_heavy_user_counts(candidates: DataFrame, heavy_likes: DataFrame) -> DataFrame:
    """Add heavy users to each candidate's ``n_users``, and add ``ceiling``, an upper bound on any partner's count.

    No other partner has more light users than the candidate, and at most it shares all the movie's heavy users.
    """
    candidates = materialize(candidates, "picked-partners")
    partner_likes = heavy_likes.selectExpr(
        "user_id", "movie_id AS partner_id", "1L AS n_users"
    )
    heavy_counts = (
        heavy_likes.join(
            broadcast_if_small(candidates).drop("n_users"), "movie_id", "left"
        )
        .join(partner_likes, ["user_id", "partner_id"], "left")
        .selectExpr(
            "movie_id", "partner_id", "nvl(n_users, 0) AS n_users", "1L AS ceiling"
        )
    )
    combined = candidates.withColumn("ceiling", F.col("n_users")).unionByName(
        heavy_counts
    )
    return combined.groupBy("movie_id", "partner_id").agg(
        *(F.sum(c).alias(c) for c in ("n_users", "ceiling"))
    )


def _top_k_per_movie(counts: DataFrame, k: int) -> DataFrame:
    if k == 1:
        # A movie's pairs have few distinct counts, so pre-aggregating leaves very few rows to sort.
        counts = counts.groupBy("movie_id", "n_users").agg(
            F.min("other_id").alias("other_id")
        )
    return top_per_group(counts, ["movie_id"], [F.desc("n_users"), "other_id"], k)
