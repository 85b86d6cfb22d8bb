"""Skew handling for co-like counts: account for the largest baskets without generating their pairs.

Basket sizes follow a power law, so a few skewed users can account for most pairs. Instead of exploding
their baskets, each movie gets a bitmask of the skewed users who like it. Then:

* for a pair co-liked by other users, the count increases by the number of bits set in both masks;
* of the pairs co-liked only by skewed users, just a few can reach a movie's top k. Movies with equal masks
  have equal counts there and ties go to the lowest id, so only the lowest ids of each mask are candidates.

Each movie's top partners are exactly the same as if every pair had been counted.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators import co_likes
from reelmill.operators.ordering import top_per_group
from reelmill.workspace import materialize, broadcast_if_small, create_local_df

# Each skewed user can double the number of distinct masks. Any further large baskets are counted in tiles.
MAX_GIANTS = 12


def select_skewed_users(
    large_baskets: DataFrame | None, previous_sizes: Mapping[int, int] | None = None
) -> dict[int, int]:
    """Return basket sizes by user for the largest baskets in ``co_likes.large_baskets`` and ``previous_sizes``.

    A larger basket evicts a smaller one regardless of arrival order. Ties go to the lowest user id.
    """
    sizes = dict(previous_sizes or {})
    if large_baskets is not None:
        sizes |= (
            large_baskets.filter(is_skewed_user(list(sizes))).collect() if sizes else []
        )
        sizes |= (
            large_baskets.filter(F.col("size") > co_likes.CHUNK_SIZE)
            .orderBy(F.desc("size"), "user_id")
            .take(MAX_GIANTS)
        )
    return dict(
        sorted(sizes.items(), key=lambda item: (-item[1], item[0]))[:MAX_GIANTS]
    )


def is_skewed_user(skewed_users: Sequence[int]) -> Column:
    """Return a predicate matching rows whose ``user_id`` is in ``skewed_users``."""
    return F.col("user_id").isin(list(skewed_users))


def count_non_skewed_pairs(
    likes: DataFrame, large_baskets: DataFrame | None, skewed_users: Sequence[int]
) -> DataFrame:
    """Compute ``co_likes.pair_counts`` excluding skewed users, given the ``large_baskets`` of all users."""
    is_non_skewed = ~is_skewed_user(skewed_users)
    if large_baskets is not None and large_baskets.filter(is_non_skewed).isEmpty():
        large_baskets = None
    return co_likes.count_tile_pairs(
        co_likes.tiles(likes.filter(is_non_skewed), large_baskets)
    )


def build_movie_bitmasks(likes: DataFrame, skewed_users: Sequence[int]) -> DataFrame:
    """Build a ``mask`` for each movie liked by a skewed user, with one bit per skewed user."""
    user_bit = F.coalesce(
        *(
            F.when(F.col("user_id") == user_id, 1 << index)
            for index, user_id in enumerate(skewed_users)
        )
    )
    return materialize(
        likes.filter(is_skewed_user(skewed_users))
        .groupBy("movie_id")
        .agg(F.bit_or(user_bit).alias("mask")),
        "masks",
    )


def add_skewed_user_counts(pairs: DataFrame, masks: DataFrame) -> DataFrame:
    """Increase each pair's ``n_users`` by the number of skewed users who like both movies."""
    masks = broadcast_if_small(masks)
    return (
        pairs.join(masks, "movie_id", "left")
        .join(masks.toDF("other_id", "other_mask"), "other_id", "left")
        .selectExpr(
            "movie_id",
            "other_id",
            "n_users + nvl(bit_count(mask & other_mask), 0) AS n_users",
        )
    )


def find_candidate_partners(masks: DataFrame, k: int) -> DataFrame:
    """Return at least each movie's top ``k`` partners (``other_id``, ``n_users``), counting only skewed users.

    Movies with the same mask share one candidate list. It has ``k + 1`` entries because it may include the
    movie itself, so there are fewer than 2**MAX_GIANTS * (k + 1) entries in total, regardless of catalogue size.
    """
    lowest_ids_per_mask = top_per_group(masks, ["mask"], ["movie_id"], k + 1).select(
        "movie_id", "mask"
    )
    sorted_movies = sorted(lowest_ids_per_mask.collect())
    movie_masks = np.array([row.mask for row in sorted_movies])
    candidate_rows = []
    for mask in set(movie_masks.tolist()):
        overlap_counts = np.bitwise_count(movie_masks & mask)
        top_indices = np.argsort(MAX_GIANTS - overlap_counts, kind="stable")[: k + 1]
        candidate_rows += [
            (sorted_movies[i].movie_id, mask, int(overlap_counts[i]))
            for i in top_indices
            if overlap_counts[i]
        ]
    schema = lowest_ids_per_mask.selectExpr(
        "movie_id AS other_id", "mask", "0L AS n_users"
    ).schema
    candidates = create_local_df(masks.sparkSession, candidate_rows, schema)
    return (
        masks.join(broadcast_if_small(candidates), "mask")
        .filter("movie_id <> other_id")
        .drop("mask")
    )
