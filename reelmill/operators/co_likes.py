"""Likes, user baskets, and co-occurrence counts: the number of users who like both movies of a pair.

A basket of m movies generates m(m-1)/2 pairs, so a single user can cause severe skew. Large baskets are
therefore split into chunks of bounded size, and each pair of chunks (a tile) is an independent unit of
work that can run in any task. Pairs are pre-aggregated in the task that generates them. Popular movies
need no skew handling, because their pairs are distributed by the other movie's id.

When only the top co-liked movies are needed, ``reelmill.operators.giants`` avoids generating pairs for
the largest baskets altogether.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelmill.operators import pair_arrays
from reelmill.workspace import (
    get_max_parallelism,
    materialize,
    materialize_summary,
    broadcast_if_small,
)

# A rating counts as a like if it is strictly above this.
LIKE_THRESHOLD = 3.0

# Upper bound on the mean number of movies per chunk, which limits a tile to about a million pairs.
CHUNK_SIZE = 1024

# Pairs are aggregated one bucket at a time. These are the minimum bucket counts, in total and per task.
_BUCKETS = 4096
_BUCKETS_PER_TASK = 16


def filter_likes(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Return ``user_id`` and ``movie_id`` for ratings above ``threshold``.

    Duplicates are kept: downstream operators deduplicate them in a shuffle they already need.
    """
    return ratings.filter(F.col("rating") > threshold).select("user_id", "movie_id")


def user_baskets(likes: DataFrame) -> DataFrame:
    """Collect each user's distinct liked ``movies`` into a sorted array, bounded by the catalogue size."""
    return likes.groupBy("user_id").agg(
        F.sort_array(F.collect_set("movie_id")).alias("movies")
    )


def like_counts(likes: DataFrame, by: str) -> DataFrame:
    """Count rows per user or movie as ``n_likes``. With duplicates, this is an upper bound on distinct likes."""
    return likes.groupBy(by).agg(F.count("*").alias("n_likes"))


def find_heavy_users(likes: DataFrame, limit: int) -> DataFrame | None:
    """Return ``user_id`` and row count ``size`` for users with over ``limit`` rows, or ``None`` if there are none."""
    sizes = like_counts(likes.filter("user_id IS NOT NULL"), "user_id").toDF(
        "user_id", "size"
    )
    heavy_users = materialize_summary(sizes.filter(F.col("size") > limit), "busy-users")
    return None if heavy_users.isEmpty() else heavy_users


def large_baskets(likes: DataFrame, distinct: bool = False) -> DataFrame | None:
    """Return ``user_id`` and basket ``size`` for users with over ``CHUNK_SIZE`` rows, or ``None`` if there are none.

    Set ``distinct`` to skip the deduplication pass when the likes are already unique.
    """
    heavy_users = find_heavy_users(likes, CHUNK_SIZE)
    if heavy_users is None or distinct:
        return heavy_users
    heavy_user_likes = (
        likes.join(broadcast_if_small(heavy_users), "user_id", "left_semi")
        .select("user_id", "movie_id")
        .distinct()
    )
    return materialize_summary(
        like_counts(heavy_user_likes, "user_id").toDF("user_id", "size"),
        "large-baskets",
    )


def pair_counts(likes: DataFrame) -> DataFrame:
    """Count ``n_users`` for each co-liked movie pair, returning one row per pair with ``movie_id < other_id``.

    If ``likes`` has an ``active`` column, a user counts only towards pairs with at least one active like.
    Marking only new likes as active gives the incremental change in the counts.
    """
    return count_tile_pairs(tiles(likes, large_baskets(likes)))


def basket_pair_counts(baskets: DataFrame) -> DataFrame:
    """Compute :func:`pair_counts` from stored :func:`user_baskets`. Small baskets are expanded without a shuffle."""
    empty_passive = "slice(movies, 1, 0) AS passive"
    is_small = F.size("movies") <= CHUNK_SIZE
    small_basket_tiles = _as_tiles(
        baskets.filter(is_small).selectExpr("movies AS active", empty_passive)
    )
    if baskets.filter(~is_small).isEmpty():
        return count_tile_pairs(small_basket_tiles)
    chunks = (
        baskets.filter(~is_small)
        .selectExpr("*", f"int(ceil(size(movies) / {CHUNK_SIZE})) AS chunks")
        .selectExpr(
            "user_id",
            "chunks",
            f"posexplode(transform(sequence(1, size(movies), {CHUNK_SIZE}), at -> slice(movies, at, {CHUNK_SIZE})))"
            " AS (chunk, active)",
            empty_passive,
        )
    )
    return count_tile_pairs(small_basket_tiles.unionByName(_pair_chunks(chunks)))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, without computing ``pairs`` twice."""
    value_cols = [
        column for column in pairs.columns if column not in ("movie_id", "other_id")
    ]
    symmetric_sql = "inline(array(struct(movie_id, other_id), struct(other_id AS movie_id, movie_id AS other_id)))"
    return pairs.select(F.expr(symmetric_sql), *value_cols)


def tiles(likes: DataFrame, heavy_users: DataFrame | None) -> DataFrame:
    """Split baskets into tiles of bounded size. ``heavy_users`` is the :func:`large_baskets` output for ``likes``.

    A tile holds the active movies of one ``chunk`` as ``anchors``, and the ``active`` and ``passive``
    movies of ``other_chunk``, which may be the same chunk. Without an ``active`` column, all likes are active.
    """
    if "active" not in likes.columns:
        likes = likes.withColumn("active", F.lit(True))
    light_user_likes = (
        likes
        if heavy_users is None
        else likes.join(broadcast_if_small(heavy_users), "user_id", "left_anti")
    )
    small_basket_tiles = _as_tiles(
        _collect_baskets(
            light_user_likes.repartition(
                get_max_parallelism(likes.sparkSession), "user_id"
            ),
            "user_id",
        )
    )
    if heavy_users is None:
        return small_basket_tiles
    chunked_likes = (
        likes.join(broadcast_if_small(heavy_users), "user_id")
        .withColumn("chunks", F.ceil(F.col("size") / CHUNK_SIZE).cast("int"))
        .withColumn("chunk", F.expr("int(pmod(xxhash64(movie_id), chunks))"))
    )
    return small_basket_tiles.unionByName(
        _pair_chunks(_collect_baskets(chunked_likes, "user_id", "chunks", "chunk"))
    )


def _as_tiles(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr(
        "0 AS chunk", "0 AS other_chunk", "active AS anchors", "active", "passive"
    )


def _pair_chunks(chunks: DataFrame) -> DataFrame:
    parallelism = get_max_parallelism(chunks.sparkSession)
    chunks = materialize(chunks, "chunks").repartition(parallelism)
    chunk_ids_sql = "explode(sequence(0, chunks - 1))"
    join_keys = ["user_id", "chunk", "other_chunk"]
    left = chunks.selectExpr(
        "user_id", "chunk", f"{chunk_ids_sql} AS other_chunk", "active AS anchors"
    )
    right = chunks.selectExpr(
        "user_id",
        f"{chunk_ids_sql} AS chunk",
        "chunk AS other_chunk",
        "active",
        "passive",
    )
    # Tiles are few but expensive, so use several tasks per core to balance the load.
    left, right = (
        side.repartition(4 * parallelism, *join_keys) for side in (left, right)
    )
    # Spark underestimates the size of both sides after the explode; the merge hint prevents a broadcast join.
    return left.join(right.hint("merge"), join_keys).drop("user_id")


def count_tile_pairs(basket_tiles: DataFrame) -> DataFrame:
    """Count the pairs in :func:`tiles` output. An active pair that appears in two tiles is counted only once."""
    id_type = basket_tiles.schema["anchors"].dataType.elementType
    if not isinstance(id_type, IntegralType):
        return _count_as_rows(basket_tiles)
    num_buckets = max(
        _BUCKETS, _BUCKETS_PER_TASK * get_max_parallelism(basket_tiles.sparkSession)
    )
    tile_arrays = basket_tiles.selectExpr(
        "CAST(anchors AS ARRAY<BIGINT>) AS anchors",
        "CAST(IF(chunk <= other_chunk, concat(active, passive), passive) AS ARRAY<BIGINT>) AS others",
        "chunk = other_chunk AS diagonal",
    )
    return (
        tile_arrays.mapInArrow(
            partial(pair_arrays.deal, num_buckets), pair_arrays.BUCKETED_PAIRS_SCHEMA
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(pair_arrays.add_up, num_buckets), pair_arrays.PAIR_COUNTS_SCHEMA
        )
        .withColumns(
            {column: F.col(column).cast(id_type) for column in ("movie_id", "other_id")}
        )
    )


def _count_as_rows(basket_tiles: DataFrame) -> DataFrame:
    remaining_active = """CASE WHEN chunk < other_chunk THEN active
                           WHEN chunk = other_chunk THEN slice(active, place + 2, size(active))
                           ELSE array() END"""
    return (
        basket_tiles.selectExpr("*", "posexplode(anchors) AS (place, one)")
        .selectExpr("one", f"explode(concat({remaining_active}, passive)) AS two")
        .groupBy(
            F.least("one", "two").alias("movie_id"),
            F.greatest("one", "two").alias("other_id"),
        )
        .agg(F.count("*").alias("n_users"))
    )


def frequent_pairs(likes: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return exact counts for the pairs liked by at least a ``min_support`` fraction of users with any like.

    Both movies of a frequent pair must themselves be frequent (the Apriori property), so all others are pruned
    before counting pairs. At most (mean basket size / ``min_support``) movies remain, regardless of catalogue size.
    """
    min_count = min_support * likes.select("user_id").distinct().count() * (1 - 1e-12)
    frequent_movies = like_counts(likes, "movie_id").filter(
        F.col("n_likes") >= min_count
    )
    frequent_movies = broadcast_if_small(
        materialize_summary(frequent_movies, "frequent-movies")
    )
    return pair_counts(likes.join(frequent_movies, "movie_id", "left_semi")).filter(
        F.col("n_users") >= min_count
    )


def _collect_baskets(likes: DataFrame, *by: str) -> DataFrame:
    return likes.groupBy(*by).agg(
        F.expr("collect_set(IF(active, movie_id, NULL)) AS active"),
        F.expr("collect_set(IF(active, NULL, movie_id)) AS passive"),
    )
