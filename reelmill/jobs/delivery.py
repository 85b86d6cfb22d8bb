"""Apply batches of ratings to a store, keeping current ratings, mean ratings and best partners consistent.

Only a user's current rating of a movie counts, so a batch can also retract a like. Each step commits all tables
atomically: an interruption leaves the previous state intact, and reapplying a batch is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs import merge, pair_store
from reelmill.jobs.merge import CURRENT_RATINGS, RATING_KEY
from reelmill.operators.co_likes import LIKE_THRESHOLD, filter_likes
from reelmill.sources.formats import read_ratings
from reelmill.sources.store import TableStore
from reelmill.workspace import materialize


def deliver_ratings(
    spark: SparkSession, history: str, delivery: str, store: str
) -> DataFrame:
    """Load historical ratings once, upsert a new batch, and return each movie's mean rating and best partner.

    Both inputs are ratings CSV files or Parquet. A store rejects any history other than the one that initialized it.
    """
    table_store = TableStore(spark, store)
    table_store.bind(
        history=history, ratings_kept_by="deliveries", likes_kept_by="deliveries"
    )
    if CURRENT_RATINGS not in table_store:
        apply_ratings(table_store, read_ratings(spark, history), "stored")
    apply_ratings(table_store, read_ratings(spark, delivery), "delivered")
    return get_movie_stats(table_store)


def get_movie_stats(store: TableStore) -> DataFrame:
    """Return ``n``, ``mean_rating``, ``partner_id`` and ``n_users`` per rated movie (null and 0 if no partner)."""
    return (
        store.read("mean_ratings")
        .join(store.read("partners"), "movie_id", "left")
        .fillna({"n_users": 0})
    )


def apply_ratings(store: TableStore, ratings_df: DataFrame, source: str) -> None:
    """Upsert typed ratings using ``merge.merge_ratings`` precedence and propagate the changes to derived tables."""
    snapshot = store.snapshot()
    changes_df = merge.rating_changes(store, ratings_df, source)
    if CURRENT_RATINGS in snapshot:
        changes_df = materialize(changes_df, "rating-changes")
        if changes_df.isEmpty():
            return

    with store.commit():
        upserted_df = store.upsert(
            CURRENT_RATINGS, changes_df.drop("replaced"), RATING_KEY, ["user_id"]
        )
        if CURRENT_RATINGS not in snapshot:
            # The initial load is insert-only, so reuse the new table as the change set instead of materializing a copy.
            changes_df = upserted_df.withColumn("replaced", F.lit(None).cast("double"))
        _update_means(store, changes_df)
        baskets_df = _get_affected_baskets(snapshot, changes_df)
        pair_store.update(
            store,
            baskets_df,
            lambda users_df: filter_likes(store.lookup(CURRENT_RATINGS, users_df)),
            spare_giants=True,
        )


def _get_affected_baskets(snapshot: TableStore, changes_df: DataFrame) -> DataFrame:
    """Return the full baskets of users whose likes changed. ``were`` and ``are`` flag previous and current likes."""
    was_liked, is_liked = (
        F.coalesce(F.col(c) > LIKE_THRESHOLD, F.lit(False))
        for c in ("replaced", "rating")
    )
    toggled_df = changes_df.select(
        *RATING_KEY, was_liked.alias("were"), is_liked.alias("are")
    ).filter("were != are")
    if CURRENT_RATINGS not in snapshot:
        return toggled_df
    unchanged_df = filter_likes(
        snapshot.lookup(CURRENT_RATINGS, toggled_df.select("user_id").distinct())
    )
    unchanged_df = unchanged_df.join(toggled_df, RATING_KEY, "left_anti").selectExpr(
        "*", "true AS were", "true AS are"
    )
    return materialize(toggled_df.unionByName(unchanged_df), "touched")


def _update_means(store: TableStore, changes_df: DataFrame) -> None:
    """Update means from counts per rating value, since a running sum would retain rounding error from retractions."""
    deltas_df = changes_df.selectExpr(
        "movie_id", "stack(2, rating, 1L, replaced, -1L) AS (rating, n)"
    ).dropna()
    if "rating_counts" in store:
        deltas_df = deltas_df.unionByName(
            store.lookup("rating_counts", changes_df.select("movie_id").distinct())
        )
    key = ["movie_id", "rating"]
    counts_df = store.upsert(
        "rating_counts",
        deltas_df.groupBy(*key).agg(F.sum("n").alias("n")),
        key,
        ["movie_id"],
    )
    aggs = F.sum("n").alias("n"), F.expr("sum(rating * n) / sum(n) AS mean_rating")
    store.upsert(
        "mean_ratings",
        counts_df.filter("n > 0").groupBy("movie_id").agg(*aggs),
        ["movie_id"],
        ["movie_id"],
    )
