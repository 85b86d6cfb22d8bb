"""Incrementally refresh stored movie scores and recommendations without rereading the rating history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.jobs import pair_store
from reelmill.operators import co_likes, rankings
from reelmill.sources import formats
from reelmill.sources.store import TableStore
from reelmill.workspace import materialize


def init_totals_table(store: TableStore, history: DataFrame) -> None:
    """Initialize table ``totals`` from the rating history. ``n_before`` records the historical portion of ``n``."""
    totals = rankings.rating_totals(history).withColumn("n_before", F.col("n"))
    with store.commit():
        store.replace("totals", totals, ["movie_id"], ["movie_id"])


def add_rating_files(store: TableStore, lines: DataFrame) -> None:
    """Parse raw rating lines and add them to ``totals``, skipping files that were already applied.

    File names are recorded in table ``applied_files`` in the same commit as their ratings, so the load is
    idempotent. To recover from an interruption, resubmit all files.
    """
    if "applied_files" in store:
        lines = lines.join(store.read("applied_files"), "file_name", "left_anti")
    ratings = formats.parse_ratings(lines).filter(F.col("status") == formats.VALID)
    file_totals = materialize(
        rankings.rating_totals(ratings, by=["file_name"]), "file-totals"
    )
    partial_totals = file_totals.selectExpr("movie_id", "n", "total", "0L AS n_before")
    if "totals" in store:
        partial_totals = partial_totals.unionByName(
            store.lookup("totals", file_totals.select("movie_id"))
        )
    totals = partial_totals.groupBy("movie_id").agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "n_before"))
    )
    with store.commit():
        store.upsert("totals", totals, ["movie_id"], ["movie_id"])
        store.append("applied_files", file_totals.select("file_name").distinct())


def get_current_scores(store: TableStore) -> DataFrame:
    """Compute every movie's scores from the stored totals."""
    return rankings.with_scores(
        store.read("totals").select("movie_id", "n_before", "n", "total")
    )


def merge_likes(store: TableStore, ratings: DataFrame) -> DataFrame:
    """Merge the likes in ``ratings`` into the stored baskets, pair counts and ``partners``. Call within a commit.

    Table ``baskets`` stores one row per like to keep rows small. Likes are append-only, and duplicates are ignored.
    Returns both orderings of each pair whose count increased, with ``n_before`` and ``n_after``.
    """
    if store.notes.get("giants"):
        _add_likes(store, ratings.limit(0), spare_giants=False)
    increased_pairs = co_likes.both_ways(_add_likes(store, ratings, spare_giants=False))
    return increased_pairs.selectExpr(
        "movie_id", "other_id", "n_before", "n_users AS n_after"
    )


def merge_partners(store: TableStore, ratings: DataFrame) -> None:
    """Merge as in :func:`merge_likes`, but skip the report to avoid generating pairs for the largest baskets."""
    _add_likes(store, ratings, spare_giants=True)


def read_pair_counts(store: TableStore) -> DataFrame:
    """Return ``n_users`` for every pair, lower id first, over all likes stored by either merge function."""
    return pair_store.pair_counts(store, partial(store.lookup, "baskets"))


def _add_likes(store: TableStore, ratings: DataFrame, spare_giants: bool) -> DataFrame:
    store.bind(likes_kept_by="merges")
    incoming_likes = co_likes.filter_likes(ratings)
    if "baskets" in store:
        incoming_likes, _, partitions = store.stage(
            "baskets", incoming_likes, "offered-likes"
        )
        existing_likes = store.lookup(
            "baskets", incoming_likes.select("user_id").distinct(), partitions
        )
        combined_likes = existing_likes.selectExpr("*", "true AS were").union(
            incoming_likes.selectExpr("*", "false AS were")
        )
        likes = materialize(
            combined_likes.groupBy(*incoming_likes.columns).agg(
                F.bool_or("were").alias("were")
            ),
            "touched",
        )
        store.append("baskets", likes.filter("NOT were").drop("were"))
    else:
        likes = store.append(
            "baskets", incoming_likes.distinct(), ["user_id"]
        ).withColumn("were", F.lit(False))
    likes = likes.withColumn("are", F.lit(True))
    return pair_store.update(
        store, likes, partial(store.lookup, "baskets"), spare_giants
    )
