"""Incrementally maintain stored pair counts and best partners as likes are added and removed.

Table ``counted_pairs`` stores each pair once, lower id first. It excludes the skewed users listed in the store's
notes (see ``operators.giants``), whose pairs would outnumber all others. It is intermediate state: use
:func:`pair_counts` for the complete counts. Table ``partners`` always accounts for every user.

An update generates pairs only for changed likes, and reads only the partitions that contain those pairs.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators import co_likes, giants, partners
from reelmill.sources.store import TableStore
from reelmill.workspace import (
    materialize,
    materialize_summary,
    broadcast_if_small,
    create_local_df,
)

_PAIR_KEY = ["movie_id", "other_id"]

# Maps a DataFrame of ``user_id`` values to those users' current likes (``user_id``, ``movie_id``).
BasketLookup = Callable[[DataFrame], DataFrame]


def pair_counts(store: TableStore, lookup_baskets: BasketLookup) -> DataFrame:
    """Return the complete ``n_users`` of every co-liked pair, lower id first. This generates skewed users' pairs."""
    counts = (
        store.read("counted_pairs").select(*_PAIR_KEY, "n_users").filter("n_users > 0")
    )
    if skewed_users := list(_get_heavy_users(store)):
        skewed_counts = co_likes.pair_counts(
            lookup_baskets(_create_users_df(store, skewed_users))
        )
        counts = (
            counts.union(skewed_counts)
            .groupBy(*_PAIR_KEY)
            .agg(F.sum("n_users").alias("n_users"))
        )
    return counts


def update(
    store: TableStore,
    likes: DataFrame,
    lookup_baskets: BasketLookup,
    spare_giants: bool,
) -> DataFrame:
    """Apply basket changes to the stored pair counts and partners. Must be called within a commit.

    ``likes`` holds the affected users' full baskets, one row per user and movie. Its ``were`` and ``are`` flags say
    whether the like exists before and after the change.
    With ``spare_giants``, the users with the largest baskets across all updates are treated as skewed; otherwise
    no user is. A movie that loses its last partner keeps a row with a null partner. Returns the changed rows of
    ``counted_pairs``, with their previous count in ``n_before``.
    """
    old_skewed, new_skewed, large_baskets = (
        _get_heavy_users(store),
        {},
        co_likes.large_baskets(likes, distinct=True),
    )
    if spare_giants:
        new_skewed = giants.select_skewed_users(large_baskets, old_skewed)
    if evicted_users := [user for user in old_skewed if user not in new_skewed]:
        unchanged_likes = lookup_baskets(_create_users_df(store, evicted_users)).join(
            likes.select("user_id"), "user_id", "left_anti"
        )
        likes = materialize(
            likes.unionByName(unchanged_likes.selectExpr("*", "true were", "true are")),
            "touched",
        )
        large_baskets = co_likes.large_baskets(likes, distinct=True)
    store.notes["giants"] = list(new_skewed.items())

    snapshot = store.snapshot()
    changed_pairs, decreased_pairs = _update_pair_counts(
        store, likes, large_baskets, list(old_skewed), list(new_skewed)
    )
    skewed_likes = lookup_baskets(_create_users_df(store, list(new_skewed)))
    if "partners" not in store:
        best_partners = partners.top_of_counts(
            changed_pairs.drop("n_before"), skewed_likes, list(new_skewed), 1
        ).drop("rank")
    else:
        skewed_changes = likes.filter(
            giants.is_skewed_user([*old_skewed, *new_skewed])
            & (F.col("were") != F.col("are"))
        )
        skewed_changes = skewed_changes if old_skewed or new_skewed else None
        best_partners = _compute_partner_updates(
            snapshot,
            changed_pairs,
            decreased_pairs,
            skewed_changes,
            skewed_likes,
            list(new_skewed),
        )
    store.upsert("partners", best_partners, ["movie_id"], ["movie_id"])
    return changed_pairs


def _get_heavy_users(store: TableStore) -> dict[int, int]:
    return dict(store.notes.get("giants", []))


def _create_users_df(store: TableStore, user_ids: Sequence[int]) -> DataFrame:
    return create_local_df(store.spark, zip(user_ids), "user_id BIGINT")


def _update_pair_counts(
    store: TableStore,
    likes: DataFrame,
    large_baskets: DataFrame | None,
    old_skewed: Sequence[int],
    new_skewed: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Apply count deltas to ``counted_pairs``, and return the changed pairs and the subset whose count decreased.

    A like is added when it is new or its user is no longer skewed, and subtracted when it is removed or its user
    becomes skewed. If nothing is subtracted, the search for decreased pairs is skipped.
    """
    was_counted = F.col("were") & ~giants.is_skewed_user(old_skewed)
    is_counted = F.col("are") & ~giants.is_skewed_user(new_skewed)
    deltas = giants.count_non_skewed_pairs(
        likes.filter(is_counted).withColumn("active", ~was_counted),
        large_baskets,
        new_skewed,
    )
    if "counted_pairs" not in store:
        changed_pairs = store.replace(
            "counted_pairs",
            deltas.selectExpr("*", "0L AS n_before"),
            _PAIR_KEY,
            _PAIR_KEY,
        )
        return changed_pairs, changed_pairs.limit(0)
    if has_removals := not likes.filter(was_counted & ~is_counted).isEmpty():
        decrements = giants.count_non_skewed_pairs(
            likes.filter(was_counted).withColumn("active", ~is_counted),
            large_baskets,
            old_skewed,
        )
        deltas = deltas.union(decrements.withColumn("n_users", -F.col("n_users")))
        deltas = deltas.groupBy(*_PAIR_KEY).agg(F.sum("n_users").alias("n_users"))
    staged = store.stage("counted_pairs", deltas, "pair-changes")
    joined = store.with_stored(
        "counted_pairs", staged, F.col("n_users").alias("n_before")
    ).fillna({"n_before": 0})
    changed_pairs = store.upsert(
        "counted_pairs",
        joined.withColumn("n_users", F.expr("n_users + n_before")),
        _PAIR_KEY,
    )
    return changed_pairs, (
        changed_pairs.filter("n_users < n_before")
        if has_removals
        else changed_pairs.limit(0)
    )


def _get_pairs_for_movies(store: TableStore, movies: DataFrame) -> DataFrame:
    """Read the stored pairs matching ``movies`` on either side in one scan. Pairs matching on both appear twice."""
    partitions = {
        partition
        for key_column in _PAIR_KEY
        for partition in store.partitions_of("counted_pairs", movies.toDF(key_column))
    }
    matched_pairs = store.lookup(
        "counted_pairs", movies, partitions, expand=co_likes.both_ways
    )
    return matched_pairs.select(
        F.least(*_PAIR_KEY).alias("movie_id"),
        F.greatest(*_PAIR_KEY).alias("other_id"),
        "n_users",
    )


def _compute_partner_updates(
    store: TableStore,
    changed_pairs: DataFrame,
    decreased_pairs: DataFrame,
    skewed_changes: DataFrame | None,
    skewed_likes: DataFrame,
    skewed_users: list[int],
) -> DataFrame:
    """Return the ``partners`` rows to upsert: movies where a changed pair beats the partner, and re-ranked movies.

    A movie is fully re-ranked when its partner may have lost a like, or when a skewed user's like of the movie was
    added or removed, since that affects pairs without changing their stored counts.

    ``store`` is the snapshot from before ``changed_pairs`` were written. When a count increased, the new row outranks
    the stale one, so stale rows only need to be filtered out for ``decreased_pairs``.
    """
    decreased_pairs = materialize_summary(
        decreased_pairs.select(*_PAIR_KEY), "fallen-pairs"
    )
    decreased_keys = co_likes.both_ways(decreased_pairs).selectExpr(
        "movie_id", "other_id AS partner_id"
    )
    to_rerank = [
        store.lookup("partners", decreased_keys.select("movie_id")).join(
            decreased_keys, decreased_keys.columns, "left_semi"
        )
    ]
    if skewed_changes is not None:
        to_rerank.append(skewed_changes)
        if not (
            unliked_movies := skewed_changes.filter("were").selectExpr(
                "movie_id AS partner_id"
            )
        ).isEmpty():
            to_rerank.append(
                store.read("partners").join(unliked_movies, "partner_id", "left_semi")
            )
    to_rerank = reduce(
        DataFrame.union, (movies.select("movie_id") for movies in to_rerank)
    ).distinct()
    to_rerank, candidate_pairs = broadcast_if_small(
        materialize_summary(to_rerank, "reopened-movies")
    ), changed_pairs.select(*_PAIR_KEY, "n_users")
    if not to_rerank.isEmpty():
        candidate_pairs = candidate_pairs.unionByName(
            _get_pairs_for_movies(store, to_rerank).join(
                broadcast_if_small(decreased_pairs), _PAIR_KEY, "left_anti"
            )
        )

    best_partners = partners.top_of_counts(
        candidate_pairs.filter("n_users > 0"), skewed_likes, skewed_users, 1
    ).drop("rank")
    candidates = best_partners.selectExpr("*", "false AS afresh").union(
        to_rerank.selectExpr("*", "NULL", "0L", "true")
    )
    candidates = candidates.groupBy("movie_id").agg(
        *(F.max(column).alias(column) for column in candidates.columns[1:])
    )
    candidates = materialize_summary(candidates, "challengers")
    current_partners = store.lookup("partners", candidates.select("movie_id")).toDF(
        "movie_id", "holder_id", "holder_users"
    )
    update_condition = "afresh OR n_users > nvl(holder_users, 0) OR (n_users = holder_users AND partner_id < holder_id)"
    return (
        candidates.join(current_partners, "movie_id", "left")
        .filter(update_condition)
        .select(*best_partners.columns)
    )
