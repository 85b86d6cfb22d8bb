"""Upsert incoming batches into the ratings and catalogue tables.

A merge writes only the affected keys. Merges are idempotent and atomic, so an interrupted merge
leaves the table unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ordering import top_per_group
from reelmill.sources.store import TableStore
from reelmill.workspace import materialize, broadcast_if_small

CURRENT_RATINGS = "current_ratings"
RATING_KEY = ["user_id", "movie_id"]

_MOVIE_COLUMNS = ["movie_id", "title", "genres"]


def init_ratings_table(store: TableStore, ratings_df: DataFrame) -> None:
    """Initialize ``current_ratings`` with the latest rating per user and movie, setting ``source`` to ``stored``."""
    store.bind(ratings_kept_by="merges")
    with store.commit():
        store.replace(
            CURRENT_RATINGS,
            _get_latest_ratings(ratings_df, "stored"),
            RATING_KEY,
            ["user_id"],
        )


def merge_ratings(store: TableStore, ratings_df: DataFrame) -> None:
    """Upsert typed ratings into ``current_ratings``, setting ``source`` to ``delivered``.

    Conflicts are resolved by latest timestamp (nulls count as oldest), then ``delivered`` source, then highest rating.
    Late-arriving records therefore never overwrite newer ratings, and batches can be merged in any order.
    """
    store.bind(ratings_kept_by="merges")
    changes_df = rating_changes(store, ratings_df, "delivered").drop("replaced")
    with store.commit():
        store.upsert(CURRENT_RATINGS, changes_df, RATING_KEY, ["user_id"])


def rating_changes(store: TableStore, ratings_df: DataFrame, source: str) -> DataFrame:
    """Return the ratings that are new or supersede stored ones, with any previous rating in ``replaced``."""
    incoming_df = _get_latest_ratings(ratings_df, source)
    if CURRENT_RATINGS not in store:
        return incoming_df.withColumn("replaced", F.lit(None).cast("double"))
    incoming_df = materialize(incoming_df, "delivery")
    precedence = F.expr("struct(rated_at, source = 'delivered' AS delivered, rating)")
    existing_df = store.lookup(
        CURRENT_RATINGS, broadcast_if_small(incoming_df).select(*RATING_KEY)
    )
    joined_df = incoming_df.join(
        existing_df.select(*RATING_KEY, precedence.alias("holder")), RATING_KEY, "left"
    )
    changes_df = joined_df.filter(
        F.col("holder").isNull() | (precedence > F.col("holder"))
    )
    return changes_df.select(
        *incoming_df.columns, F.col("holder.rating").alias("replaced")
    )


def init_catalogue_table(store: TableStore, movies_df: DataFrame) -> None:
    """Initialize the ``movies`` table, setting ``action`` to ``kept`` on every row."""
    with store.commit():
        store.replace(
            "movies",
            movies_df.selectExpr(*_MOVIE_COLUMNS, "'kept' AS action"),
            ["movie_id"],
            ["movie_id"],
        )


def merge_catalogue(store: TableStore, incoming_df: DataFrame) -> None:
    """Upsert the last incoming record for each movie into ``movies``, marked as ``inserted`` or ``updated``."""
    latest_df = top_per_group(incoming_df, ["movie_id"], [F.desc("line_id")], 1)
    if "movies" in store:
        latest_df = materialize(latest_df, "upload")
        existing_df = store.lookup("movies", latest_df.select("movie_id")).selectExpr(
            "movie_id", "'updated' AS action"
        )
        changes_df = latest_df.join(existing_df, "movie_id", "left").fillna(
            {"action": "inserted"}
        )
    else:
        changes_df = latest_df.withColumn("action", F.lit("inserted"))
    with store.commit():
        store.upsert(
            "movies",
            changes_df.select(*_MOVIE_COLUMNS, "action"),
            ["movie_id"],
            ["movie_id"],
        )


def _get_latest_ratings(ratings_df: DataFrame, source: str) -> DataFrame:
    tagged_df = ratings_df.select(
        *RATING_KEY, "rating", "rated_at", F.lit(source).alias("source")
    )
    return top_per_group(
        tagged_df, RATING_KEY, [F.desc_nulls_last("rated_at"), F.desc("rating")], 1
    ).drop("rank")
