"""Incrementally update ratings, scores, charts and recommendations from a stream of ratings.

Ratings can arrive years late and must still count, so none of these jobs sets a watermark. Their results don't
depend on arrival order, batch boundaries or restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.jobs.refresh import merge_partners
from reelmill.operators import rankings
from reelmill.operators.ordering import top_per_group
from reelmill.sources import formats
from reelmill.sources.store import TableStore
from reelmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    commit_batches,
)
from reelmill.workspace import materialize_summary, broadcast_if_small


def ingest_ratings(
    lines: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Append deduplicated valid records to ``<root>/ratings`` and rejected lines to ``<root>/quarantine``."""
    parsed = formats.parse_ratings(lines)
    records = (
        formats.valid_rows(parsed)
        .select("user_id", "movie_id", "rating", "rated_at")
        .dropDuplicates()
    )
    return [
        append_to_table(records, root, "ratings", trigger),
        append_to_table(formats.rejected_lines(parsed), root, "quarantine", trigger),
    ]


def maintain_scores(
    ratings: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the scores and ``last_rated_at`` of each batch's movies into the ``scores`` table."""
    last_rated_at = F.max("rated_at").alias("last_rated_at")
    scores = rankings.with_scores(
        rankings.rating_totals(rankings.filter_valid_ratings(ratings), last_rated_at)
    )
    scores = scores.select("movie_id", "n", *rankings.METRICS.values(), "last_rated_at")

    def upsert_scores(store: TableStore, batch_df: DataFrame) -> None:
        store.upsert("scores", batch_df, ["movie_id"])

    return commit_batches(scores, root, upsert_scores, "update", trigger)


def maintain_monthly_charts(
    ratings: DataFrame, root: str, k: int = 10, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain each month's ``k`` most popular movies in the ``charts`` table.

    A low rating can drop a movie from the top ``k`` in favour of one that isn't in the batch, so each affected
    month is re-ranked over all its movies. The ``monthly_scores`` table holds per-batch deltas of each movie's
    ``n`` and ``total``. It is the only state, so a batch is aggregated in bulk, without a lookup per movie.
    """

    def sum_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "movie_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )

    def update_charts(store: TableStore, batch_df: DataFrame) -> None:
        # Format the month after aggregating, since casting a date to a string costs more than summing a rating.
        month = F.expr("substring_index(string(month), '-', 2)")
        deltas = rankings.rating_totals(batch_df, by=["month"]).withColumn(
            "month", month
        )
        deltas = store.append("monthly_scores", deltas, ["month"], sum_deltas)
        months = materialize_summary(deltas.select("month").distinct(), "months")
        scores = rankings.with_scores(
            sum_deltas(store.lookup("monthly_scores", broadcast_if_small(months)))
        )
        candidates = scores.selectExpr("month", "movie_id", "n", "popularity AS score")
        store.upsert(
            "charts",
            top_per_group(candidates, ["month"], rankings.ranking_order(), k),
            ["month", "rank"],
        )

    valid_df = rankings.filter_valid_ratings(ratings).dropna(subset="rated_at")
    monthly_df = valid_df.selectExpr(
        "trunc(date(rated_at), 'month') AS month", "movie_id", "rating"
    )
    return commit_batches(monthly_df, root, update_charts, "append", trigger)


def maintain_partners(
    ratings: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the ``partners`` table, along with the baskets and pair counts that ``jobs.refresh`` reads and extends.

    State is kept in tables rather than per-user streaming state, where a huge basket would be a single value.
    """
    return commit_batches(
        rankings.filter_valid_ratings(ratings), root, merge_partners, "append", trigger
    )
