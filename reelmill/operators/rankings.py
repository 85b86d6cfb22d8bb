"""Rating-based movie scores and the rankings built from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.numeric import all_finite
from reelmill.operators.ordering import number_rows, top_per_group
from reelmill.workspace import materialize_summary, broadcast_if_small

# Maps each ranking metric to the ``with_scores`` column that it sorts by.
METRICS = {"mean": "mean_rating", "damped": "damped", "popularity": "popularity"}

# Scores are compared at this precision to ignore floating-point differences caused by summation order.
_COMPARED_DECIMALS = 9


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with non-null user and movie ids and a finite value."""
    return ratings.filter(
        F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL") & all_finite(["rating"])
    )


def rating_totals(
    ratings: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each movie's rating count ``n`` and sum ``total``. Both are additive across separate inputs."""
    return ratings.groupBy(*by, "movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), *extra_aggs
    )


def with_scores(totals: DataFrame, damping: float = 1.0) -> DataFrame:
    """Replace ``total`` with three score columns.

    ``mean_rating`` can rank a movie first on a single five-star rating. ``damped`` corrects for that by adding
    ``damping`` extra ratings of zero, and ``popularity`` multiplies the mean by ln(n + 1).
    """
    n, total = F.col("n"), F.col("total")
    scores = {
        "mean_rating": total / n,
        "damped": total / (n + damping),
        "popularity": total / n * F.log(n + 1),
    }
    return totals.withColumns(scores).drop("total")


def movie_scores(ratings: DataFrame, damping: float = 1.0) -> DataFrame:
    """Compute ``n`` and the three scores for every rated movie in a single aggregation."""
    return with_scores(rating_totals(ratings), damping)


def ranking_order() -> list[Column]:
    """Return the sort order for rankings: ``score`` descending, with ties going to the lowest movie id."""
    return [F.round("score", _COMPARED_DECIMALS).desc(), F.col("movie_id")]


def with_titles(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``. Movies missing from the catalogue are dropped, leaving gaps in the ranks."""
    return ranked.join(movies.select("movie_id", "title"), "movie_id")


def top_titles(scores: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies per ``metric`` with their ``title`` and ``score``, ordered by ``rank``."""
    top_movies = broadcast_if_small(
        materialize_summary(
            top_per_group(_unpivot_metrics(scores), ["metric"], ranking_order(), k),
            "charts",
        )
    )
    return (
        with_titles(top_movies, movies)
        .select("metric", "rank", "movie_id", "title", "score")
        .orderBy("metric", "rank")
    )


def overall_ranks(scores: DataFrame) -> DataFrame:
    """Return each movie's global rank, as one ``<metric>_rank`` column per metric."""
    rounded = _unpivot_metrics(scores).withColumn(
        "score", F.round("score", _COMPARED_DECIMALS)
    )
    ranked = number_rows(rounded, [F.desc("score"), "movie_id"], "rank", by=["metric"])
    return ranked.groupBy("movie_id").agg(
        *(
            F.max(F.when(F.col("metric") == metric, F.col("rank"))).alias(
                f"{metric}_rank"
            )
            for metric in METRICS
        )
    )


def top_per_genre(
    scores: DataFrame, movies: DataFrame, metric: str = "damped", k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies for each genre in the catalogue's ``|``-separated ``genres`` column."""
    genres = F.array_distinct(F.array_remove(F.split(F.trim("genres"), r" *\| *"), ""))
    genre_scores = scores.join(movies, "movie_id").select(
        F.explode(genres).alias("genre"),
        "movie_id",
        "title",
        F.col(METRICS[metric]).alias("score"),
    )
    return top_per_group(genre_scores, ["genre"], ranking_order(), k)


def _unpivot_metrics(scores: DataFrame) -> DataFrame:
    metric_columns = [F.col(column).alias(metric) for metric, column in METRICS.items()]
    return scores.unpivot("movie_id", metric_columns, "metric", "score")
