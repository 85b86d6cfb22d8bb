"""Jobs that compute mean ratings, top-movie rankings and recommendations from ratings CSV files or a typed table.

Outputs are new directories named ``<prefix>.<suffix>``. On failure, a job raises and writes no further outputs.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import co_likes, partners, rankings
from reelmill.sources import formats
from reelmill.sources.outputs import read_keyed, write_keyed
from reelmill.workspace import materialize

log = logging.getLogger(__name__)

# Maps each output directory suffix to the key and value schemas of its tab-separated lines.
OUTPUT_SCHEMAS = {
    "avg": ("movie_id BIGINT", "mean_rating DOUBLE"),
    "a1": ("user_id BIGINT", "movies ARRAY<BIGINT>"),
    "a2": ("movie_id BIGINT, other_id BIGINT", "n_users BIGINT"),
    "a3": ("movie_id BIGINT", "partner_id BIGINT"),
}


@dataclass(frozen=True)
class RatingsReport:
    """A job's result and its input line counts by status: ``valid``, ``header`` or ``rejected``."""

    rows: DataFrame
    lines: dict[str, int]


def read_output(spark: SparkSession, prefix: str, suffix: str) -> DataFrame:
    """Read an output directory using its schema from ``OUTPUT_SCHEMAS``."""
    return read_keyed(spark, f"{prefix}.{suffix}", *OUTPUT_SCHEMAS[suffix])


def average_ratings(
    spark: SparkSession, ratings: str, output_prefix: str
) -> RatingsReport:
    """Write each movie's mean rating to ``<output_prefix>.avg``."""
    valid_ratings, line_counter = _scan(spark, ratings)
    write_keyed(
        rankings.movie_scores(valid_ratings),
        f"{output_prefix}.avg",
        ["movie_id"],
        ["mean_rating"],
    )
    return _build_report(read_output(spark, output_prefix, "avg"), line_counter)


def best_movies(
    spark: SparkSession, ratings: str, catalogue_path: str, k: int = 10
) -> RatingsReport:
    """List the top titles by mean, damped and popularity score, each list in rank order."""
    valid_ratings, line_counter = _scan(spark, ratings)
    return _build_report(
        rankings.top_titles(
            rankings.movie_scores(valid_ratings),
            formats.read_catalogue(spark, catalogue_path),
            k,
        ),
        line_counter,
    )


def recommend_movies(
    spark: SparkSession,
    ratings: str,
    output_prefix: str,
    threshold: float = co_likes.LIKE_THRESHOLD,
) -> RatingsReport:
    """Write users' baskets (``.a1``), co-like counts (``.a2``) and each movie's best partner (``.a3``).

    Each stage reads the previous stage's output, so the ratings are parsed only once.
    """
    valid_ratings, line_counter = _scan(spark, ratings)
    baskets = co_likes.user_baskets(co_likes.filter_likes(valid_ratings, threshold))
    write_keyed(baskets, f"{output_prefix}.a1", ["user_id"], ["movies"])

    pair_counts = co_likes.basket_pair_counts(read_output(spark, output_prefix, "a1"))
    write_keyed(
        co_likes.both_ways(pair_counts),
        f"{output_prefix}.a2",
        ["movie_id", "other_id"],
        ["n_users"],
    )

    best_partners = materialize(
        partners.best_of_counts(read_output(spark, output_prefix, "a2")),
        "best-partners",
    )
    write_keyed(best_partners, f"{output_prefix}.a3", ["movie_id"], ["partner_id"])
    return _build_report(best_partners, line_counter)


def _scan(spark: SparkSession, location: str) -> tuple[DataFrame, formats.LineCounter]:
    line_counter = formats.LineCounter(
        formats.scan_ratings(spark, location).drop("rated_at")
    )
    return formats.valid_rows(line_counter.lines), line_counter


def _build_report(rows: DataFrame, line_counter: formats.LineCounter) -> RatingsReport:
    report = RatingsReport(rows, line_counter.result())
    log.info("ratings lines: %s", report.lines)
    return report
