"""Movie scores and the rankings derived from them."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.jobs import refresh
from reelmill.jobs.ratings import average_ratings, best_movies
from reelmill.operators import rankings
from reelmill.plans import inputs
from reelmill.sources.tables import load, table_path
from reelmill.workspace import new_scratch_path


def movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, damped and popularity scores for each rated movie."""
    return rankings.movie_scores(inputs.rating_history(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten titles by each score."""
    return rankings.top_titles(
        movie_scores(spark, data_dir), load(spark, data_dir, "movies")
    )


def ranked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rated title's overall rank by each score."""
    ranks = rankings.overall_ranks(movie_scores(spark, data_dir))
    ranks_with_titles = rankings.with_titles(ranks, load(spark, data_dir, "movies"))
    return ranks_with_titles.select(
        "movie_id", "title", "mean_rank", "damped_rank", "popularity_rank"
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles per genre by damped score."""
    genre_rankings = rankings.top_per_genre(
        movie_scores(spark, data_dir), load(spark, data_dir, "movies")
    )
    return genre_rankings.select("genre", "rank", "movie_id", "title", "score")


def average_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mean-rating job on the delivered CSV files and read back its text output."""
    return average_ratings(
        spark, inputs.delivery(data_dir), new_scratch_path(spark, "means")
    ).rows


def best_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by each score, using the delivered CSV files."""
    return best_movies(
        spark, inputs.delivery(data_dir), table_path(data_dir, "movies")
    ).rows


def refresh_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise per-movie totals from the rating history, add the delivered files and return updated scores."""
    store = inputs.create_store(spark, "scores")
    refresh.init_totals_table(store, inputs.rating_history(spark, data_dir))
    refresh.add_rating_files(store, load(spark, data_dir, "rating_lines"))
    return refresh.get_current_scores(store)
