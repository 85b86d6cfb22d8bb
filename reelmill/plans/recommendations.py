"""Item co-occurrence queries over liked movies, and the recommendations derived from them."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.jobs.delivery import deliver_ratings
from reelmill.jobs.ratings import recommend_movies
from reelmill.jobs.refresh import merge_likes
from reelmill.operators import co_likes, partners
from reelmill.plans import inputs
from reelmill.sources.tables import load, table_path
from reelmill.workspace import materialize, new_scratch_path


def liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, movie) pairs with a rating above three stars."""
    return _load_likes(spark, data_dir).distinct()


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's liked movies into a comma-separated list."""
    baskets = co_likes.user_baskets(_load_likes(spark, data_dir))
    return baskets.selectExpr(
        "user_id",
        "bigint(size(movies)) AS n_movies",
        "array_join(movies, ',') AS movie_ids",
    )


def co_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who like both movies of each co-liked pair, emitting the pair in both directions."""
    return co_likes.both_ways(co_likes.pair_counts(_load_likes(spark, data_dir)))


def best_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's best partner (its most frequently co-liked movie), with both titles where available."""
    best_pairs = materialize(
        partners.best_partners(_load_likes(spark, data_dir)), "best-partners"
    )
    titles = load(spark, data_dir, "movies").select("movie_id", "title")
    return (
        best_pairs.join(titles, "movie_id", "left")
        .join(titles.toDF("partner_id", "partner_title"), "partner_id", "left")
        .select("movie_id", "title", "partner_id", "partner_title", "n_users")
    )


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten partners per movie, with the fraction of users liking the movie who also like each."""
    likes = _load_likes(spark, data_dir)
    return partners.with_audience_share(partners.top_partners(likes, 10), likes)


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten movies each user hasn't rated, drawn from the best partners of their liked movies."""
    return partners.recommend_to_users(inputs.rating_history(spark, data_dir))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of best-partner recommendations, holding out each user's most recent like."""
    return partners.hit_rate(inputs.rating_history(spark, data_dir))


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate best partners for movies with a co-like count of 20 or more, limiting work on large baskets."""
    approx_partners = partners.near_best_partners(_load_likes(spark, data_dir))
    return approx_partners.selectExpr(
        "movie_id", "partner_id", "double(n_users) AS est_users"
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-liked movie pairs with a minimum support of 0.1% of users."""
    return co_likes.frequent_pairs(_load_likes(spark, data_dir)).withColumnRenamed(
        "n_users", "est_users"
    )


def recommend_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text-to-text recommendation job on the delivered CSV files."""
    return recommend_movies(
        spark, inputs.delivery(data_dir), new_scratch_path(spark, "recommended")
    ).rows


def refresh_co_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating history into a store, merge the delivery, and return the pairs whose count increased."""
    store = inputs.create_store(spark, "co-likes")
    with store.commit():
        merge_likes(store, inputs.rating_history(spark, data_dir))
    with store.commit():
        return merge_likes(store, inputs.delivered_ratings(spark, data_dir))


def rating_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the rating history and return each movie's current mean rating and best partner."""
    history_path = table_path(data_dir, "ratings")
    return deliver_ratings(
        spark, history_path, inputs.delivery(data_dir), new_scratch_path(spark, "store")
    )


def _load_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_likes.filter_likes(inputs.rating_history(spark, data_dir))
