"""Exploratory data analysis: previews, distributions and correlations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import digits, profiles
from reelmill.operators.ordering import top_rows
from reelmill.plans import inputs
from reelmill.sources.tables import MEASURES, TARGET, load


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest ratings, including invalid ones, without a full sort."""
    ratings = load(spark, data_dir, "ratings")
    sort_keys = [
        F.asc_nulls_last(column)
        for column in ("rated_at", "user_id", "movie_id", "rating")
    ]
    return top_rows(ratings, sort_keys, 10, "seq").select("seq", *ratings.columns)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the two classes among the valid labelled rows."""
    return profiles.class_distribution(inputs.categorical_examples(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric columns, including the target."""
    return profiles.correlations(inputs.measures(spark, data_dir), [*MEASURES, TARGET])


def pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10x10 histogram for each pair of numeric columns, in place of a scatter matrix."""
    return profiles.pair_histograms(
        inputs.measures(spark, data_dir), [*MEASURES, TARGET]
    )


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles for each numeric column."""
    return profiles.approximate_deciles(
        inputs.measures(spark, data_dir), [*MEASURES, TARGET]
    )


def cube_digits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum and digit counts of the first ``n`` cubes, for n = 3,000 and n = the rating count."""
    sizes = sorted({3000, load(spark, data_dir, "ratings").count()} - {0})
    digit_profiles = [
        digits.digit_profile(digits.generate_powers(spark, n), "value").selectExpr(
            f"{n}L AS n", "digit", "n_last", "n_all", "total AS cube_sum"
        )
        for n in sizes
    ]
    return reduce(DataFrame.union, digit_profiles)
