"""Model input preprocessing: cleaning, sampling, splitting, encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs.regression import quarantine_outliers
from reelmill.learning.categories import CategoryCodes
from reelmill.learning.scaling import Scaler
from reelmill.operators import cleaning, outliers, sampling
from reelmill.operators.profiles import explode_coordinates
from reelmill.plans import inputs
from reelmill.sources.tables import CATEGORIES, MEASURES, ROW_ID, TARGET, load
from reelmill.workspace import new_scratch_path


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labelled numeric rows with a null or NaN feature or target."""
    return cleaning.drop_incomplete(
        load(spark, data_dir, "regress_train"), [*MEASURES, TARGET]
    )


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical training examples with an ``id`` column and an integer ``label``."""
    return inputs.categorical_examples(spark, data_dir)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a category index for each feature, ordered by descending frequency."""
    encoder = CategoryCodes.fit(
        inputs.categorical_examples(spark, data_dir), CATEGORIES
    )
    encoder.save(new_scratch_path(spark, "category-codes"))
    return encoder.table


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unlabelled categorical rows using the index fitted on the labelled rows."""
    encoder = CategoryCodes.fit(
        inputs.categorical_examples(spark, data_dir), CATEGORIES
    )
    return encoder.encode(load(spark, data_dir, "class_predict")).selectExpr(
        f"{ROW_ID} AS id", *encoder.outputs
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the complete unlabelled numeric rows using a scaler fitted on the labelled rows."""
    scaler = Scaler.fit(inputs.measures(spark, data_dir), MEASURES)
    df = cleaning.filter_finite_rows(load(spark, data_dir, "regress_predict"), MEASURES)
    output_columns = [f"s{position}" for position in range(1, len(MEASURES) + 1)]
    return scaler.transform(df, output_columns).selectExpr(
        f"{ROW_ID} AS id", *output_columns
    )


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the categorical rows 80/20 and assign each training row to one of five folds."""
    df = load(spark, data_dir, "class_train").selectExpr(f"{ROW_ID} AS id")
    split_df = sampling.with_fold(sampling.with_split(df, "id"), "id", 5)
    return split_df.withColumn(
        "fold", F.when(F.col("subset") == sampling.TRAIN, F.col("fold"))
    )


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 80% sample of the complete numeric rows."""
    return sampling.sample_fraction(inputs.measures(spark, data_dir), ROW_ID, 0.8)


def sample_start_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample seven points as initial k-means centres, with one row per coordinate."""
    sampled_points = sampling.sample_exactly(
        inputs.points(spark, data_dir), "point_id", 7
    )
    return explode_coordinates(sampled_points).selectExpr(
        "draw - 1 AS cluster", "dim", "point_id", "value"
    )


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and five-sigma bounds."""
    return outliers.sigma_bounds(inputs.measures(spark, data_dir), MEASURES)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features outside their five-sigma bounds in each complete numeric row."""
    df = inputs.numeric_examples(spark, data_dir)
    return outliers.flag_outliers(df, outliers.fit_bounds(df, MEASURES)).drop(
        *MEASURES, "label"
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training table of inliers, quarantining five-sigma outliers in a separate table."""
    store = inputs.create_store(spark, "training")
    quarantine_outliers(store, load(spark, data_dir, "regress_train"))
    return store.read("inliers")


def class_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates more than five standard deviations from the mean for their class and dimension."""
    coordinates = explode_coordinates(
        inputs.points(spark, data_dir).dropna(subset="truth")
    )
    outliers_df = outliers.find_group_outliers(coordinates, "value", ["truth", "dim"])
    return outliers_df.select("point_id", "dim", "truth", "value", "z")
