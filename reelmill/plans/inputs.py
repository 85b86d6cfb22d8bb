"""Shared query inputs: loaders for the valid rows of the standard tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.jobs import classification, regression
from reelmill.operators.cleaning import filter_complete_points, filter_finite_rows
from reelmill.operators.rankings import filter_valid_ratings
from reelmill.sources.formats import read_ratings
from reelmill.sources.lines import read_lines
from reelmill.sources.store import TableStore
from reelmill.sources.tables import MEASURES, POINT_DIMENSIONS, TARGET, load, table_path
from reelmill.workspace import new_scratch_path


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored ratings with non-null user and movie ids and a finite rating."""
    return filter_valid_ratings(load(spark, data_dir, "ratings"))


def delivery(data_dir: str) -> str:
    """Return the path to the archived lines of the delivered ratings CSV files."""
    return table_path(data_dir, "rating_lines")


def delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ratings from the delivered CSV files."""
    return read_ratings(spark, delivery(data_dir))


def load_upload_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the archived lines of uploaded files of the given ``kind``."""
    return read_lines(spark, table_path(data_dir, "upload_lines"), kind)


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load points with ten finite coordinates."""
    return filter_complete_points(load(spark, data_dir, "points"), POINT_DIMENSIONS)


def unlabelled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clustering input rows whose features are all finite."""
    return filter_finite_rows(load(spark, data_dir, "cluster_rows"), MEASURES)


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled numeric rows with finite features and target, keeping the source column names."""
    return filter_finite_rows(
        load(spark, data_dir, "regress_train"), [*MEASURES, TARGET]
    )


def numeric_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as :func:`measures`, with ``id``, feature and ``label`` columns."""
    return regression.usable_examples(load(spark, data_dir, "regress_train"))


def categorical_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete categorical rows of class 0 or 1, with ``id``, feature and ``label`` columns."""
    return classification.filter_valid_examples(load(spark, data_dir, "class_train"))


def create_store(spark: SparkSession, name: str) -> TableStore:
    """Create an empty store in the shared scratch directory for a query that writes tables."""
    return TableStore(spark, new_scratch_path(spark, name))
