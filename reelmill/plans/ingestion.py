"""Validate, ingest and merge the delivered and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs import merge
from reelmill.jobs.ingest import ingest
from reelmill.operators.profiles import explode_coordinates
from reelmill.plans import inputs
from reelmill.sources import formats
from reelmill.sources.tables import load


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, header and malformed lines per file to validate the delivery before ingestion."""
    return formats.audit(formats.parse_ratings(load(spark, data_dir, "rating_lines")))


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered ratings into a typed table, quarantining malformed lines."""
    return _ingest_and_read("ratings", load(spark, data_dir, "rating_lines"))


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded catalogue lines; quoted titles may contain commas and quotes."""
    return _ingest_and_read(
        "movies", inputs.load_upload_lines(spark, data_dir, "movies")
    )


def ingest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded points of any dimensionality and explode them to one row per coordinate."""
    points = _ingest_and_read(
        "points", inputs.load_upload_lines(spark, data_dir, "points")
    ).withColumn("width", F.size("x"))
    return explode_coordinates(points).select(
        "line_id", "dim", "value", "width", "truth"
    )


def ingest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded numeric rows; unparseable numbers become null."""
    return _ingest_and_read(
        "measures", inputs.load_upload_lines(spark, data_dir, "measures")
    )


def ingest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded categorical rows with an optional integer label."""
    return _ingest_and_read(
        "categories", inputs.load_upload_lines(spark, data_dir, "categories")
    )


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the stored ratings and return the latest rating per user and movie."""
    store = inputs.create_store(spark, "ratings")
    merge.init_ratings_table(store, inputs.rating_history(spark, data_dir))
    merge.merge_ratings(store, inputs.delivered_ratings(spark, data_dir))
    return store.read(merge.CURRENT_RATINGS)


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded movies and return the catalogue with each movie's merge action."""
    store = inputs.create_store(spark, "catalogue")
    merge.init_catalogue_table(store, load(spark, data_dir, "movies"))
    updates = formats.parse_movies(inputs.load_upload_lines(spark, data_dir, "movies"))
    merge.merge_catalogue(store, formats.valid_rows(updates))
    return store.read("movies")


def _ingest_and_read(kind: str, lines: DataFrame) -> DataFrame:
    store = inputs.create_store(lines.sparkSession, kind)
    ingest(store, kind, lines)
    return store.read(kind)
