"""Backfill each streaming job from a stored table and return its output once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.learning.kmeans.lloyd import init_centres_by_id
from reelmill.operators.cleaning import filter_complete_points
from reelmill.operators.rankings import with_titles
from reelmill.plans import inputs
from reelmill.plans.clustering import POINT_CLUSTERS
from reelmill.sources.store import TableStore
from reelmill.sources.tables import POINT_DIMENSIONS, SCHEMAS, load, table_path
from reelmill.streaming import monitoring, online_kmeans, ratings, scoring
from reelmill.streaming.feeds import backfill
from reelmill.streaming.sinks import await_all
from reelmill.workspace import new_scratch_path


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw rating lines into a typed, deduplicated table."""
    root = new_scratch_path(spark, "ingestion")
    await_all(
        ratings.ingest_ratings(
            _read_table_stream(spark, data_dir, "rating_lines"), root
        )
    )
    return spark.read.schema(SCHEMAS["ratings"]).parquet(f"{root}/ratings")


def stream_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's three scores and latest rating timestamp, updated per micro-batch."""
    root = new_scratch_path(spark, "scores")
    ratings.maintain_scores(
        _read_table_stream(spark, data_dir, "ratings"), root
    ).awaitTermination()
    return TableStore(spark, root).read("scores")


def stream_monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies per month, updated for late-arriving ratings."""
    root = new_scratch_path(spark, "charts")
    ratings.maintain_monthly_charts(
        _read_table_stream(spark, data_dir, "ratings"), root
    ).awaitTermination()
    charts = with_titles(
        TableStore(spark, root).read("charts"), load(spark, data_dir, "movies")
    )
    return charts.select("month", "rank", "movie_id", "title", "n", "score")


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's best partner, updated per micro-batch."""
    root = new_scratch_path(spark, "partners")
    ratings.maintain_partners(
        _read_table_stream(spark, data_dir, "ratings"), root
    ).awaitTermination()
    return TableStore(spark, root).read("partners")


def stream_class_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a stream of categorical rows with a saved decision tree."""
    root = new_scratch_path(spark, "classes")
    input_stream = _read_table_stream(spark, data_dir, "class_predict")
    scoring.score_classes(
        inputs.categorical_examples(spark, data_dir), input_stream, root
    ).awaitTermination()
    return spark.read.schema(scoring.CLASS_PREDICTION_SCHEMA).parquet(
        f"{root}/predictions"
    )


def stream_regression_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of numeric rows with a saved linear model, returning predictions and warnings."""
    root = new_scratch_path(spark, "values")
    input_stream = _read_table_stream(spark, data_dir, "regress_predict")
    scoring.score_values(
        inputs.numeric_examples(spark, data_dir), input_stream, root
    ).awaitTermination()
    return spark.read.schema(scoring.VALUE_PREDICTION_SCHEMA).parquet(
        f"{root}/predictions"
    )


def stream_classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's running confusion matrix and F0.2 from a log that may contain duplicates."""
    root = new_scratch_path(spark, "quality")
    monitoring.monitor_classifiers(
        _read_table_stream(spark, data_dir, "classifier_log"), root
    ).awaitTermination()
    return TableStore(spark, root).read("quality")


def stream_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cluster size, cost and drift over a stream, using the seven lowest-id points as fixed centres."""
    root = new_scratch_path(spark, "drift")
    centres = init_centres_by_id(
        inputs.points(spark, data_dir), "point_id", POINT_CLUSTERS, POINT_DIMENSIONS
    )
    monitoring.monitor_clusters(
        _read_points_stream(spark, data_dir), centres, root
    ).awaitTermination()
    return TableStore(spark, root).read("drift")


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seven cluster centres with online k-means, without revisiting earlier micro-batches."""
    root = new_scratch_path(spark, "centres")
    points = _read_points_stream(spark, data_dir)
    online_kmeans.learn_centres(
        points, "point_id", POINT_DIMENSIONS, root, POINT_CLUSTERS
    ).awaitTermination()
    return online_kmeans.current_centres(TableStore(spark, root), POINT_DIMENSIONS)


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return backfill(spark, table_path(data_dir, table), SCHEMAS[table])


def _read_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_points(
        _read_table_stream(spark, data_dir, "points"), POINT_DIMENSIONS
    )
