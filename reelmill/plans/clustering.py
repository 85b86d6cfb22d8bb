"""Individual k-means steps on the labelled points, and k-means with restarts on the unlabelled rows."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs import clustering as jobs
from reelmill.learning.kmeans import lloyd
from reelmill.learning.kmeans.point_set import PointSet, point_set
from reelmill.learning.kmeans.restarts import fit_kmeans, sweep_cluster_counts
from reelmill.learning.scaling import Scaler, as_point
from reelmill.operators import clusters
from reelmill.plans import inputs
from reelmill.sources.journal import Journal
from reelmill.sources.tables import MEASURES, POINT_DIMENSIONS, ROW_ID, table_path
from reelmill.workspace import run_concurrently, new_scratch_path

log = logging.getLogger(__name__)

POINT_CLUSTERS = 7
ROW_CLUSTERS = 5


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the class with the nearest centroid."""
    df = inputs.points(spark, data_dir)
    classes, centres = clusters.class_centres(df, "truth", POINT_DIMENSIONS)
    return clusters.assign_nearest(df, centres, classes).select(
        "point_id", "cluster", "dist2"
    )


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means step from the seven lowest-id points and return the mean and log-weighted updates."""
    df = inputs.points(spark, data_dir)
    step = lloyd.evaluate_once(
        df, lloyd.init_centres_by_id(df, "point_id", POINT_CLUSTERS, POINT_DIMENSIONS)
    )
    weighted_centres = step.updated("log_weighted")
    return lloyd.create_centres_df(
        spark, n=step.sizes, mean_value=step.means, log_weighted=weighted_centres
    )


def lloyd_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster centres and sizes after 100 iterations from the seven lowest-id points, saving progress."""
    with _points_and_start(spark, data_dir) as (points, initial_centres):
        centres = lloyd.run_lloyd(
            points,
            initial_centres,
            progress=Journal(spark, new_scratch_path(spark, "centres")),
        )
        return lloyd.create_centres_df(
            spark, value=centres, n=lloyd.evaluate(points, centres).sizes
        )


def kmeans_cost_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and number of reassigned points after each iteration of Lloyd's algorithm."""
    with _points_and_start(spark, data_dir) as (points, initial_centres):
        return lloyd.compute_convergence_history(points, initial_centres)


def align_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's final k-means cluster and that cluster's majority class."""
    assignments = _clustered_points(spark, data_dir)
    classes = clusters.majority_classes(clusters.class_counts(assignments))
    return clusters.map_clusters_to_classes(assignments, classes).select(
        "point_id", "cluster", "truth", "aligned"
    )


def cluster_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of cluster majority classes against ground-truth classes."""
    return clusters.confusion_matrix(
        clusters.class_counts(_clustered_points(spark, data_dir))
    )


def silhouette_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score and cost, treating the ground-truth classes as clusters."""
    return clusters.silhouette_and_cost(
        inputs.points(spark, data_dir), "truth", POINT_DIMENSIONS
    )


def approx_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate seven centres from a sketch and one iteration, with exact cluster sizes and costs."""
    df = inputs.points(spark, data_dir)
    model = fit_kmeans(
        df, "point_id", F.col("x"), POINT_DIMENSIONS, POINT_CLUSTERS, max_iterations=1
    )
    return lloyd.create_centres_df(
        spark, value=model.centres, n=model.sizes, cost=model.costs
    )


def point_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the uploaded point files with random initialisation and return true class counts per cluster."""
    return jobs.cluster_point_files(
        spark, table_path(data_dir, "upload_lines"), POINT_CLUSTERS
    ).table


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save five centres on unscaled features, and return each row's cluster and squared distance."""
    df = inputs.unlabelled_measures(spark, data_dir).withColumn("x", as_point(MEASURES))
    model = fit_kmeans(df, ROW_ID, F.col("x"), len(MEASURES), ROW_CLUSTERS)
    output_dir = new_scratch_path(spark, "centres")
    Journal(spark, output_dir).append(
        {"centres": model.centres.tolist(), "cost": model.cost}
    )
    log.info(
        "centres %s have cost %s, and are stored in %s",
        model.centres.tolist(),
        model.cost,
        output_dir,
    )
    return clusters.assign_nearest(df, model.centres).selectExpr(
        f"{ROW_ID} AS id", "cluster", "dist2"
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elbow and silhouette curves for k = 2 to 26, with ten fits per k, on raw and scaled features."""
    df = inputs.unlabelled_measures(spark, data_dir)
    feature_vectors = _build_feature_vectors(df)

    def compute_curves(feature_set: str) -> DataFrame:
        metrics = sweep_cluster_counts(
            df, ROW_ID, feature_vectors[feature_set], len(MEASURES)
        )
        return metrics.select(F.lit(feature_set).alias("features"), "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, compute_curves, feature_vectors)
    )


def cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the k = 5 clusterings of raw and scaled features."""
    df = inputs.unlabelled_measures(spark, data_dir)
    feature_vectors = _build_feature_vectors(df)
    models = run_concurrently(
        spark,
        lambda vector: fit_kmeans(df, ROW_ID, vector, len(MEASURES), ROW_CLUSTERS),
        feature_vectors.values(),
    )
    assignments = df
    for (feature_set, vector), model in zip(feature_vectors.items(), models):
        assignments = clusters.assign_nearest(
            assignments.withColumn("x", vector), model.centres
        )
        assignments = assignments.withColumnRenamed("cluster", f"cluster_{feature_set}")
    return clusters.compare_clusterings(
        assignments, "cluster_raw", "cluster_scaled", ROW_CLUSTERS
    )


def clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job on the unlabelled rows and read back its letter-coded cluster labels."""
    return jobs.cluster_table(
        spark, table_path(data_dir, "cluster_rows"), new_scratch_path(spark, "letters")
    ).letters


def cluster_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k for the unlabelled rows by silhouette score and read back the letter-coded cluster labels."""
    return jobs.select_clusters(
        spark, table_path(data_dir, "cluster_rows"), new_scratch_path(spark, "letters")
    ).letters


def cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rated movies into five clusters based on their ratings."""
    return jobs.cluster_movies(inputs.rating_history(spark, data_dir))


@contextmanager
def _points_and_start(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[PointSet, np.ndarray]]:
    df = inputs.points(spark, data_dir)
    with point_set(
        df, "point_id", F.col("x"), POINT_DIMENSIONS, POINT_CLUSTERS
    ) as points:
        yield points, lloyd.init_centres_by_id(
            df, "point_id", POINT_CLUSTERS, POINT_DIMENSIONS
        )


def _clustered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    with _points_and_start(spark, data_dir) as (points, initial_centres):
        return clusters.assign_nearest(
            inputs.points(spark, data_dir), lloyd.run_lloyd(points, initial_centres)
        )


def _build_feature_vectors(df: DataFrame) -> dict[str, Column]:
    return {"raw": as_point(MEASURES), "scaled": Scaler.fit(df, MEASURES).point()}
