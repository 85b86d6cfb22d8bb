"""Cluster point files, numeric tables and movies."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.functions.geometry import cluster_letter
from reelmill.learning.kmeans.lloyd import (
    ITERATIONS,
    Clustering,
    create_centres_df,
    run_lloyd,
)
from reelmill.learning.kmeans.point_set import point_set
from reelmill.learning.kmeans.restarts import fit_kmeans, sweep_cluster_counts
from reelmill.learning.scaling import Scaler
from reelmill.operators import clusters
from reelmill.operators.cleaning import filter_finite_rows
from reelmill.operators.co_likes import LIKE_THRESHOLD
from reelmill.operators.rankings import rating_totals
from reelmill.operators.sampling import sample_exactly
from reelmill.sources import formats
from reelmill.sources.lines import read_lines
from reelmill.sources.outputs import write_predictions
from reelmill.sources.tables import (
    CLUSTER_SCHEMA,
    MEASURES,
    POINT_DIMENSIONS,
    ROW_ID,
    read_feature_table,
)
from reelmill.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PointClusteringReport:
    """The cluster-by-class contingency ``table``, the final ``centres``, and the input line counts."""

    table: DataFrame
    centres: DataFrame
    lines: dict[str, int]


@dataclass(frozen=True)
class ClusteringReport:
    """The cluster assignments (``letters``), the ``clustering`` of scaled features, and the incomplete row count."""

    letters: DataFrame
    clustering: Clustering
    incomplete_rows: int


@dataclass(frozen=True)
class ClusterSelection:
    """The cluster assignments (``letters``) with the selected ``k`` and ``silhouette``, and metric ``curves`` by k."""

    letters: DataFrame
    curves: DataFrame


def cluster_point_files(
    spark: SparkSession,
    location: str,
    k: int = 7,
    iterations: int = ITERATIONS,
    seed: int = DEFAULT_SEED,
    dimensions: int = POINT_DIMENSIONS,
) -> PointClusteringReport:
    """Run k-means on tab-separated points, initialized from ``k`` random rows, and count true classes per cluster.

    The contingency table has a row per ``cluster`` and ``truth`` with the point count ``n``, the cluster's
    ``start_line_id`` and its majority class, ``aligned``. It is empty if there are fewer than ``k`` points.
    """
    lines_df = read_lines(spark, location, kind="points", in_order=True)
    counter = formats.LineCounter(formats.parse_points(lines_df, dimensions))
    valid_df = materialize(formats.valid_rows(counter.lines), "points")
    line_counts = counter.result()
    log.info("point lines: %s", line_counts)

    initial_rows = sorted(
        sample_exactly(valid_df, "line_id", k, seed)
        .select("draw", "line_id", "x")
        .collect()
    )
    initial_rows = initial_rows if len(initial_rows) == k else []
    with point_set(valid_df, "line_id", F.col("x"), dimensions, k) as points:
        centres = run_lloyd(
            points,
            np.array([row.x for row in initial_rows]).reshape(-1, dimensions),
            iterations,
        )
    log.info("final centres: %s", centres.tolist())

    counts_df = clusters.class_counts(clusters.assign_nearest(valid_df, centres))
    initial_ids = F.lit([row.line_id for row in initial_rows]).cast("array<bigint>")
    contingency_df = clusters.fill_missing_cells(
        counts_df, "cluster", range(k), "truth"
    )
    contingency_df = contingency_df.withColumn(
        "start_line_id", F.get(initial_ids, "cluster")
    )
    contingency_df = clusters.map_clusters_to_classes(
        contingency_df, clusters.majority_classes(counts_df)
    )
    return PointClusteringReport(
        contingency_df, create_centres_df(spark, value=centres), line_counts
    )


def assign_cluster_letters(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, Clustering]:
    """Scale and cluster the features, which must be finite, and label each row with its cluster's ``letter``."""
    if not 1 <= k <= 26:
        raise ValueError("letters can name 1 to 26 clusters")
    df = df.withColumn("x", Scaler.fit(df, features).point())
    model = fit_kmeans(df, id_column, F.col("x"), len(features), k, seed=seed)
    assigned_df = clusters.assign_nearest(df, model.centres).withColumn(
        "letter", cluster_letter(F.col("cluster"))
    )
    return assigned_df.drop("x", "cluster", "dist2"), model


def cluster_table(
    spark: SparkSession,
    location: str,
    output: str,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> ClusteringReport:
    """Cluster numeric rows on scaled features and write ``id,letter`` for each complete row.

    The input is headerless CSV or Parquet with an id and seven numeric features.
    """
    df = read_feature_table(spark, location, CLUSTER_SCHEMA)
    assigned_df, model = assign_cluster_letters(
        filter_finite_rows(df, MEASURES), ROW_ID, MEASURES, k, seed
    )
    incomplete_count = df.count() - int(model.sizes.sum())
    log.info(
        "cluster sizes: %s; rows dropped as incomplete: %d",
        model.sizes.tolist(),
        incomplete_count,
    )
    return ClusteringReport(
        write_predictions(assigned_df, output, ROW_ID, "letter"),
        model,
        incomplete_count,
    )


def select_clusters(
    spark: SparkSession, location: str, output: str, seed: int = DEFAULT_SEED
) -> ClusterSelection:
    """Select the number of clusters, fit k-means, and write ``id,letter`` for each complete row.

    Takes the same input as :func:`cluster_table`. Selects the k from 2 to 26 with the highest mean silhouette over ten
    fits, preferring the lowest k on ties. With fewer than two distinct rows, no k is selected and the output is empty.
    """
    df = filter_finite_rows(
        read_feature_table(spark, location, CLUSTER_SCHEMA), MEASURES
    )
    df = df.withColumn("x", Scaler.fit(df, MEASURES).point())
    dimensions = len(MEASURES)
    curves_df = sweep_cluster_counts(df, ROW_ID, F.col("x"), dimensions, seed=seed)
    best = max(
        sorted(curves_df.collect()), key=lambda row: row.mean_silhouette, default=None
    )
    centres = np.empty((0, dimensions))
    if best:
        centres = fit_kmeans(
            df, ROW_ID, F.col("x"), dimensions, best.k, seed=seed
        ).centres
    assigned_df = clusters.assign_nearest(df, centres).withColumn(
        "letter", cluster_letter(F.col("cluster"))
    )
    silhouette = (
        clusters.silhouette_and_cost(assigned_df, "cluster", dimensions)
        .agg(F.max("overall"))
        .first()[0]
    )
    log.info("%d clusters fit best, with silhouette %s", len(centres), silhouette)
    metrics = {"k": F.lit(len(centres)), "silhouette": F.lit(silhouette).cast("double")}
    return ClusterSelection(
        write_predictions(assigned_df, output, ROW_ID, "letter").withColumns(metrics),
        curves_df,
    )


def cluster_movies(
    ratings_df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster movies by rating count ``n``, ``mean_rating`` and ``like_share``.

    Rating counts span many orders of magnitude, so they are log-transformed.
    """
    totals_df = rating_totals(
        ratings_df, F.count_if(F.col("rating") > LIKE_THRESHOLD).alias("likes")
    )
    features_df = materialize(totals_df, "movie-profiles").selectExpr(
        "movie_id",
        "n",
        "total / n AS mean_rating",
        "likes / n AS like_share",
        "ln(n + 1) AS reach",
    )
    return assign_cluster_letters(
        features_df, "movie_id", ["reach", "mean_rating", "like_share"], k, seed
    )[0].drop("reach")
