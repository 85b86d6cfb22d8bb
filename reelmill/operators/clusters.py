"""Assign points to centres and evaluate the clusters. Points are stored in the array column ``x``."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelmill.functions.geometry import squared_distance_to_centre, nearest_centre
from reelmill.functions.sqltext import typed_literal
from reelmill.operators.ordering import top_per_group
from reelmill.workspace import collect_if_small, materialize_summary

# Default limit on the number of centres or class labels, checked up front because they are sent to every task.
MAX_CLUSTERS = 10_000


def assign_nearest(
    points: DataFrame,
    centres: np.ndarray,
    cluster_ids: Sequence[int] | None = None,
    features_col: str = "x",
) -> DataFrame:
    """Add the nearest centre's ``cluster`` and squared Euclidean distance ``dist2``, without a shuffle.

    Ties go to the first centre. Clusters are numbered from 0 unless ``cluster_ids`` is given. Returns no rows
    if ``centres`` is empty.
    """
    with_nearest = points.withColumn(
        "_nearest", nearest_centre(features_col, _centres_or_origin(centres))
    )
    cluster_sql = (
        "_nearest.position"
        if cluster_ids is None
        else f"get({_int_array_sql(cluster_ids)}, _nearest.position)"
    )
    assigned = with_nearest.withColumns(
        {"cluster": F.expr(cluster_sql), "dist2": F.col("_nearest.dist2")}
    )
    return assigned.drop("_nearest").filter(F.lit(len(centres) > 0))


def cluster_means(
    points: DataFrame, cluster_col: str, dimensions: int, *extra_aggs: Column
) -> DataFrame:
    """Compute each cluster's size ``n`` and centroid ``mean`` from a batch or streaming DataFrame."""
    mean = F.expr(
        f"array({', '.join(f'avg(x[{j}])' for j in range(dimensions))}) AS mean"
    )
    return points.groupBy(cluster_col).agg(F.count("*").alias("n"), mean, *extra_aggs)


def class_centres(
    points: DataFrame, label_col: str, dimensions: int, max_clusters: int = MAX_CLUSTERS
) -> tuple[list[int], np.ndarray]:
    """Return the non-null class labels in ascending order, and their centroids."""
    classes = _collect_clusters(
        cluster_means(points.dropna(subset=label_col), label_col, dimensions),
        label_col,
        max_clusters,
    )
    return [row[label_col] for row in classes], np.array(
        [row.mean for row in classes]
    ).reshape(-1, dimensions)


def class_counts(assigned: DataFrame) -> DataFrame:
    """Count points (``n``) per ``cluster`` and non-null ``truth``, materialized for reuse across reports."""
    counts = (
        assigned.dropna(subset="truth")
        .groupBy("cluster", "truth")
        .agg(F.count("*").alias("n"))
    )
    return materialize_summary(counts, "class-counts")


def majority_classes(
    counts: DataFrame, max_clusters: int = MAX_CLUSTERS
) -> dict[int, int]:
    """Return each cluster's most frequent class from :func:`class_counts` output; ties go to the lowest class."""
    top_classes = top_per_group(counts, ["cluster"], [F.desc("n"), "truth"], 1)
    return {
        row.cluster: row.truth
        for row in _collect_clusters(top_classes, "cluster", max_clusters)
    }


def map_clusters_to_classes(
    assigned: DataFrame, class_map: Mapping[int, int]
) -> DataFrame:
    """Add ``aligned``, the class of the row's cluster in ``class_map``, or null if the cluster is unmapped."""
    lookup = f"map_from_arrays({_int_array_sql(list(class_map))}, {_int_array_sql(list(class_map.values()))})"
    return assigned.withColumn("aligned", F.expr(f"try_element_at({lookup}, cluster)"))


def confusion_matrix(counts: DataFrame, max_clusters: int = MAX_CLUSTERS) -> DataFrame:
    """Count points (``n``) per ``predicted`` and true class, where each cluster predicts its majority class."""
    classes = [
        row.truth
        for row in _collect_clusters(
            counts.select("truth").distinct(), "truth", max_clusters
        )
    ]
    predicted = map_clusters_to_classes(
        counts, majority_classes(counts, max_clusters)
    ).withColumnRenamed("aligned", "predicted")
    cells = predicted.groupBy("predicted", "truth").agg(F.sum("n").alias("n"))
    return fill_missing_cells(cells, "predicted", classes, "truth")


def fill_missing_cells(
    cells: DataFrame, row_key: str, row_values: Sequence[int], column_key: str
) -> DataFrame:
    """Zero-fill a table of counts ``n`` so that each ``column_key`` value has a cell for each of ``row_values``."""
    count_maps = cells.groupBy(column_key).agg(
        F.map_from_entries(F.collect_list(F.struct(row_key, "n"))).alias("known")
    )
    exploded = count_maps.withColumn(
        row_key, F.expr(f"explode({_int_array_sql(row_values)})")
    )
    return exploded.select(
        row_key,
        column_key,
        F.nvl(F.try_element_at("known", row_key), F.lit(0)).alias("n"),
    )


def compare_clusterings(
    df: DataFrame, first_col: str, second_col: str, k: int
) -> DataFrame:
    """Cross-tabulate two ``k``-way clusterings: ``n`` per cell, and its ``share`` of the ``first_col`` cluster."""
    zeros = df.sparkSession.range(0, k * k, numPartitions=1).selectExpr(
        f"int(id DIV {k})", f"int(id % {k})", "0L"
    )
    padded = df.select(first_col, second_col, F.lit(1).cast("bigint").alias("n")).union(
        zeros
    )
    cells = padded.groupBy(first_col, second_col).agg(F.sum("n").alias("n"))
    share = F.try_divide("n", F.sum("n").over(Window.partitionBy(first_col)))
    return cells.withColumn("share", F.nvl(share, F.lit(0.0)))


def silhouette_and_cost(
    points: DataFrame,
    cluster_col: str,
    dimensions: int,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Compute ``n``, ``cost`` and mean ``silhouette`` per ``cluster``, plus the ``overall`` silhouette.

    ``cost`` is the within-cluster sum of squares. A point's mean squared distance to a cluster's members equals
    its squared distance to their centroid plus their variance, so the exact silhouette needs only two passes
    and no pairwise distances.
    """
    points = points.dropna(subset=cluster_col).select(
        F.col(cluster_col).alias("cluster"), "x"
    )
    variance = F.expr(" + ".join(f"var_pop(x[{j}])" for j in range(dimensions))).alias(
        "variance"
    )
    min_coords = F.expr(
        f"array({', '.join(f'min(x[{j}])' for j in range(dimensions))}) AS lowest"
    )
    stats = _collect_clusters(
        cluster_means(points, "cluster", dimensions, variance, min_coords),
        "cluster",
        max_clusters,
    )
    # Use the minimum for zero-variance clusters: rounding error in the mean would give non-zero distances.
    means = np.array(
        [row.mean if row.variance else row.lowest for row in stats]
    ).reshape(-1, dimensions)
    variances = [row.variance for row in stats] or [0.0]
    sizes = [row.n for row in stats]
    index_sql = f"int(nvl(array_position({_int_array_sql([row.cluster for row in stats])}, cluster), 0)) - 1"
    nearest_other = nearest_centre(
        "x", _centres_or_origin(means), np.array(variances), but="place"
    )
    distances = points.withColumn("place", F.expr(index_sql)).select(
        "cluster",
        F.get(typed_literal(sizes, "ARRAY<BIGINT>"), "place").alias("size"),
        (
            squared_distance_to_centre("x", means, "place")
            + F.get(typed_literal(variances, "ARRAY<DOUBLE>"), "place")
        ).alias("own"),
        F.when(F.lit(len(stats) > 1), nearest_other["dist2"]).alias("b"),
    )
    scored = distances.selectExpr(
        "*", "try_divide(own * size, size - 1) AS a"
    ).selectExpr(
        "cluster",
        "own",
        "IF(b IS NULL, NULL, nvl(try_divide(b - a, greatest(a, b)), 0)) AS silhouette",
    )
    summary = scored.groupBy("cluster").agg(
        F.count("*").alias("n"),
        (F.sum("own") / 2).alias("cost"),
        F.avg("silhouette").alias("silhouette"),
    )
    return summary.selectExpr(
        "*", "sum(n * silhouette) OVER () / sum(n) OVER () AS overall"
    )


def _centres_or_origin(centres: np.ndarray) -> np.ndarray:
    """Fall back to the origin if ``centres`` is empty; expressions need a centre even if never evaluated."""
    return centres if len(centres) else np.zeros((1, centres.shape[1]))


def _collect_clusters(
    per_cluster: DataFrame, cluster_col: str, limit: int
) -> list[Row]:
    rows = collect_if_small(per_cluster, limit)
    if rows is None:
        raise ValueError(
            f"{cluster_col} has too many values to be cluster or class names; max_clusters is {limit}"
        )
    return sorted(rows, key=lambda row: row[cluster_col])


def _int_array_sql(values: Sequence[int]) -> str:
    return (
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS ARRAY<INT>)"
    )
