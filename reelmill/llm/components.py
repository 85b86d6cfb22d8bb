"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.workspace import materialize, broadcast_if_small


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    Each input edge ``(node, root)`` must have ``root < node``. The iteration count is logarithmic in component size,
    and each iteration is materialized to shared storage. Neighbours are aggregated to their minimum, never collected.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        # The root of a large component is a hot key, which Spark can't split in a join fed by an aggregation.
        min_roots = materialize(
            _min_root_per_node(edges).withColumnRenamed("node", "root"),
            "lowest-neighbours",
        )
        large_star = edges.join(broadcast_if_small(min_roots), "root", "left")
        large_star = large_star.select(
            "node", F.coalesce("lowest", "root").alias("root")
        ).repartition("node")
        relinked_node = F.when(
            F.col("root") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("root"))
        small_star = large_star.join(_min_root_per_node(large_star), "node").select(
            relinked_node.alias("node"), F.col("lowest").alias("root")
        )
        edges = materialize(small_star.distinct(), "links")
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, roots, is_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
