"""Two-stage approximate quantiles, so that no single task has to merge every sketch.

Input partitions are grouped into buckets. Each bucket's sketches of a column are merged independently and reduced to
evenly spaced quantiles, each representing an equal share of its rows. The final stage merges only this bounded set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.sqltext import name

TEAMS = 256


def quantiles(
    rows: DataFrame, columns: Sequence[str], parts: Sequence[int], accuracy: int
) -> DataFrame:
    """Return equal-frequency cut points as ``(feature, parts, cut, value)``, per column and bin count in ``parts``.

    Cuts are numbered from 1, and each value occurs in its column. Nulls are ignored, so an all-null column yields
    no rows. Each of the two stages has a relative rank error of at most ``1 / accuracy``.
    """
    unpivoted = rows.selectExpr(
        *(f"double({c}) AS {c}" for c in map(name, columns))
    ).unpivot([], None, "feature", "value")
    # percentile_approx requires constant percentages, and one string parses much faster than thousands of literals.
    percentages = F.split(
        F.lit(",".join(str(step / accuracy) for step in range(1, accuracy + 1))), ","
    ).cast("array<double>")
    buckets = unpivoted.withColumn("team", F.spark_partition_id() % TEAMS).groupBy(
        "feature", "team"
    )
    summaries = buckets.agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", percentages, accuracy).alias("values"),
    )

    # Weight each value by its bucket's row count; cut points fall where the running weight crosses a quantile boundary.
    feature_window = Window.partitionBy("feature")
    running_window = feature_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    weighted = summaries.select(
        "feature", F.col("n").cast("decimal(19)"), F.explode("values").alias("value")
    )
    return (
        weighted.withColumns(
            {
                "reached": F.sum("n").over(running_window),
                "total": F.sum("n").over(feature_window),
            }
        )
        .withColumn("parts", F.explode(F.lit(sorted(set(parts)))))
        .withColumn("low", F.expr("(reached - n) * parts DIV total + 1"))
        .withColumn("high", F.expr("least(reached * parts DIV total, parts - 1)"))
        .filter("low <= high")
        .selectExpr(
            "feature", "parts", "explode(sequence(int(low), int(high))) AS cut", "value"
        )
    )
