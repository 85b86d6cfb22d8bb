"""Data profiling: tabular equivalents of exploratory charts, computed over the full dataset."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.sqltext import double, name, string
from reelmill.operators.moments import compute_moments
from reelmill.operators.ordering import number_rows
from reelmill.operators.quantiles import quantiles
from reelmill.workspace import create_local_df


def class_distribution(df: DataFrame, label_column: str = "label") -> DataFrame:
    """Return each class's row count ``n``, the overall ``total``, and ``pct`` rounded half up to two decimals."""
    counts = df.groupBy(label_column).agg(F.count("*").alias("n"))
    with_total = counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return with_total.selectExpr(
        "*", "((20000 * n + total) DIV (2 * total)) / 100 AS pct"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over ``n`` rows; null if either column is constant."""
    moments = compute_moments(df, columns)
    matrix = moments.correlation
    pairs = [
        (
            columns[i],
            columns[j],
            moments.n,
            None if math.isnan(matrix[i, j]) else matrix[i, j],
        )
        for i, j in itertools.combinations(range(len(columns)), 2)
    ]
    return create_local_df(
        df.sparkSession,
        pairs,
        "col_x STRING, col_y STRING, n BIGINT, correlation DOUBLE",
    )


def pair_histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width 2D histogram for each column pair, returning only the non-empty cells.

    Bins are numbered from 1, and a column paired with itself gives its 1D histogram.
    """
    min_max = df.selectExpr(
        *(f"array(min({c}), max({c}))" for c in map(name, columns))
    ).first()

    def build_bin_sql(column: str, low: float | None, high: float | None) -> str:
        if low == high:
            return "0"
        return f"int(least(floor({bins} * ({name(column)} - {double(low)}) / {double(high - low)}), {bins - 1}))"

    binned = df.selectExpr(
        *(f"{build_bin_sql(c, *min_max[i])} AS b{i}" for i, c in enumerate(columns))
    )
    # Encode each cell as one integer to keep the grouping key cheap, as it is looked up once per row and column pair.
    n_columns = len(columns)
    cells_per_pair = bins * bins
    pairs = itertools.combinations_with_replacement(range(n_columns), 2)
    cells_sql = ", ".join(
        f"{(i * n_columns + j) * cells_per_pair} + b{i} * {bins} + b{j}"
        for i, j in pairs
    )
    names_sql = f"array({', '.join(map(string, columns))})"
    counts = (
        binned.selectExpr(f"explode(array({cells_sql})) AS cell")
        .groupBy("cell")
        .count()
    )
    return counts.selectExpr(
        f"{names_sql}[int(cell DIV {cells_per_pair * n_columns})] AS col_x",
        f"{names_sql}[int(cell DIV {cells_per_pair}) % {n_columns}] AS col_y",
        f"int(cell DIV {bins}) % {bins} + 1 AS bin_x",
        f"cell % {bins} + 1 AS bin_y",
        "count AS n",
    )


def approximate_deciles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's nine deciles from mergeable sketches, each within ``rank_error`` of its true rank."""
    deciles = quantiles(df, columns, [10], accuracy=math.ceil(4 / rank_error))
    return deciles.selectExpr("feature", "cut AS decile", "value")


def prediction_profile(predictions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot each feature's ``value`` alongside ``label`` and ``prediction``; ``seq`` numbers the ids by label."""
    numbered = number_rows(
        predictions.select("id", "label", "prediction", *features),
        ["label", "id"],
        "seq",
    )
    unpivoted = numbered.unpivot(
        ["id", "seq", "label", "prediction"], list(features), "feature", "value"
    )
    return unpivoted.select("id", "feature", "seq", "value", "label", "prediction")


def explode_coordinates(points: DataFrame, column: str = "x") -> DataFrame:
    """Explode an array column into one row per element, with its 1-based position ``dim`` and its ``value``."""
    exploded = points.select("*", F.posexplode(column).alias("dim", "value")).drop(
        column
    )
    return exploded.withColumn("dim", F.col("dim") + 1)
