"""Exact sums and digit statistics of integers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.numeric import integer_power


def generate_powers(spark: SparkSession, n: int, exponent: int = 3) -> DataFrame:
    """Return the integers 0 to ``n - 1`` raised to ``exponent``, computed exactly, in a ``value`` column."""
    return spark.range(n).select(integer_power(F.col("id"), exponent).alias("value"))


def digit_profile(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute digit frequencies of non-negative integers in one pass, with ten rows per group, one per ``digit``.

    ``n_last`` counts the numbers that end in the digit and ``n_all`` counts all its occurrences. ``total`` is
    the exact sum of the numbers.
    """
    # Pre-aggregate by three-digit chunk so the per-digit string operations run on only a few thousand rows.
    chunk_counts = (
        df.withColumns(
            {
                "_number": F.col(column).cast("decimal(38,0)"),
                "_text": F.col(column).cast("string"),
            }
        )
        .selectExpr("*", "explode(sequence(1, octet_length(_text), 3)) AS _start")
        .withColumn("is_last", F.expr("_start + 3 > octet_length(_text)"))
        .groupBy(*by, F.expr("substr(_text, _start, 3) AS piece"), "is_last")
        .agg(
            F.count("*").alias("n"), F.expr("sum(IF(is_last, _number, NULL)) AS total")
        )
    )
    digit_exprs = (
        f"""named_struct(
              'digit', {digit},
              'n_last', nvl(sum(IF(is_last AND endswith(piece, '{digit}'), n, 0)), 0),
              'n_all', nvl(sum(n * (length(piece) - length(replace(piece, '{digit}')))), 0))"""
        for digit in range(10)
    )
    profile = chunk_counts.groupBy(*by).agg(
        F.expr(f"array({', '.join(digit_exprs)}) AS digits"),
        F.sum("total").alias("total"),
    )
    return profile.select(*by, F.inline("digits"), "total")
