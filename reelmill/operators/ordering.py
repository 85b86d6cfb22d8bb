"""Top-k rows, row numbers and running sums that avoid sorting a whole group in one task.

A window function shuffles each group to a single task. Here the rows are range-partitioned instead, which may
split a group; each partition is processed independently and then offset by the totals of the preceding ones.
Every ``order`` must be a total ordering within a group, so that task retries are deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.workspace import materialize, materialize_summary, broadcast_if_small

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame, order: Order, k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(df: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a skewed group stays small.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order: Order, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_column``, a 1-based BIGINT row number within each group."""
    partitioned = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    indexed = materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        ),
        "sorted",
    )
    partition_stats = indexed.groupBy("_range", *by).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("_size")
    offsets = partition_stats.select(
        "_range", *by, (preceding_count - F.col("_first") + 1).alias("_shift")
    )
    return _join_ranges(indexed, offsets, by).select(
        *df.columns, F.expr("_place + _shift").alias(output_column)
    )


def running_sums(
    df: DataFrame,
    order: Order,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    small: bool = False,
) -> DataFrame:
    """For each entry of ``sums``, add the group's running sum ``<name>`` and its total ``<name>_total``.

    The summed values must be integers. Set ``small`` to use a plain window when every group is known to be small.
    """
    if small:
        group_window = Window.partitionBy(*by)
        running_window = group_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.select(
            "*",
            *(
                F.sum(value).over(running_window).alias(name)
                for name, value in sums.items()
            ),
            *(
                F.sum(value).over(group_window).alias(f"{name}_total")
                for name, value in sums.items()
            ),
        )
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    subtotals = materialized.groupBy("_range", *by).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    group_window = Window.partitionBy(*by)
    offsets = subtotals.select(
        "_range",
        *by,
        *(
            (F.sum(name).over(group_window.orderBy("_range")) - F.col(name)).alias(
                f"_before_{name}"
            )
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = materialized.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
    )
    return _join_ranges(local_sums, offsets, by).select(
        *df.columns,
        *((F.col(name) + F.col(f"_before_{name}")).alias(name) for name in sums),
        *(f"{name}_total" for name in sums),
    )


def _join_ranges(df: DataFrame, offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each range partition's offsets to its rows. The join key is a struct so that null group keys match."""
    join_key = F.struct("_range", *by)
    keyed_offsets = materialize_summary(
        offsets.withColumn("_key", join_key).drop("_range", *by), "shifts"
    )
    return df.withColumn("_key", join_key).join(
        broadcast_if_small(keyed_offsets), "_key"
    )
