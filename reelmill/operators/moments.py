"""Means and co-moments of numeric columns: sufficient statistics for correlations and linear models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmill.functions.sqltext import typed_literal, name


@dataclass(frozen=True)
class Moments:
    """Summary statistics of ``n`` rows. ``scatter`` holds the sums of products of deviations from ``mean``.

    Adding two instances merges them into the statistics of the combined rows.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        n_columns = len(columns)
        infinity = np.full(n_columns, np.inf)
        return cls(
            tuple(columns),
            0,
            np.zeros(n_columns),
            np.zeros((n_columns, n_columns)),
            infinity,
            -infinity,
        )

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.columns, n, self.mean + delta * (other.n / n), scatter, low, high
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Compares min and max, which are unaffected by rounding error."""
        return (self.high > self.low) & (self.scatter.diagonal() > 0)

    @property
    def stddev(self) -> np.ndarray:
        """Sample standard deviations; 0 for a constant column."""
        return np.sqrt(
            np.where(self.varies, self.scatter.diagonal(), 0) / max(self.n - 1, 1)
        )

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; NaN where either column is constant."""
        norm = np.sqrt(np.where(self.varies, self.scatter.diagonal(), np.nan))
        return np.clip(self.scatter / np.outer(norm, norm), -1, 1)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over all rows. Values must be finite."""
    return compute_moments_by_group(df, columns, F.lit(True)).get(
        True, Moments.empty(columns)
    )


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[object, Moments]:
    """Compute the moments of finite ``columns`` by a low-cardinality ``group_key``, such as fold, in two passes.

    The first pass finds each group's mean, so the second can center the values and avoid catastrophic cancellation.
    The two passes together are faster than a single pass with ``covar_pop`` for each column pair.
    """
    means_expr = F.expr(
        f"array({', '.join(f'double(avg({name(column)}))' for column in columns)})"
    )
    group_means = dict(df.groupBy(group_key).agg(means_expr).collect())
    if not group_means:
        return {}
    mean_cases = (
        F.when(group_key.eqNullSafe(key), typed_literal(means, "ARRAY<DOUBLE>"))
        for key, means in group_means.items()
    )
    df = df.withColumn("_pivot", F.coalesce(*mean_cases))
    centered = [
        f"({name(column)} - get(_pivot, {j}))" for j, column in enumerate(columns)
    ]
    upper_indices = np.triu_indices(len(columns))
    stat_exprs = {
        "sums": [f"sum({value})" for value in centered],
        "products": [
            f"sum({centered[i]} * {centered[j]})" for i, j in zip(*upper_indices)
        ],
        "low": [f"double(min({name(column)}))" for column in columns],
        "high": [f"double(max({name(column)}))" for column in columns],
    }
    agg_exprs = (
        F.expr(f"array({', '.join(exprs)}) AS {stat}")
        for stat, exprs in stat_exprs.items()
    )

    def build_moments(row: Row) -> Moments:
        sums = np.array(row.sums)
        products = np.zeros((len(columns), len(columns)))
        products[upper_indices] = products.T[upper_indices] = row.products
        scatter = products - np.outer(sums, sums / row.n)
        mean = group_means[row.group] + sums / row.n
        return Moments(
            tuple(columns), row.n, mean, scatter, np.array(row.low), np.array(row.high)
        )

    group_stats = (
        df.groupBy(group_key.alias("group"))
        .agg(F.count("*").alias("n"), *agg_exprs)
        .collect()
    )
    return {row.group: build_moments(row) for row in group_stats}
