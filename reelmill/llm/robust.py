"""Minimum covariance determinant (MCD) estimation for any number of groups, without sampling.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the rows closest to the current
estimate and refit on them. Several deterministic initializations run in parallel, and each group keeps the one with
the smallest determinant. A fixed ridge term keeps the covariance invertible when a feature is nearly constant.

Each step is one aggregation. Moments are summed by group and narrow distance bin, and the closest bins are selected,
with a fractional weight for the last. No group's rows are sorted or collected, and the estimates stay in a DataFrame.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.workspace import materialize, broadcast_if_small

# Distance bins ("shells") per natural-log unit. Squared distances within a bin differ by about 1 part in this many.
_SHELLS_PER_E = 64
# The final estimate is refitted on the rows within this quantile of the raw estimate. Reweighting runs twice
# because heavy contamination inflates the raw covariance, which makes the first cutoff too permissive.
_REWEIGHT_QUANTILE, _REWEIGHTINGS = 0.975, 2
# Convergence tolerance: stop once no log-determinant decreases by more than this.
_TOLERANCE = 0.005


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    log_terms = (
        (dof / 2 + k) * math.log(value / 2) - value / 2 - math.lgamma(dof / 2 + k + 1)
        for k in range(400)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that encloses the given probability mass of a multivariate normal."""
    low, high = 0.0, 300.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class MinimumCovarianceDeterminant:
    """Per-group robust estimator of location and covariance.

    Input rows need a long ``group`` and an array ``x`` of finite features with the same length as ``ridge``.

    ``ridge`` is the minimum standard deviation of each feature, and ``support_fraction`` is the fraction of rows used
    for the raw estimate. An estimate consists of a ``centre`` and the covariance's Cholesky ``factor``, whose lower
    triangle is stored in row-major order.
    """

    def __init__(
        self,
        ridge: Sequence[float],
        support_fraction: float = 0.75,
        max_steps: int = 10,
    ):
        self._ridge = ridge
        self._support = support_fraction
        self._max_steps = max_steps
        self._axes = range(len(ridge))
        self._cells = sorted(
            (row, column)
            for column, row in combinations_with_replacement(self._axes, 2)
        )

    def fit(self, df: DataFrame) -> DataFrame:
        """Return the reweighted estimate for each group as ``(group, centre, factor, log_det)``."""
        estimates = materialize(self._starts(df), "mcd-start")
        for _ in range(self._max_steps):
            estimates = materialize(self._concentrate(df, estimates), "mcd-step")
            if estimates.filter(
                F.expr(f"nvl(earlier - log_det > {_TOLERANCE}, true)")
            ).isEmpty():
                break
        best_estimates = estimates.groupBy("group").agg(
            F.min(F.struct("log_det", "start", "centre", "factor")).alias("best")
        )
        estimates = materialize(best_estimates.select("group", "best.*"), "mcd-raw")
        cutoff = chi_square_quantile(_REWEIGHT_QUANTILE, len(self._axes))
        for _ in range(_REWEIGHTINGS):
            # Use 0/1 weights instead of a filter: predicate pushdown would duplicate the distance terms many times.
            weighted_df = self.distances(df, estimates).withColumn(
                "near", (F.col("distance") <= cutoff).cast("int")
            )
            moments = (
                F.sum(F.col("near") * moment).alias(name)
                for name, moment in self._moments().items()
            )
            moment_sums = weighted_df.groupBy("group").agg(*moments)
            estimates = materialize(
                self._estimate(moment_sums, _REWEIGHT_QUANTILE, ["group"]), "mcd"
            )
        return estimates

    def distances(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        """Join rows to their group's estimates and add the squared Mahalanobis ``distance`` (null if unmatched)."""
        joined_df = df.join(broadcast_if_small(estimates), "group", "left")
        for row in self._axes:
            solved_terms = "".join(
                f" - factor[{self._cells.index((row, column))}] * z{column}"
                for column in range(row)
            )
            diagonal_index = self._cells.index((row, row))
            joined_df = joined_df.withColumn(
                f"z{row}",
                F.expr(
                    f"(x[{row}] - centre[{row}]{solved_terms}) / factor[{diagonal_index}]"
                ),
            )
        whitened_columns = [f"z{row}" for row in self._axes]
        return joined_df.withColumn(
            "distance", F.expr(" + ".join(f"{z} * {z}" for z in whitened_columns))
        ).drop(*whitened_columns)

    def _starts(self, df: DataFrame) -> DataFrame:
        """Build two initial estimates at the medians: one scaled by the interquartile ranges, one by the ridge only."""
        quartiles = (
            F.percentile_approx(F.col("x")[axis], [0.25, 0.5, 0.75], 1000)
            for axis in self._axes
        )
        summary = df.groupBy("group").agg(F.array(*quartiles).alias("q"))
        summary = summary.withColumn("start", F.explode(F.lit([0, 1])))
        scales = [
            f"hypot(start * (q[{i}][2] - q[{i}][0]) / 1.349, {ridge}D)"
            for i, ridge in enumerate(self._ridge)
        ]
        factor = ", ".join(
            scales[row] if row == column else "0D" for row, column in self._cells
        )
        centre = "transform(q, axis -> axis[1]) AS centre"
        return summary.selectExpr(
            "group",
            "start",
            centre,
            f"array({factor}) AS factor",
            "double(NULL) AS log_det",
        )

    def _moments(self) -> dict[str, Column]:
        x = F.col("x")
        products = {
            f"p{row}_{column}": x[row] * x[column] for row, column in self._cells
        }
        return {
            "n": F.lit(1.0),
            **{f"s{axis}": x[axis] for axis in self._axes},
            **products,
        }

    def _concentrate(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        moments = self._moments()
        group_keys = ["group", "start", "earlier"]
        distances_df = self.distances(
            df,
            estimates.selectExpr(
                "group", "start", "centre", "factor", "log_det AS earlier"
            ),
        )
        bins = distances_df.groupBy(
            *group_keys, F.floor(F.log1p("distance") * _SHELLS_PER_E).alias("shell")
        )
        bins = bins.agg(
            *(F.sum(moment).alias(name) for name, moment in moments.items())
        )
        group_window = Window.partitionBy(*group_keys)
        remaining_support = (
            self._support * F.sum("n").over(group_window)
            - F.sum("n").over(group_window.orderBy("shell"))
            + F.col("n")
        )
        selected_bins = (
            bins.withColumn("part", F.least(remaining_support / F.col("n"), F.lit(1.0)))
            .filter("part > 0")
            .groupBy(*group_keys)
        )
        moment_sums = selected_bins.agg(
            *(F.sum(F.col("part") * F.col(name)).alias(name) for name in moments)
        )
        return self._estimate(moment_sums, self._support, group_keys)

    def _estimate(
        self, moment_sums: DataFrame, support_fraction: float, group_keys: Sequence[str]
    ) -> DataFrame:
        """Compute estimates from the moments of the closest ``support_fraction`` of rows.

        A consistency correction scales the covariance to match that of a full, normally distributed group.
        """
        dof = len(self._axes)
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, dof), dof + 2
        )
        for row, column in self._cells:
            residual_expr = f"{consistency_factor}D * (p{row}_{column} / n - s{row} / n * s{column} / n)"
            residual_expr += "".join(
                f" - l{row}_{k} * l{column}_{k}" for k in range(column)
            )
            diagonal_expr = (
                f"sqrt(greatest({residual_expr}, 0D) + {self._ridge[row] ** 2}D)"
            )
            entry_expr = (
                diagonal_expr
                if row == column
                else f"({residual_expr}) / l{column}_{column}"
            )
            moment_sums = moment_sums.withColumn(f"l{row}_{column}", F.expr(entry_expr))
        return moment_sums.select(
            *group_keys,
            F.array(*(F.col(f"s{axis}") / F.col("n") for axis in self._axes)).alias(
                "centre"
            ),
            F.array(*(f"l{row}_{column}" for row, column in self._cells)).alias(
                "factor"
            ),
            reduce(add, (2 * F.log(f"l{axis}_{axis}") for axis in self._axes)).alias(
                "log_det"
            ),
        )
