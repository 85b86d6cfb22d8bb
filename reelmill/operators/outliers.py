"""Outlier detection by z-score: the number of standard deviations from the mean."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.sqltext import double, name, string
from reelmill.workspace import materialize_summary, broadcast_if_small

SIGMAS = 5.0

# Each feature's lower and upper bound; both are ``None`` if the standard deviation is undefined.
Bounds = Mapping[str, Sequence[float | None]]


def sigma_bounds(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev``, ``lower_bound`` and ``upper_bound`` per group and ``feature``."""
    # Clamp the mean to [min, max]: rounding error could otherwise put every value of a constant column out of bounds.
    stat_exprs = (
        f"""named_struct('feature', {string(feature)}, 'n', count({column}),
                         'mean', least(greatest(avg({column}), min({column})), max({column})),
                         'stddev', nanvl(stddev_samp({column}), NULL))"""
        for feature, column in zip(features, map(name, features))
    )
    summary = df.groupBy(*by).agg(F.expr(f"array({', '.join(stat_exprs)}) AS figures"))
    return summary.select(*by, F.inline("figures")).selectExpr(
        "*",
        f"mean - {double(sigmas)} * stddev AS lower_bound",
        f"mean + {double(sigmas)} * stddev AS upper_bound",
    )


def fit_bounds(
    df: DataFrame, features: Sequence[str], sigmas: float = SIGMAS
) -> Bounds:
    """Compute global bounds for each feature, to apply to the same data or to new data."""
    summary = sigma_bounds(df, features, sigmas=sigmas).collect()
    return {row.feature: (row.lower_bound, row.upper_bound) for row in summary}


def flag_outliers(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``is_outlier_<feature>``: 1 if strictly outside the bounds, 0 otherwise or if the bounds are undefined."""
    flag_exprs = (
        f"int({_out_of_bounds_sql(feature, bounds)}) AS {name(f'is_outlier_{feature}')}"
        for feature in bounds
    )
    return df.selectExpr("*", *flag_exprs)


def is_outlier(bounds: Bounds) -> Column:
    """Return a non-null predicate matching rows with any feature strictly outside its bounds."""
    return F.expr(
        " OR ".join(_out_of_bounds_sql(feature, bounds) for feature in bounds)
    )


def find_group_outliers(
    df: DataFrame, column: str, by: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Return the rows whose ``column`` is an outlier within their group, with the z-score in ``z``."""
    group_stats = sigma_bounds(df, [column], by).filter("stddev > 0")
    group_stats = materialize_summary(
        group_stats.select(*by, F.struct("mean", "stddev").alias("_group")), "spread"
    )
    deviation = F.col(column) - F.col("_group.mean")
    stddev = F.col("_group.stddev")
    outliers = df.join(broadcast_if_small(group_stats), list(by)).filter(
        F.abs(deviation) > sigmas * stddev
    )
    return outliers.select(*df.columns, (deviation / stddev).alias("z"))


def _out_of_bounds_sql(feature: str, bounds: Bounds) -> str:
    lower, upper = bounds[feature]
    return f"nvl({name(feature)} < {double(lower)} OR {name(feature)} > {double(upper)}, false)"
