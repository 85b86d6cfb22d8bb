"""Finite-value checks and exact integer arithmetic."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.sqltext import name


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if no column is null, NaN or infinite. Uses plain comparisons for Parquet predicate pushdown."""
    predicates = (
        f"{c} IS NOT NULL AND {c} > double('-inf') AND {c} < double('inf')"
        for c in map(name, columns)
    )
    return F.expr(" AND ".join(predicates))


def all_elements_finite(values: Column) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite elements; otherwise false or null."""
    # Spark orders NaN above infinity, and array_contains returns null if there is a null element and no match.
    return (F.array_max(values) < float("inf")) & ~F.array_contains(
        values, float("-inf")
    )


def integer_power(value: Column, exponent: int = 3) -> Column:
    """Raise ``value`` to a positive integer power as DECIMAL(38,0), avoiding the precision loss of ``pow``."""
    if exponent < 1:
        raise ValueError("the exponent must be at least 1")
    return reduce(operator.mul, [value.cast("decimal(38,0)")] * exponent)
