"""Standardise numeric features and assemble them into arrays or MLlib vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.sqltext import double, name
from reelmill.operators.outliers import sigma_bounds


def as_point(features: Sequence[str]) -> Column:
    """Assemble the features, in order, into an array of doubles."""
    return F.expr(f"CAST(array({', '.join(map(name, features))}) AS ARRAY<DOUBLE>)")


def as_vector(features: Sequence[str]) -> Column:
    """Assemble the features, in order, into an MLlib vector."""
    return array_to_vector(as_point(features))


@dataclass(frozen=True)
class Scaler:
    """Divides each feature by its sample standard deviation in the training data.

    A feature whose standard deviation was zero or undefined becomes 0.
    """

    features: tuple[str, ...]
    deviations: tuple[float, ...]
    origins: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], centre: bool = False
    ) -> "Scaler":
        """Fit a scaler to ``df``. Features are mean-centred only if ``centre`` is set."""
        stats = {row.feature: row for row in sigma_bounds(df, features).collect()}
        stddevs = tuple(stats[feature].stddev or 0.0 for feature in features)
        offsets = tuple(
            (stats[feature].mean or 0.0) if centre else 0.0 for feature in features
        )
        return cls(tuple(features), stddevs, offsets)

    def transform(self, df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
        """Add the scaled features as ``output_columns``."""
        named_exprs = zip(self._terms(), output_columns, strict=True)
        return df.selectExpr(
            "*", *(f"{expr} AS {name(column)}" for expr, column in named_exprs)
        )

    def point(self) -> Column:
        """Return the scaled features as an array column."""
        return F.expr(f"array({', '.join(self._terms())})")

    def vector(self) -> Column:
        """Return the scaled features as an MLlib vector column."""
        return array_to_vector(self.point())

    def _terms(self) -> list[str]:
        return [
            (
                f"({name(feature)} - {double(offset)}) / {double(stddev)}"
                if stddev
                else "0D"
            )
            for feature, stddev, offset in zip(
                self.features, self.deviations, self.origins
            )
        ]
