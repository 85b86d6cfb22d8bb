"""Least squares and elastic net regression from precomputed moments.

A linear model's squared error depends on the rows only through their moments. Spark therefore aggregates those
once, and any number of fits, folds and validation errors follow from feature-by-feature matrices. In
every ``Moments`` here, the last column is the target.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.functions.numeric import all_finite
from reelmill.functions.sqltext import double, name
from reelmill.learning.tuning import TuningResult, rank_settings
from reelmill.operators.moments import Moments, compute_moments_by_group
from reelmill.operators.sampling import with_fold
from reelmill.sources.journal import Journal

# Default hyperparameter grid for ``tune_linear``.
PENALTIES = (0.01, 0.001, 0.0001, 0.00001)
L1_RATIOS = (0.0, 0.25)
ITERATION_LIMITS = (1, 2, 5)

# Features count as linearly dependent if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model. ``coefficients`` apply to unscaled features; ``scales`` are training standard deviations."""

    features: Sequence[str]
    intercept: float
    coefficients: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel | None":
        """Load the latest model saved under ``path``, or return ``None`` if no save has completed."""
        record = Journal(spark, path).latest()
        return record and cls(**record)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its feature scales."""
        Journal(spark, path).append(asdict(self))

    def terms(self, scaled: bool = False) -> dict[str, float]:
        """Return the intercept and each feature's coefficient, per standard deviation if ``scaled``."""
        values = np.multiply(self.coefficients, self.scales if scaled else 1.0)
        return {
            "intercept": self.intercept,
            **dict(zip(self.features, values.tolist())),
        }

    def prediction(self) -> Column:
        """Return the prediction as a column expression, null unless all features are finite."""
        products = (
            f"{double(c)} * {name(feature)}"
            for feature, c in zip(self.features, self.coefficients)
        )
        return F.when(
            all_finite(self.features),
            F.expr(" + ".join([double(self.intercept), *products])),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return df.withColumn("prediction", self.prediction())

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared residuals over the rows summarised by ``moments``."""
        residual_weights = np.append(np.negative(self.coefficients), 1.0)
        bias = residual_weights @ moments.mean - self.intercept
        return max(
            0.0,
            float(
                residual_weights @ moments.scatter @ residual_weights
                + moments.n * bias**2
            ),
        )

    def rmse(self, moments: Moments) -> float | None:
        """Return the root mean squared error, or ``None`` if there are no rows."""
        return math.sqrt(self.squared_error(moments) / moments.n) if moments.n else None

    def r2(self, moments: Moments) -> float | None:
        """Return the coefficient of determination, or ``None`` if the target has no variance."""
        return (
            1 - self.squared_error(moments) / float(moments.scatter[-1, -1])
            if moments.varies[-1]
            else None
        )


def fit_least_squares(moments: Moments) -> LinearModel | None:
    """Fit ordinary least squares with an intercept, or return ``None`` if the solution isn't unique."""
    correlation = moments.correlation[:-1, :-1]
    if moments.n < len(moments.columns) or not np.isfinite(correlation).all():
        return None
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return None
    gram, rhs = _build_normal_equations(moments)
    return _build_model(moments, np.linalg.solve(gram, rhs))


def standard_errors(model: LinearModel, moments: Moments) -> dict[str, float]:
    """Return the classical standard errors of a :func:`fit_least_squares` fit, for ``model.terms(scaled=True)``."""
    variance = model.squared_error(moments) / (moments.n - len(moments.columns))
    gram_inv = np.linalg.inv(_build_normal_equations(moments)[0] * moments.n)
    scaled_means = moments.mean[:-1] / moments.stddev[:-1]
    errors = np.sqrt(
        variance
        * np.append(
            1 / moments.n + scaled_means @ gram_inv @ scaled_means, gram_inv.diagonal()
        )
    )
    return dict(zip(model.terms(), errors.tolist()))


def elastic_net(
    moments: Moments,
    penalty: float = 0.3,
    l1_share: float = 0.8,
    max_iter: int = 10_000,
) -> LinearModel:
    """Fit an elastic net on scaled features, with the objective of MLlib's ``LinearRegression``.

    That is MSE/2 + penalty * (l1_share * sum(|b|) + (1 - l1_share) * sum(b^2) / 2s), where s is the
    target's population standard deviation. Coordinate descent starts from the exact solution without the L1 term,
    and runs at most ``max_iter`` iterations. A constant feature gets coefficient 0.
    """
    if not moments.varies[-1]:
        return _build_model(moments, np.zeros(len(moments.columns) - 1))
    gram, rhs = _build_normal_equations(moments)
    gram += (
        np.eye(len(rhs))
        * penalty
        * (1 - l1_share)
        / math.sqrt(moments.scatter[-1, -1] / moments.n)
    )
    weights = np.linalg.lstsq(gram, rhs)[0]
    for _ in range(max_iter if l1_share else 0):
        prev_weights = weights.copy()
        for j in np.flatnonzero(moments.varies[:-1]):
            residual_cov = rhs[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                math.copysign(
                    max(abs(residual_cov) - penalty * l1_share, 0), residual_cov
                )
                / gram[j, j]
            )
        if np.allclose(weights, prev_weights, rtol=1e-12, atol=0):
            break
    return _build_model(moments, weights)


def tune_linear(
    train: DataFrame,
    features: Sequence[str],
    penalties: Sequence[float] = PENALTIES,
    l1_shares: Sequence[float] = L1_RATIOS,
    iteration_limits: Sequence[int] = ITERATION_LIMITS,
    folds: int = 4,
    seed: int = DEFAULT_SEED,
) -> TuningResult[LinearModel]:
    """Cross-validate elastic nets by RMSE and refit the best, all from one aggregation of ``id``/``label`` rows."""
    columns = [*features, "label"]
    empty_moments = Moments.empty(columns)
    moments_by_fold = compute_moments_by_group(
        with_fold(train, "id", folds, seed), columns, F.col("fold")
    )
    val_moments = [moments_by_fold[fold] for fold in sorted(moments_by_fold)]
    train_moments = [
        sum(val_moments[:i] + val_moments[i + 1 :], empty_moments)
        for i in range(len(val_moments))
    ]
    scores = {
        params: [
            elastic_net(training, *params).rmse(val)
            for training, val in zip(train_moments, val_moments)
            if training.n
        ]
        for params in itertools.product(penalties, l1_shares, iteration_limits)
    }
    schema = "penalty DOUBLE, l1_share DOUBLE, max_iter INT"
    grid, best_params = rank_settings(train.sparkSession, scores, schema, "mean_rmse")
    return TuningResult(
        grid, best_params, elastic_net(sum(val_moments, empty_moments), **best_params)
    )


def _inverse_scales(moments: Moments) -> np.ndarray:
    scales = moments.stddev[:-1]
    return np.divide(1.0, scales, out=np.zeros_like(scales), where=scales > 0)


def _build_normal_equations(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardised features' covariance matrix and their covariances with the target."""
    inv_scales = _inverse_scales(moments)
    covariance = moments.scatter / moments.n
    return (
        covariance[:-1, :-1] * np.outer(inv_scales, inv_scales),
        covariance[:-1, -1] * inv_scales,
    )


def _build_model(moments: Moments, scaled_coefficients: np.ndarray) -> LinearModel:
    coefficients = scaled_coefficients * _inverse_scales(moments) + 0.0
    intercept = float(moments.mean[-1] - coefficients @ moments.mean[:-1])
    return LinearModel(
        moments.columns[:-1],
        intercept,
        coefficients.tolist(),
        moments.stddev[:-1].tolist(),
    )
