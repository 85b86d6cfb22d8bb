"""A second-order factorization machine (Rendle, 2010) for examples that are sets of feature indices."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.kernels.arrays import mix64, sizes_to_offsets, segment_sums
from reelmill.llm.kernels.text import split_batch

# Gradients are rounded to multiples of this so that they sum exactly, however the examples are partitioned.
_QUANTIZATION_STEP = 2.0**-12
# Steps between full updates. Features at zero nearly always stay there, so they are skipped in between.
_SWEEP = 10
# Number of features updated at once, which keeps a step's temporary arrays small.
_UPDATE_CHUNK_SIZE = 1 << 14


@dataclass
class Examples:
    """A batch of examples, each with features delimited by ``offsets``, a label and a random seed."""

    features: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    seeds: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table) -> "Examples":
        """Deserialize examples from Arrow; the inverse of :meth:`rows`."""
        buffers = batch["features"].to_pylist()
        features = np.frombuffer(b"".join(buffers), "<u4")
        offsets = sizes_to_offsets([len(buffer) // 4 for buffer in buffers])
        return cls(
            features, offsets, batch["label"].to_numpy(), batch["seed"].to_numpy()
        )

    @classmethod
    def in_parts(
        cls, batches: Iterable[pa.RecordBatch], chunk_size: int
    ) -> Iterator["Examples"]:
        """Read examples in chunks of about ``chunk_size`` features."""
        for batch in batches:
            yield from map(
                cls.read,
                split_batch(
                    batch,
                    pc.binary_length(batch["features"]).to_numpy() // 4,
                    chunk_size,
                ),
            )

    def rows(self) -> pa.RecordBatch:
        """Serialize to one row per example. Features are binary so that Spark skips per-element conversion."""
        buffers = [
            segment.tobytes()
            for segment in np.split(self.features.astype("<u4"), self.offsets[1:])[:-1]
        ]
        return pa.record_batch(
            {
                "features": pa.array(buffers, pa.binary()),
                "label": self.labels,
                "seed": self.seeds,
            }
        )

    def restricted(self, feature_mask: np.ndarray) -> "Examples":
        """Keep only the features selected by ``feature_mask`` and reindex them."""
        if feature_mask.all():
            return self
        filtered = self._keeping(feature_mask.take(self.features))
        filtered.features = (
            feature_mask.cumsum(dtype=np.uint32).take(filtered.features) - 1
        )
        return filtered

    def thinned(self, dropout: float, step: int) -> "Examples":
        """Drop features at rate ``dropout`` in half of the examples, resampling for each ``step``."""
        salts = mix64(self.seeds + step)
        sizes = np.diff(self.offsets)
        hashes = (
            self.features ^ np.repeat(salts.astype(np.uint32), sizes)
        ) * np.uint32(0x85EBCA6B)
        hashes = (hashes ^ hashes >> 15) * np.uint32(0xC2B2AE35)
        return self._keeping(
            (hashes >= int(dropout * 2**32)) | np.repeat(salts < 0, sizes)
        )

    def _keeping(self, mask: np.ndarray) -> "Examples":
        indices = np.flatnonzero(mask)
        return Examples(
            self.features.take(indices),
            np.searchsorted(indices, self.offsets),
            self.labels,
            self.seeds,
        )


# Applies a function to every batch of examples and sums the results: one column per feature, then one for the bias.
SumAggregator = Callable[[Callable[[Examples], np.ndarray]], np.ndarray]


def sum_gradients(
    partial_gradients: Iterable[np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum partial gradients, holding only one in memory at a time."""
    total = np.zeros(shape)
    for gradient in partial_gradients:
        total += gradient
    return total.astype(np.float32)


def compress_gradients(gradients: np.ndarray) -> bytes:
    """Compress in feature-major order, since most features are zero or repeat the values of their only example."""
    return pa.compress(gradients.T.tobytes(), "zstd", asbytes=True)


def decompress_gradients(compressed: bytes, shape: tuple[int, int]) -> np.ndarray:
    """Decompress the output of :func:`compress_gradients`."""
    buffer = pa.decompress(compressed, 4 * shape[0] * shape[1], "zstd", asbytes=True)
    return np.frombuffer(buffer, np.float32).reshape(shape, order="F")


@dataclass
class FactorizationMachine:
    """Models the log-odds as the sum of a bias, per-feature weights and pairwise inner products of factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability for each example, whose features are delimited by ``offsets``."""
        return self._forward(features, offsets)[0]

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass in linear time: the pairwise term is (squared sum - sum of squares) / 2."""
        factor_sums = np.array(
            [segment_sums(factor.take(features), offsets) for factor in self.factors.T]
        )
        linear_terms = self.weights - sum(factor**2 for factor in self.factors.T) / 2
        log_odds = (
            self.bias
            + segment_sums(linear_terms.take(features), offsets)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums

    def slopes(self, examples: Examples) -> np.ndarray:
        """Sum the gradient terms (errors, and errors times each factor sum) per feature, then over all examples."""
        features = examples.features.astype(np.intp)
        sizes = np.diff(examples.offsets)
        probabilities, factor_sums = self._forward(features, examples.offsets)
        errors = probabilities - examples.labels
        totals = np.empty((1 + len(factor_sums), len(self.weights) + 1), np.float32)
        for total, gradients in zip(
            totals,
            np.rint(np.vstack([errors, errors * factor_sums]) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP,
        ):
            total[:-1], total[-1] = (
                np.bincount(features, np.repeat(gradients, sizes), len(self.weights)),
                gradients.sum(),
            )
        return totals

    @classmethod
    def fit(
        cls,
        make_aggregator: Callable[[np.ndarray], SumAggregator],
        prior: float,
        l1_penalty: np.ndarray,
        group_lasso_penalty: np.ndarray,
        init_std: np.ndarray,
        rank: int = 4,
        l2_penalty: float = 2.0,
        dropout: float = 0.7,
        steps: int = 400,
    ) -> "FactorizationMachine":
        """Minimize the log loss. ``make_aggregator(mask)`` sums over the examples, using only the selected features.

        The bias starts at the log-odds of ``prior``, and factors are drawn with per-feature standard deviation
        ``init_std``. Weights are regularized by a per-feature ``l1_penalty``, and factors by ``l2_penalty`` times half
        their squared norm plus ``group_lasso_penalty`` times their norm, which drives redundant features to zero. The
        group lasso warms up over half of the steps, since interactions must first grow from the random initialization.
        Each step drops features at rate ``dropout`` in half of the examples, so that no prediction relies on all of an
        example's features. Updates are proximal gradient steps with adaptive learning rates.
        """
        num_features = len(l1_penalty)
        base_rates = np.float32([0.3, *[0.05] * rank])[:, None]
        state = np.zeros((3, 1 + rank, num_features + 1), np.float32)
        rng = np.random.default_rng(0)
        for factor in state[0, 1:, :-1]:
            factor[:] = rng.normal(0, init_std, num_features)
        state[0, 0, -1] = np.log(prior / (1 - prior))
        penalties = np.float32([l1_penalty, group_lasso_penalty])

        def train_step(
            step: int,
            aggregate: SumAggregator,
            state: np.ndarray,
            penalties: np.ndarray,
        ) -> None:
            weights = state[0, 0, :-1]
            factors = state[0, 1:, :-1]
            model = cls(state[0, 0, -1], weights, factors.copy().T)
            gradient = aggregate(
                lambda examples: model.slopes(examples.thinned(dropout, step))
            )
            gradient[1:, -1] = 0
            apply_gradient(step, gradient[:, -1:], *state[:, :, -1:])
            for start in range(0, len(weights), _UPDATE_CHUNK_SIZE):
                chunk = slice(start, min(start + _UPDATE_CHUNK_SIZE, len(weights)))
                apply_proximal_update(
                    step, gradient[:, chunk], state[:, :, chunk], penalties[:, chunk]
                )

        def apply_proximal_update(
            step: int, gradient: np.ndarray, state: np.ndarray, penalties: np.ndarray
        ) -> None:
            weights, factors = state[0, 0], state[0, 1:]
            gradient[1:] += (l2_penalty - gradient[0]) * factors
            learning_rates = apply_gradient(step, gradient, *state)
            weights -= weights.clip(
                -learning_rates[0] * penalties[0], learning_rates[0] * penalties[0]
            )
            group_shrinkage = (
                min(1, 2 * step / steps)
                * penalties[1]
                / np.linalg.norm(factors, axis=0).clip(1e-12)
            )
            factors *= (1 - learning_rates[1:] * group_shrinkage).clip(0)

        def apply_gradient(
            step: int,
            gradient: np.ndarray,
            parameters: np.ndarray,
            momentum: np.ndarray,
            second_moment: np.ndarray,
        ) -> np.ndarray:
            momentum += 0.2 * (gradient - momentum)
            second_moment += max(0.05, 1 / step) * (gradient**2 - second_moment)
            learning_rates = (
                base_rates * (1 - step / (steps + 1)) / (np.sqrt(second_moment) + 1)
            )
            parameters -= learning_rates * momentum
            return learning_rates

        full_aggregator = make_aggregator(np.ones(num_features, bool))
        for sweep_start in range(1, steps + 1, _SWEEP):
            train_step(sweep_start, full_aggregator, state, penalties)
            active_mask = state[0, :, :-1].any(axis=0)
            active_columns = np.append(np.flatnonzero(active_mask), num_features)
            active_aggregator = make_aggregator(active_mask)
            active_state = state.take(active_columns, axis=2)
            active_penalties = penalties.compress(active_mask, axis=1)
            for step in range(sweep_start + 1, min(sweep_start + _SWEEP, steps + 1)):
                train_step(step, active_aggregator, active_state, active_penalties)
            state[:, :, active_columns] = active_state
            del active_aggregator, active_state, active_penalties
        return cls(
            float(state[0, 0, -1]),
            state[0, 0, :-1].astype(float),
            state[0, 1:, :-1].T.astype(float),
        )
