"""Lloyd's k-means iterations over all points. Each is one Spark pass that returns sums per centre."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.learning.kmeans.point_set import PointSet
from reelmill.operators.clusters import assign_nearest, cluster_means
from reelmill.sources.journal import Journal
from reelmill.workspace import create_local_df

ITERATIONS = 100


@dataclass(frozen=True)
class Clustering:
    """Cluster ``centres`` with the ``sizes``, ``means`` and ``costs`` of their assigned points.

    An empty cluster's mean is its centre.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def cost(self) -> float:
        """The sum of all points' squared distances to their centres."""
        return float(self.costs.sum())

    @property
    def gains(self) -> np.ndarray:
        """The cost reduction from moving each cluster's centre to its mean."""
        return self.sizes * ((self.means - self.centres) ** 2).sum(axis=1)

    def updated(self, update: str = "mean") -> np.ndarray:
        """Return the next centres: the cluster means, multiplied by ln(size + 1) for ``log_weighted``."""
        if update == "mean":
            return self.means
        if update == "log_weighted":
            return (
                self.means
                * np.where(self.sizes > 0, np.log(self.sizes + 1), 1.0)[:, None]
            )
        raise ValueError(f"unknown update {update!r}; use 'mean' or 'log_weighted'")


def init_centres_by_id(
    points: DataFrame, id_column: str, k: int, dimensions: int
) -> np.ndarray:
    """Return the ``k`` points with the lowest ids as deterministic initial centres."""
    first_rows = points.select(id_column, "x").orderBy(id_column).take(k)
    return np.array([row.x for row in first_rows]).reshape(-1, dimensions)


def evaluate_once(points: DataFrame, centres: np.ndarray) -> Clustering:
    """Like :func:`evaluate`, but aggregate an array column ``x`` directly, as one pass doesn't justify caching."""
    sizes = np.zeros(len(centres), dtype=np.int64)
    means = centres.astype(float)
    costs = np.zeros(len(centres))
    stats_df = cluster_means(
        assign_nearest(points, centres), "cluster", centres.shape[1], F.sum("dist2")
    )
    for cluster, *stats in stats_df.collect():
        sizes[cluster], means[cluster], costs[cluster] = stats
    return Clustering(centres, sizes, means, costs)


def evaluate(points: PointSet, centres: np.ndarray) -> Clustering:
    """Assign every point to the nearest centre, breaking ties by lowest index."""
    return evaluate_all(points, [centres])[0]


def evaluate_all(
    points: PointSet, models: Sequence[np.ndarray], exact_costs: bool = True
) -> list[Clustering]:
    """Like :func:`evaluate`, but for multiple sets of centres in a single pass."""
    ends = np.cumsum([len(centres) for centres in models])
    sums = points.total(
        lambda block: block.cluster_sums(models, exact_costs),
        (ends[-1], points.dimensions + 2),
    )
    clusterings = []
    for centres, model_sums in zip(models, np.split(sums, ends[:-1])):
        sizes = model_sums[:, [-2]]
        means = np.divide(
            model_sums[:, :-2], sizes, out=centres.astype(float), where=sizes > 0
        )
        clusterings.append(
            Clustering(
                centres, sizes.ravel().astype(np.int64), means, model_sums[:, -1]
            )
        )
    return clusterings


def iterate_centres(
    points: PointSet, centres: np.ndarray, iterations: int, update: str = "mean"
) -> Iterator[np.ndarray]:
    """Yield the centres after each iteration, stopping early once they reach a fixed point."""
    for _ in range(iterations):
        new_centres = evaluate_all(points, [centres], exact_costs=False)[0].updated(
            update
        )
        if np.array_equal(new_centres, centres):
            return
        centres = new_centres
        yield centres


def run_lloyd(
    points: PointSet,
    start: np.ndarray,
    iterations: int = ITERATIONS,
    update: str = "mean",
    progress: Journal | None = None,
    save_every: int = 5,
) -> np.ndarray:
    """Return the centres after ``iterations`` from ``start``. An empty cluster keeps its centre and its index.

    If ``progress`` is given, centres are checkpointed to it and a later call resumes from the latest checkpoint.
    """
    run_config = {"start": start.tolist(), "update": update}
    iteration, centres = 0, start
    if checkpoint := progress and progress.latest():
        if checkpoint["run"] != run_config or checkpoint["iteration"] > iterations:
            raise ValueError("the stored centres belong to a different run")
        iteration = checkpoint["iteration"]
        centres = np.array(checkpoint["centres"]).reshape(start.shape)
    last_saved = iteration
    for iteration, centres in enumerate(
        iterate_centres(points, centres, iterations - last_saved, update),
        start=last_saved + 1,
    ):
        if progress and iteration % save_every == 0:
            progress.append(
                {"run": run_config, "iteration": iteration, "centres": centres.tolist()}
            )
            last_saved = iteration
    if progress and (iteration > last_saved or not progress.length):
        progress.append(
            {"run": run_config, "iteration": iteration, "centres": centres.tolist()}
        )
    return centres


def compute_convergence_history(
    points: PointSet, start: np.ndarray, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the ``cost`` and reassignment count ``n_moved`` per iteration ``round_no``, 0 being the initial state."""
    history = [start, *iterate_centres(points, start, iterations)]
    stats = points.total(
        lambda block: block.costs_and_moves(history), (len(history), 2)
    )
    rows = [
        (i, cost, int(n_moved) if i else None)
        for i, (cost, n_moved) in enumerate(stats)
    ]
    rows += [(i, stats[-1, 0], 0) for i in range(len(history), iterations + 1)]
    schema = "round_no INT, cost DOUBLE, n_moved BIGINT"
    return create_local_df(points.blocks.spark, rows if points.count else [], schema)


def create_centres_df(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Flatten arrays of centres or per-cluster statistics to one row per 0-based ``cluster`` and 1-based ``dim``."""
    shape = next(values.shape for values in columns.values() if values.ndim == 2)
    rows = [
        (
            cluster,
            dim + 1,
            *(
                values[(cluster, dim)[: values.ndim]].item()
                for values in columns.values()
            ),
        )
        for cluster, dim in np.ndindex(shape)
    ]
    fields = (
        f"{name} {'BIGINT' if values.dtype.kind == 'i' else 'DOUBLE'}"
        for name, values in columns.items()
    )
    return create_local_df(spark, rows, f"cluster INT, dim INT, {', '.join(fields)}")
