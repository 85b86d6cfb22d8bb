"""Online k-means that learns from a stream without reprocessing earlier points.

Updating only ``k`` centres per batch can't recover from an unrepresentative first batch, so the state is a
sketch of a few hundred weighted points. Each batch is sketched on the Spark cluster and merged into the
state, and the centres are refitted to the result, so a cluster that appears late still gets a centre.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.draws import DEFAULT_SEED
from reelmill.learning.kmeans.lloyd import create_centres_df
from reelmill.learning.kmeans.point_set import point_set
from reelmill.learning.kmeans.sketch import POINTS_PER_CENTRE, Sketch
from reelmill.sources.store import TableStore
from reelmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, commit_batches

# A new fit replaces the existing centres only if its cost is below this fraction of theirs.
_SWITCH_COST_RATIO = 0.98

_RESTARTS = 20


def learn_centres(
    points: DataFrame,
    id_column: str,
    dimensions: int,
    root: str,
    k: int = 7,
    seed: int = DEFAULT_SEED,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Fit ``k`` centres to a stream of vectors ``x`` with no missing values; read them with :func:`current_centres`."""

    def update_centres(store: TableStore, batch_df: DataFrame) -> None:
        with point_set(
            batch_df,
            id_column,
            F.col("x"),
            dimensions,
            k * POINTS_PER_CENTRE // 4,
            seed,
        ) as batch_points:
            if not batch_points.count:
                return
            sketch = _load_sketch(store, "sketch", dimensions) + Sketch.of(
                batch_points, k
            )
        rng = np.random.default_rng(seed)
        sketch = sketch.merged_around(sketch.spread_out(k * POINTS_PER_CENTRE, rng))
        centres = _refit(
            sketch, _load_sketch(store, "centres", dimensions).means, k, rng
        )
        for name, value in {
            "sketch": sketch,
            "centres": sketch.merged_around(centres),
        }.items():
            store.notes[name] = {
                "means": value.means.tolist(),
                "weights": value.weights.tolist(),
            }

    return commit_batches(points, root, update_centres, "append", trigger)


def current_centres(store: TableStore, dimensions: int) -> DataFrame:
    """Return the centres as one ``value`` per ``cluster`` and ``dim``, with each cluster's point count ``n``."""
    centres = _load_sketch(store, "centres", dimensions)
    return create_centres_df(
        store.spark, value=centres.means, n=centres.weights.astype(np.int64)
    )


def _load_sketch(store: TableStore, name: str, dimensions: int) -> Sketch:
    state = store.notes.get(name, {"means": [], "weights": []})
    return Sketch(
        np.array(state["means"]).reshape(-1, dimensions), np.array(state["weights"])
    )


def _refit(
    sketch: Sketch, old_centres: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Refine the existing centres on the sketch, or return a clearly better fit matched to their cluster ids."""
    new_centres = sketch.best_centres(k, _RESTARTS, rng)[0]
    if len(old_centres) >= len(new_centres):
        refined_centres = sketch.settle(old_centres)
        if sketch.cost(new_centres) >= _SWITCH_COST_RATIO * sketch.cost(
            refined_centres
        ):
            return refined_centres
    sq_distances = ((old_centres[:, None] - new_centres) ** 2).sum(axis=2)
    old_to_new: dict[int, int] = {}
    for old, new in sorted(
        np.ndindex(sq_distances.shape), key=sq_distances.__getitem__
    ):
        if old not in old_to_new and new not in old_to_new.values():
            old_to_new[old] = new
    order = [old_to_new[old] for old in sorted(old_to_new)]
    return new_centres[
        order + [new for new in range(len(new_centres)) if new not in order]
    ]
