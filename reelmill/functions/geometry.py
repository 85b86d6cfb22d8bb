"""Distances from a column of points to a fixed set of centres."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.sqltext import double, name

# Use JVM codegen up to this many terms; beyond that, the generated method is too large to optimise.
_MAX_CODEGEN_TERMS = 100

# Approximate number of distances a task buffers at once in the Arrow UDF fallback.
_MAX_BUFFERED_DISTANCES = 1_000_000


def nearest_centre(
    point_col: str,
    centres: np.ndarray,
    offsets: np.ndarray | None = None,
    but: str = "-1",
) -> Column:
    """Return a struct of the nearest centre's squared Euclidean distance ``dist2`` and zero-based ``position``.

    Each centre's offset is added to its distance, and ties go to the lowest index. The SQL expression ``but`` gives
    the index of a centre to exclude by treating its distance as infinite. Requires at least one centre.
    """
    offsets = np.zeros(len(centres)) if offsets is None else offsets
    if centres.size <= _MAX_CODEGEN_TERMS:
        coordinates = _coordinate_exprs(point_col, centres.shape[1])
        candidates = []
        for position, (centre, offset) in enumerate(zip(centres, offsets)):
            dist_sql = " + ".join(
                f"pow({x} - {double(value)}, 2)"
                for x, value in zip(coordinates, centre)
            )
            # Keep the distance outside the IF so subexpression elimination reads each coordinate only once.
            dist_sql += f" + IF({but} = {position}, double('inf'), {double(offset)})"
            candidates.append(f"struct({dist_sql} AS dist2, {position} AS position)")
        return F.expr(
            f"least({', '.join(candidates)})" if len(candidates) > 1 else candidates[0]
        )

    @F.arrow_udf("dist2 DOUBLE, position INT")
    def find_nearest(batch: pa.Array, excluded: pa.Array) -> pa.Array:
        x = batch.flatten().to_numpy().reshape(len(batch), centres.shape[1])
        excluded = excluded.to_numpy()
        min_distances = np.empty(len(x))
        positions = np.empty(len(x), np.int32)
        for chunk in np.array_split(
            np.arange(len(x)), 1 + len(x) * len(centres) // _MAX_BUFFERED_DISTANCES
        ):
            distances = (
                sum((x[chunk, j, None] - centres[:, j]) ** 2 for j in range(x.shape[1]))
                + offsets
            )
            distances[excluded[chunk, None] == np.arange(len(centres))] = np.inf
            min_distances[chunk], positions[chunk] = distances.min(
                axis=1
            ), distances.argmin(axis=1)
        return pa.StructArray.from_arrays(
            [min_distances, positions], ["dist2", "position"]
        )

    return find_nearest(point_col, F.expr(but))


def squared_distance_to_centre(
    point_col: str, centres: np.ndarray, index_col: str
) -> Column:
    """Return the squared Euclidean distance to the centre whose zero-based index is in ``index_col``."""
    centre = (
        f"nvl(get(array({', '.join(map(double, values))}), {name(index_col)}), 0D)"
        for values in centres.T
    )
    return F.expr(
        " + ".join(
            f"pow({x} - {value}, 2)"
            for x, value in zip(_coordinate_exprs(point_col, centres.shape[1]), centre)
        )
    )


def _coordinate_exprs(point_col: str, dimensions: int) -> list[str]:
    """Build non-nullable coordinate expressions to avoid per-term null checks, which dominate the generated code."""
    return [
        f"nvl(get({name(point_col)}, {j}), double('NaN'))" for j in range(dimensions)
    ]


def cluster_letter(cluster: Column) -> Column:
    """Map cluster 0 to ``a``, cluster 1 to ``b`` and so on, returning null beyond ``z``."""
    return F.when(cluster < len(string.ascii_lowercase), F.char(cluster + ord("a")))
