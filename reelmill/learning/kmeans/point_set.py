"""Points cached in blocks, with the aggregation and sampling passes that k-means needs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelmill.functions.draws import DEFAULT_SEED, random_bits
from reelmill.learning.blocks import Blocks
from reelmill.learning.kernels.packing import Block
from reelmill.learning.kernels.points import PointBlock, partition_points

# Small enough for a block's distances to a few dozen centres to fit in the CPU cache.
BLOCK_POINTS = 2500

_DISTANCES_PER_TASK = 500_000

# With at least this many centres per pass, tasks sort points spatially, in batches of _SORTED_COORDINATES coordinates.
_LARGE_K_THRESHOLD = 1000
_SORTED_COORDINATES = 1_000_000


@dataclass(frozen=True)
class PointSet:
    """Cached points with the same number of ``dimensions``. Create one with :func:`point_set`."""

    blocks: Blocks
    dimensions: int

    @property
    def count(self) -> int:
        """The number of points."""
        return self.blocks.count

    def total(
        self, block_fn: Callable[[PointBlock], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``block_fn`` to every block and sum the resulting arrays of the given shape, in one pass."""
        return self.blocks.total(
            lambda block: sum(map(block_fn, PointBlock.parts(**block))), shape
        )

    def draw(self, size: int, centres: np.ndarray, number: int) -> np.ndarray:
        """Sample up to ``size`` distinct points, weighted by squared distance to the nearest of ``centres``.

        Each ``number`` gives an independent sample.
        """
        dimensions = self.dimensions

        def sample_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            reservoir = np.empty((0, dimensions + 1))
            with np.errstate(all="ignore"):
                for part in (
                    part for block in blocks for part in PointBlock.parts(**block)
                ):
                    keyed_points = np.vstack(
                        [part.waiting_times(centres, number), part.x]
                    ).T
                    reservoir = np.vstack(
                        [reservoir, keyed_points[np.isfinite(keyed_points[:, 0])]]
                    )
                    reservoir = reservoir[np.argsort(reservoir[:, 0])[:size]]
            yield pa.record_batch(
                {"timed": pa.array(list(reservoir), pa.list_(pa.float64()))}
            )

        sampled_rows = (
            self.blocks.scan(sample_partition, "timed ARRAY<DOUBLE>")
            .orderBy("timed")
            .take(size)
        )
        return np.unique(
            np.array([row.timed[1:] for row in sampled_rows]).reshape(-1, dimensions),
            axis=0,
        )


@contextmanager
def point_set(
    rows: DataFrame,
    id_column: str,
    point: Column,
    dimensions: int,
    centres_per_pass: int = 8,
    seed: int = DEFAULT_SEED,
) -> Iterator[PointSet]:
    """Cache an array column of ``dimensions`` finite doubles for the duration of a ``with`` block.

    Sampling depends only on ``id_column`` and ``seed``. ``centres_per_pass`` is only a hint for sizing tasks and
    deciding whether to partition points spatially, which lets a pass prune distant centres.
    """
    max_group_size = 2 * BLOCK_POINTS

    def sort_spatially(block: Block) -> Block:
        groups = partition_points(block["x"], max_group_size)
        order = np.concatenate(groups)
        part = np.arange(len(groups), dtype=np.int32).repeat(list(map(len, groups)))
        return {
            "x": block["x"].take(order, axis=1),
            "keys": block["keys"].take(order),
            "part": part,
        }

    block_rows, prepare = BLOCK_POINTS, dict
    if centres_per_pass >= _LARGE_K_THRESHOLD:
        block_rows = max(BLOCK_POINTS, _SORTED_COORDINATES // dimensions)
        prepare = sort_spatially
    keyed_df = rows.select(
        point.alias("x"),
        random_bits(id_column, seed=seed, purpose="centres").alias("keys"),
    )
    with Blocks(
        keyed_df,
        max(BLOCK_POINTS, _DISTANCES_PER_TASK // centres_per_pass),
        block_rows,
        prepare,
    ) as blocks:
        yield PointSet(blocks, dimensions)
