"""Rows packed into NumPy arrays and cached on the executors for iterative model training.

A SQL expression would have to be replanned and recompiled for every set of centroids or tree level.
Blocks are serialized once, reach Python without conversion, and let any number of models share a pass.
Only model-sized aggregates leave the executors, and Spark recomputes lost partitions as usual.
"""

import math
import pickle
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reelmill.learning.kernels.packing import (
    Block,
    add_blocks,
    sum_sparse_arrays,
    split_into_blocks,
    serialize_blocks,
    encode_sparse_array,
    unpack,
)
from reelmill.workspace import checkpoint_rows, plan_partitions

# Each block produces a full-size array of partial sums, regardless of its row count.
BLOCK_ROWS = 50_000

# Maximum values a pass collects beyond the size of its result. Above this, partial sums are reduced on the executors.
DIRECT_SUM_LIMIT = 100_000

# Partial sums are reduced in slices, each holding about this many values across all tasks.
_NUMBERS_PER_SLICE = 1_000_000

# When there are more tasks than cores, each task gets at least this multiple of ``rows_per_task``.
_HEADROOM_FACTOR = 100

_CHECKPOINT_INTERVAL = 5
_PARTIAL_SUMS_SCHEMA = (
    StructType()
    .add("task", LongType())
    .add("start", LongType())
    .add("subtotal", BinaryType())
)


class PrepickledFunction:
    """A function pickled once and reused across passes, since pickling takes a tenth of a short pass's runtime."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


_unpack = PrepickledFunction(unpack)
_add_blocks = PrepickledFunction(add_blocks)


class Blocks:
    """A null-free DataFrame of ``count`` rows, cached as blocks. Use it as a context manager to release the cache.

    ``prepare`` can convert each block to a more compact form. Input with too few partitions is repartitioned
    evenly across the cores, with at least ``rows_per_task`` rows each. Input with many small partitions is
    coalesced, since every task returns partial sums of the same size regardless of its row count.

    The arrays named in ``apart`` are cached in separate columns, so a pass can prune those not in ``required_arrays``.
    """

    def __init__(
        self,
        rows: DataFrame,
        rows_per_task: int,
        block_rows: int = BLOCK_ROWS,
        prepare: Callable[[Block], Block] = dict,
        apart: Sequence[str] = (),
    ):
        self.spark = rows.sparkSession
        self._changes, self._apart = 0, apart
        self._schema = StructType(
            [StructField(column, BinaryType()) for column in ("block", *apart)]
        )
        self.count, input_partitions, target_partitions = plan_partitions(
            rows, rows_per_task
        )
        max_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            self.count // (_HEADROOM_FACTOR * rows_per_task),
        )
        self._tasks = min(max(input_partitions, target_partitions), max_partitions)
        if self._tasks != input_partitions:
            rows = (
                rows.repartition(self._tasks)
                if self._tasks > input_partitions
                else rows.coalesce(self._tasks)
            )
        serialized = rows.mapInArrow(
            lambda batches: serialize_blocks(
                map(prepare, split_into_blocks(batches, block_rows)), apart
            ),
            self._schema,
        )
        # Make the plan unique: identical plans share a cache, so the first fit to finish would unpersist it for both.
        serialized = serialized.selectExpr("*", f"'{uuid.uuid4().hex}' AS owner")
        # A shuffle in the cached plan would make every pass an adaptive query, which is slower to start.
        self._table = (
            checkpoint_rows(serialized)
            if self._tasks > input_partitions
            else serialized
        ).persist()
        self._superseded: list[DataFrame] = []
        self._views: dict[tuple[str, ...], DataFrame] = {}

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._table.unpersist()
        self._release_superseded()

    def scan(
        self,
        process_partition: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str | StructType,
        required_arrays: Collection[str] | None = None,
    ) -> DataFrame:
        """Apply ``process_partition`` to each partition's blocks and return the resulting rows."""
        columns = (
            "block",
            *(
                name
                for name in self._apart
                if required_arrays is None or name in required_arrays
            ),
        )
        if columns not in self._views:
            self._views[columns] = self._table.select(*columns)
        return self._views[columns].mapInArrow(
            lambda batches: process_partition(_unpack(batches)), schema
        )

    def total(
        self,
        measure: Callable[[Block], np.ndarray],
        shape: tuple[int, ...],
        required_arrays: Collection[str] | None = None,
    ) -> np.ndarray:
        """Sum ``measure(block)``, an array of the given shape, over all blocks in one pass.

        The summation order is fixed, so identical terms give bit-identical results. The amount of data collected
        to the driver is bounded by the shape, regardless of the number of rows and tasks.
        """
        size = math.prod(shape)
        if not (self.count and size):
            return np.zeros(shape)

        slice_width = max(1, _NUMBERS_PER_SLICE // self._tasks)

        def sum_slice(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            start = key[0].as_py()
            sums = sum_sparse_arrays(
                group.sort_by("task")["subtotal"], min(slice_width, size - start)
            )
            return pa.table(
                {"task": [0], "start": [start], "subtotal": [encode_sparse_array(sums)]}
            )

        subtotals = self.scan(
            partial(_add_blocks, measure, shape, slice_width),
            _PARTIAL_SUMS_SCHEMA,
            required_arrays,
        )
        if (self._tasks - 1) * size > DIRECT_SUM_LIMIT:
            slices = subtotals.repartition(
                math.ceil(size / slice_width), "start"
            ).groupBy("start")
            subtotals = slices.applyInArrow(sum_slice, _PARTIAL_SUMS_SCHEMA)
        collected = subtotals.toArrow()
        total = np.empty(size)
        for start in range(0, size, slice_width):
            encoded_sums = collected["subtotal"].filter(
                collected["start"].to_numpy() == start
            )
            total[start : start + slice_width] = sum_sparse_arrays(
                encoded_sums, min(slice_width, size - start)
            )
        self._release_superseded()
        return total.reshape(shape)

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily replace every block with ``transform(block)``. The next pass computes and caches the new blocks."""
        if not self.count:
            return
        # Broadcast the transform: in the closure, it and its model would ship with every task until the next checkpoint.
        apart = self._apart
        broadcast_transform = self.spark.sparkContext.broadcast(
            cloudpickle.dumps(transform)
        )
        transformed = self.scan(
            lambda blocks: serialize_blocks(
                map(pickle.loads(broadcast_transform.value), blocks), apart
            ),
            self._schema,
        )
        self._replace(
            transformed
            if self._changes % _CHECKPOINT_INTERVAL
            else checkpoint_rows(transformed)
        )
        self._changes += 1

    def _replace(self, table: DataFrame) -> None:
        self._superseded.append(self._table)
        self._table, self._views = table.persist(), {}

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()
