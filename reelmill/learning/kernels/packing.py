"""Conversions between Arrow record batches, blocks of NumPy arrays, and blocks serialized into binary columns."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

# One array per column. The last axis of each array indexes the block's rows.
Block = dict[str, np.ndarray]


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a null-free column to NumPy. Equal-length lists become a matrix with one row per list position."""
    if pa.types.is_list(column.type):
        return np.ascontiguousarray(
            column.flatten().to_numpy().reshape(len(column), -1).T
        )
    return column.to_numpy(zero_copy_only=False)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[Block]:
    """Rechunk ``batches`` into blocks of ``max_rows`` rows. The last block may be smaller."""

    def to_block(table: pa.Table) -> Block:
        return {
            name: to_numpy(table[name].combine_chunks()) for name in table.schema.names
        }

    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while len(table) >= max_rows:
            yield to_block(table[:max_rows])
            table = table[max_rows:]
        buffered_batches = table.to_batches() if len(table) else []
    if buffered_batches:
        yield to_block(pa.Table.from_batches(buffered_batches))


def serialize_blocks(
    blocks: Iterable[Block], separate_arrays: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Serialize each block to one row, with a column for each of ``separate_arrays`` and the rest in ``block``."""
    for block in blocks:
        arrays_by_column = {
            "block": {
                name: block[name] for name in block if name not in separate_arrays
            }
        }
        arrays_by_column |= {name: {name: block[name]} for name in separate_arrays}
        yield pa.record_batch(
            {
                column: [pickle.dumps(arrays, protocol=5)]
                for column, arrays in arrays_by_column.items()
            }
        )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize blocks from any subset of the columns produced by :func:`serialize_blocks`."""
    # Workers run GC after every task, which takes longer than a short pass unless the loaded modules are frozen.
    if not gc.get_freeze_count():
        gc.freeze()
    for batch in batches:
        for row in zip(*batch.columns):
            yield {
                name: array
                for payload in row
                for name, array in pickle.loads(payload.as_buffer()).items()
            }


def add_blocks(
    measure: Callable[[Block], np.ndarray],
    shape: tuple[int, ...],
    width: int,
    blocks: Iterable[Block],
) -> Iterator[pa.RecordBatch]:
    """Sum ``measure`` over this task's blocks, emitting a (``task``, ``start``, ``subtotal``) row per ``width`` values."""
    subtotal = np.zeros(shape)
    with np.errstate(all="ignore"):
        for block in blocks:
            subtotal += measure(block)
    partition_id = TaskContext.get().partitionId()
    starts = list(range(0, subtotal.size, width))
    encoded_slices = [
        encode_sparse_array(subtotal.ravel()[start : start + width]) for start in starts
    ]
    yield pa.record_batch(
        {
            "task": [partition_id] * len(starts),
            "start": starts,
            "subtotal": encoded_slices,
        }
    )


def encode_sparse_array(sums: np.ndarray) -> bytes:
    """Encode a 1-D array's nonzero values: small counts as uint16, the rest as float64, and positions as bitmasks."""
    with np.errstate(invalid="ignore"):
        counts = sums.astype(np.uint16)
    needs_float = counts != sums
    encodings = (counts, (counts > 0) & ~needs_float), (sums, needs_float)
    return pickle.dumps(
        [(values.compress(mask), np.packbits(mask)) for values, mask in encodings],
        protocol=5,
    )


def sum_sparse_arrays(encoded_arrays: pa.ChunkedArray, size: int) -> np.ndarray:
    """Sum arrays of length ``size`` encoded by :func:`encode_sparse_array`, in the given order."""
    total = np.zeros(size)
    for payload in encoded_arrays:
        for values, bitmask in pickle.loads(payload.as_buffer()):
            total[np.flatnonzero(np.unpackbits(bitmask).view(bool))] += values
    return total
