"""Serialization of many small integer records into a single shuffle row.

With one Spark row per corpus word, each row would cost several times the size of its record. Records for the
same bucket are therefore packed into one binary value, using the narrowest integer type for each field's range.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from reelmill.llm.kernels.arrays import Columns, mix64, rebatch, find_runs

SCHEMA = "bucket BIGINT, bases ARRAY<BIGINT>, widths ARRAY<BIGINT>, records BINARY"

# Number of records to buffer before partitioning them into buckets.
_MAX_BUFFERED_RECORDS = 1 << 20


def hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash arbitrary 64-bit keys uniformly into ``num_buckets`` buckets."""
    return ((mix64(keys).view(np.uint64) >> 32) * np.uint64(num_buckets) >> 32).view(
        np.int64
    )


def serialize_buckets(batches: Iterable[Columns]) -> Iterator[pa.RecordBatch]:
    """Pack 64-bit integer columns into ``SCHEMA`` rows. The first column is the bucket ID."""
    for bucket_ids, *fields in rebatch(batches, _MAX_BUFFERED_RECORDS):
        sort_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
        order = sort_keys & 0xFFFFFFFF
        bucket_ids = sort_keys >> 32
        bases = [int(field.min()) for field in fields]
        widths = [
            np.min_scalar_type(int(field.max()) - base).itemsize
            for field, base in zip(fields, bases)
        ]
        records = np.empty(len(order), _record_dtype(widths))
        for name, field, base in zip(records.dtype.names, fields, bases):
            records[name] = field.take(order) - base
        starts, _ = find_runs(bucket_ids)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[starts],
                "bases": [bases] * len(starts),
                "widths": [widths] * len(starts),
                "records": [part.tobytes() for part in np.split(records, starts[1:])],
            }
        )


def deserialize_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Unpack ``SCHEMA`` rows into one set of columns per bucket. The rows must be sorted by bucket."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), *batch.columns[1:])
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        unpacked = [
            _open(*(value.as_py() for value in bucket_row[1:]))
            for bucket_row in bucket_rows
        ]
        yield [np.concatenate(field) for field in zip(*unpacked)]


def _record_dtype(widths: list[int]) -> np.dtype:
    return np.dtype([("", f"<u{width}") for width in widths])


def _open(bases: list[int], widths: list[int], packed: bytes) -> Columns:
    records = np.frombuffer(packed, _record_dtype(widths))
    return [
        records[name].astype(np.int64) + base
        for name, base in zip(records.dtype.names, bases)
    ]
