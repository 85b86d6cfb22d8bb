"""Vectorized generation and counting of integer id pairs, which is much faster than using one row per pair.

This module is pickled by value with task closures, so it must not import any other part of the package.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of pairs a task processes at a time.
HELD_PAIRS = 500_000

BUCKETED_PAIRS_SCHEMA = "bucket BIGINT, movie_id ARRAY<BIGINT>, other_id ARRAY<BIGINT>, n_users ARRAY<BIGINT>"
PAIR_COUNTS_SCHEMA = "movie_id BIGINT, other_id BIGINT, n_users BIGINT"

_COLUMNS = ["movie_id", "other_id", "n_users"]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def deal(buckets: int, tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of each tile's ``anchors`` and ``others``, and hash-partition them into ``buckets`` by both ids.

    In a ``diagonal`` tile, ``others`` starts with the anchors, and each anchor is paired only with later elements.
    """
    for batch in tiles:
        for anchor_ids, other_ids in _pairs(batch):
            counts = _sum_pair_counts(
                np.minimum(anchor_ids, other_ids),
                np.maximum(anchor_ids, other_ids),
                np.ones(len(anchor_ids), np.int64),
            )
            bucket_ids = _hash_to_bucket(*counts[:2], buckets)
            order, bucket_sizes = np.argsort(bucket_ids, kind="stable"), np.bincount(
                bucket_ids
            )
            non_empty_buckets = np.flatnonzero(bucket_sizes)
            offsets = np.append(0, bucket_sizes[non_empty_buckets].cumsum()).astype(
                np.int32
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, column.take(order))
                for column in counts
            )
            yield pa.record_batch(
                [non_empty_buckets, *list_arrays], ["bucket", *_COLUMNS]
            )


def add_up(buckets: int, dealt: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge bucket-sorted :func:`deal` output into one row per pair, buffering only the current bucket."""
    buffered = [np.empty(0, np.int64)] * len(_COLUMNS)
    for batch in dealt:
        for row_slice in _batch_slices(batch["n_users"].value_lengths().to_numpy()):
            rows = batch[row_slice]
            counts = _sum_pair_counts(
                *(
                    np.append(values, rows[name].flatten().to_numpy())
                    for values, name in zip(buffered, _COLUMNS)
                )
            )
            in_current_bucket = (
                _hash_to_bucket(*counts[:2], buckets) == rows["bucket"][-1].as_py()
            )
            buffered = [column[in_current_bucket] for column in counts]
            if not in_current_bucket.all():
                yield pa.record_batch(
                    [column[~in_current_bucket] for column in counts], _COLUMNS
                )
    yield pa.record_batch(buffered, _COLUMNS)


def _pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    anchors, others = (
        tiles[side].flatten().to_numpy() for side in ("anchors", "others")
    )
    n_anchors, n_others = (
        tiles[side].value_lengths().to_numpy() for side in ("anchors", "others")
    )
    tile_indices = np.repeat(np.arange(len(tiles)), n_anchors)
    anchor_positions = (
        np.arange(len(tile_indices)) - (n_anchors.cumsum() - n_anchors)[tile_indices]
    )
    n_pairs = (
        n_others[tile_indices]
        - (anchor_positions + 1)
        * tiles["diagonal"].to_numpy(zero_copy_only=False)[tile_indices]
    )
    end_offsets = n_others.cumsum()[tile_indices]
    for anchor_slice in _batch_slices(n_pairs):
        offsets = np.repeat(
            end_offsets[anchor_slice] - n_pairs[anchor_slice].cumsum(),
            n_pairs[anchor_slice],
        )
        yield np.repeat(anchors[anchor_slice], n_pairs[anchor_slice]), others.take(
            offsets + np.arange(len(offsets))
        )


def _batch_slices(sizes: np.ndarray) -> list[slice]:
    """Split rows into slices whose ``sizes`` sum to about ``HELD_PAIRS``, skipping slices that sum to zero."""
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // HELD_PAIRS)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if sizes[start:end].any()
    ]


def _sum_pair_counts(
    low: np.ndarray, high: np.ndarray, n: np.ndarray
) -> list[np.ndarray]:
    min_id = int(low.min())
    fits_packed_key = int(high.max()) - min_id < 1 << 31
    order = (
        np.argsort((low - min_id) << 32 | (high - min_id))
        if fits_packed_key
        else np.lexsort((high, low))
    )
    low, high = low.take(order), high.take(order)
    group_starts = np.flatnonzero(
        np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
    )
    return [
        low.take(group_starts),
        high.take(group_starts),
        np.add.reduceat(n.take(order), group_starts),
    ]


def _hash_to_bucket(low: np.ndarray, high: np.ndarray, buckets: int) -> np.ndarray:
    hashes = (
        low.view(np.uint64) * _HASH_MULTIPLIER + high.view(np.uint64)
    ) * _HASH_MULTIPLIER
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
