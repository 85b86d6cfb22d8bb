"""Utilities for flat arrays segmented by offsets, and hash lookups of 64-bit keys."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

Columns = Sequence[np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def rebatch(batches: Iterable[Columns], min_rows: int) -> Iterator[Columns]:
    """Concatenate consecutive batches until they reach ``min_rows``. The last may be smaller, but none is empty."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            combined, buffer, num_rows = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield combined
    if num_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


class KeyHashTable:
    """A linear-probing hash table over distinct 64-bit keys, with vectorized lookups."""

    def __init__(self, keys: np.ndarray):
        # An empty slot holds -1, which indexes the sentinel key at the end.
        self.keys = np.append(keys.astype(np.int64), 0)
        self._bits = (3 * len(keys) + 1).bit_length()
        home_slots = self._homes(self.keys[:-1])
        order = np.argsort(home_slots)
        ranks = np.arange(len(keys))
        self._slots = np.full((1 << self._bits) + len(keys) + 1, -1, np.int32)
        self._slots[np.maximum.accumulate(home_slots[order] - ranks) + ranks] = order

    def __len__(self) -> int:
        return len(self.keys) - 1

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        slots = self._homes(keys)
        indices = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero((indices >= 0) & (self.keys.take(indices) != keys))
        while len(pending):
            slots[pending] += 1
            indices[pending] = probed = self._slots.take(slots[pending])
            pending = pending[(probed >= 0) & (self.keys.take(probed) != keys[pending])]
        return indices

    def members(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up segmented keys, dropping missing ones, and return their indices and the new segment offsets."""
        indices = self.find(keys)
        present = np.flatnonzero(indices >= 0)
        return indices[present], np.searchsorted(present, offsets)
