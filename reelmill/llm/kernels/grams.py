"""Frequent word n-gram counting and skew-aware assignment of n-gram occurrences to shuffle buckets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelmill.llm.kernels.arrays import Columns, KeyHashTable, rebatch, find_runs
from reelmill.llm.kernels.parcels import hash_to_bucket

NGRAM_COUNT_SCHEMA = "doc_id BIGINT, gram BIGINT, times BIGINT"

# Report an n-gram if it occurs at least _TALLIED_TIMES times in a batch of _TALLIED_GRAMS n-grams.
_TALLIED_TIMES, _TALLIED_GRAMS = 3, 1 << 20


def count_frequent_ngrams(batches: Iterable[Columns]) -> Iterator[pa.RecordBatch]:
    """Count the locally frequent n-grams in (n-gram, document ID) columns, keeping one document ID for each."""
    for ngrams, doc_ids in rebatch(batches, _TALLIED_GRAMS):
        sorted_ngrams = np.sort(ngrams)
        lag = _TALLIED_TIMES - 1
        frequent, excess = np.unique(
            sorted_ngrams[lag:][sorted_ngrams[lag:] == sorted_ngrams[:-lag]],
            return_counts=True,
        )
        first_doc_ids = np.zeros(len(frequent) + 1, np.int64)
        first_doc_ids[KeyHashTable(frequent).find(ngrams)[::-1]] = doc_ids[::-1]
        yield pa.record_batch(
            {"doc_id": first_doc_ids[:-1], "gram": frequent, "times": excess + lag}
        )


class HotNgrams:
    """N-grams too frequent for a single task, each with an approximate count (``times``) and a representative document."""

    def __init__(
        self, ngrams: np.ndarray, times: np.ndarray, representative_ids: np.ndarray
    ):
        self.table = KeyHashTable(ngrams)
        self.times = times
        self.holders = representative_ids

    def route(
        self, ngrams: np.ndarray, doc_ids: np.ndarray, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bucket and a short code for each occurrence. Equal n-grams share both, and collisions are rare.

        Hot n-grams are bucketed by document ID instead, and coded as the bitwise complement of their table index.
        """
        hot_indices = self.table.find(ngrams)
        is_hot = hot_indices >= 0
        return hash_to_bucket(np.where(is_hot, doc_ids, ngrams), num_buckets), np.where(
            is_hot, ~hot_indices, ngrams & 0x7FFFFFFF
        )


def find_repeated_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a bucket's hot or repeated codes, grouped by code, and the size of each group."""
    sort_keys = np.sort(codes << 32 | np.arange(len(codes)))
    starts, sizes = find_runs(sort_keys >> 32)
    is_repeated = (sizes > 1) | (sort_keys[starts] < 0)
    return sort_keys[np.repeat(is_repeated, sizes)] & 0xFFFFFFFF, sizes[is_repeated]
