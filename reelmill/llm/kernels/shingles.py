"""Shingle sets as sorted hash arrays, prefix filtering, and Jaccard comparison of the sets in a tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelmill.llm.kernels.arrays import (
    Columns,
    KeyHashTable,
    sizes_to_offsets,
    ranges,
    find_runs,
    segment_sums,
)
from reelmill.llm.kernels.grams import HotNgrams, find_repeated_ngrams
from reelmill.llm.kernels.text import Words, hash_ngrams


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingle hashes after ASCII lowercasing.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = Words([text.lower() for text in texts])
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            shingles = np.sort(ngrams[start : end - shingle_size + 1])
            duplicates = np.flatnonzero(shingles[1:] == shingles[:-1])
            sets.append(
                np.delete(shingles, duplicates) if len(duplicates) else shingles
            )
        else:
            sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
    return sets


def find_shared_shingles(
    codes: np.ndarray, doc_ids: np.ndarray, hot_ngrams: HotNgrams
) -> Columns:
    """Return the document ID, frequency and representative (first) document ID of a bucket's shared shingle occurrences."""
    rows, sizes = find_repeated_ngrams(codes)
    starts = sizes_to_offsets(sizes)[:-1]
    doc_ids = doc_ids[rows]
    frequencies = sizes.copy()
    representative_ids = np.minimum.reduceat(doc_ids, starts)
    index = ~codes[rows[starts]]
    frequencies[index >= 0], representative_ids[index >= 0] = (
        hot_ngrams.times[index[index >= 0]],
        hot_ngrams.holders[index[index >= 0]],
    )
    return doc_ids, np.repeat(frequencies, sizes), np.repeat(representative_ids, sizes)


def count_remaining_shingles(
    doc_ids: np.ndarray, frequencies: np.ndarray, representative_ids: np.ndarray
) -> Columns:
    """For each (document, representative) pair, count the document's shingles from the pair's rarest shingle onward.

    Shingles are sorted by frequency and then by representative ID, so the order is consistent across documents.
    """
    order = np.lexsort((representative_ids, frequencies, doc_ids))
    doc_ids = doc_ids[order]
    representative_ids = representative_ids[order]
    starts, _ = find_runs(doc_ids, representative_ids)
    remaining = np.searchsorted(doc_ids, doc_ids[starts], "right") - starts
    order = np.lexsort((representative_ids[starts], doc_ids[starts]))
    doc_ids = doc_ids[starts[order]]
    representative_ids = representative_ids[starts[order]]
    remaining = remaining[order]
    first_rows, _ = find_runs(doc_ids, representative_ids)
    return doc_ids[first_rows], representative_ids[first_rows], remaining[first_rows]


def matches_fingerprint(members: pa.Table, sets: Sequence[np.ndarray]) -> np.ndarray:
    """Check each pool member's recorded shingle count. A mismatch means a different text has the same ID."""
    return members["n_shingles"].to_numpy() == [len(shingles) for shingles in sets]


def find_majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def compute_core_mask(
    sets: Sequence[np.ndarray],
    references: Sequence[np.ndarray],
    threshold_pct: int,
    all_pairs: bool,
) -> list[bool]:
    """Flag the sets close enough to the center of ``references`` to skip pairwise comparison with each other.

    With ``all_pairs``, every flagged pair must match. Jaccard distance is a metric, so this holds within half the
    allowed distance of any one set. Otherwise only connectivity is needed, so matching the most central reference is enough.
    """

    def jaccard_pct(left: np.ndarray, right: np.ndarray) -> Fraction:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return Fraction(100 * overlap, len(left) + len(right) - overlap or 1)

    center, min_similarity = find_majority_shingles(references), Fraction(
        100 + threshold_pct, 2
    )
    if not all_pairs:
        center, min_similarity = (
            max(references, key=lambda ref: (jaccard_pct(ref, center), ref.tobytes())),
            threshold_pct,
        )
    return [jaccard_pct(shingles, center) >= min_similarity for shingles in sets]


class Tile:
    """A block of similarly sized, non-empty shingle sets, each with a hashed bitmap of at least one bit per element."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        num_bits = max(64, 1 << int(self.sizes.max()).bit_length())
        bitmaps = np.zeros((len(sets), num_bits), bool)
        bitmaps[
            np.repeat(np.arange(len(sets)), self.sizes),
            np.concatenate(sets) & num_bits - 1,
        ] = True
        self._bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)

        # XORing two sets with a third preserves their symmetric difference. For near-duplicates, the deltas
        # from the majority set are much smaller than the sets themselves.
        majority = find_majority_shingles(sets)
        deltas = [
            np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets
        ]
        self._deviations = np.concatenate(deltas)
        self._lengths = np.array([len(delta) for delta in deltas])
        self._starts = sizes_to_offsets(self._lengths)

    def overlap_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return upper bounds on the intersection sizes: each differing bitmap bit implies an unshared element."""
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        return (self.sizes[row] + self.sizes[candidates] - hamming_distances) // 2

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact intersection sizes by intersecting sorted arrays."""
        delta = self._deviations[self._starts[row] : self._starts[row + 1]]
        lengths = self._lengths[candidates]
        diff_sizes = len(delta) + lengths
        if len(delta):
            candidate_deltas = self._deviations[
                ranges(self._starts[candidates], lengths)
            ]
            is_shared = (
                delta.take(np.searchsorted(delta, candidate_deltas), mode="clip")
                == candidate_deltas
            )
            diff_sizes -= 2 * segment_sums(is_shared, sizes_to_offsets(lengths))
        return (self.sizes[row] + self.sizes[candidates] - diff_sizes) // 2

    def links(
        self, is_left: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left-side row with the rows whose Jaccard similarity to it is at least ``threshold_pct`` percent.
        Candidates are the right-side rows or, if there are none, the later rows."""
        right_rows = np.flatnonzero(~is_left)
        all_rows = np.arange(len(is_left))
        for row in np.flatnonzero(is_left):
            candidates = right_rows if len(right_rows) else all_rows[row + 1 :]
            for overlap_fn in (self._smaller_sizes, self.overlap_bounds, self.overlaps):
                overlaps = overlap_fn(row, candidates)
                candidates = candidates[
                    100 * overlaps
                    >= threshold_pct
                    * (self.sizes[row] + self.sizes[candidates] - overlaps)
                ]
                if not len(candidates):
                    break
            else:
                yield row, candidates

    def _smaller_sizes(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return np.minimum(self.sizes[row], self.sizes[candidates])


def summarize_links(
    links: Iterator[tuple[int, np.ndarray]],
    doc_ids: np.ndarray,
    copy_counts: np.ndarray,
    earlier_pools: Columns,
) -> tuple[np.ndarray, np.ndarray]:
    """For each set in a tile, return the smallest ID in its local connected component and its linked document count.

    ``earlier_pools`` lists, as values and offsets, each set's pools that precede this tile's pool. A pair that shares
    an earlier pool is counted there instead.
    """
    roots = doc_ids.copy()
    counts = np.zeros(len(doc_ids), np.int64)
    pools, offsets = earlier_pools
    for row, neighbors in links:
        linked_roots = np.append(roots[neighbors], roots[row])
        if linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
        if offsets[row] < offsets[row + 1]:
            is_shared = (
                KeyHashTable(pools[offsets[row] : offsets[row + 1]]).find(pools) >= 0
            )
            neighbors = neighbors[segment_sums(is_shared, offsets)[neighbors] == 0]
        counts[row] += copy_counts[neighbors].sum()
        counts[neighbors] += copy_counts[row]
    return roots, counts
