"""An FM-index over the words of one shard, with vectorized backward search."""

import numpy as np

from reelmill.llm.kernels.arrays import sizes_to_offsets

SEPARATOR = 0

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """An integer sequence stored as a wavelet matrix, with one level per bit of the largest value."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        values = values.astype(np.int32)
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = values & 1 << shift != 0
            words = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            rank_samples = sizes_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (shift, words, rank_samples, len(values) - rank_samples[-1])
            )
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    @property
    def nbytes(self) -> int:
        """The size in bytes of the bit vectors and their rank samples."""
        return sum(
            words.nbytes + rank_samples.nbytes
            for _, words, rank_samples, _ in self._levels
        )

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank at the given position, plus the start offset of that value's leaf."""
        for shift, words, rank_samples, num_zeros in self._levels:
            rank1 = _rank(words, rank_samples, positions)
            positions = positions - rank1
            positions += (num_zeros + rank1 - positions) * (values >> shift & 1)
        return positions

    def minima(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range ``[bounds[0], bounds[1])``. Ranges must be non-empty."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for _, words, rank_samples, num_zeros in self._levels:
            rank1 = _rank(words, rank_samples, bounds)
            bounds = bounds - rank1
            only_ones = bounds[0] == bounds[1]
            bounds += (num_zeros + rank1 - bounds) * only_ones
            min_values += min_values + only_ones
        return min_values


def _rank(
    words: np.ndarray, rank_samples: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_indices = positions >> 6
    return rank_samples.take(word_indices) + np.bitwise_count(
        words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Separators rank by position, so the longest passage bounds the iterations."""
    is_separator = symbols == SEPARATOR
    ranks = np.where(
        is_separator, np.cumsum(is_separator), symbols + is_separator.sum()
    )
    prefix_length = 1
    while True:
        keys = ranks * (ranks.max() + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(symbols):
            return order
        prefix_length *= 2


class FmIndex:
    """Stores the Burrows-Wheeler transform and the suffix array as wavelet trees; the text itself is not kept.

    The text consists of passages of positive symbols, each terminated by ``SEPARATOR``.
    """

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._positions = WaveletTree(suffix_array)
        symbol_offsets = sizes_to_offsets(np.bincount(symbols))[:-1]
        self._leaf_to_row = symbol_offsets - self._transform.descend(
            np.arange(len(symbol_offsets)), np.zeros_like(symbol_offsets)
        )

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, cutoffs: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``query[:end]`` with a match ending before its cutoff.

        Lengths are capped at ``max_length``. The query uses the text's format and alphabet; no match spans a separator.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.tile([[0], [self._size]], len(ends))
        length = 0
        while len(active) and length < max_length:
            length += 1
            symbols = query[ends[active] - length]
            occurrences = bounds[1] - bounds[0]
            bounds = (
                self._transform.descend(symbols, bounds) + self._leaf_to_row[symbols]
            )
            has_match = (bounds[0] < bounds[1]) & (symbols != SEPARATOR)
            # The earliest occurrence can change only if the range narrowed, so recheck the cutoff only there.
            narrowed = np.flatnonzero(has_match & (bounds[1] - bounds[0] < occurrences))
            has_match[narrowed] = (
                self._positions.minima(bounds.take(narrowed, axis=1)) + length
                < cutoffs[active[narrowed]]
            )
            active = active[has_match]
            bounds = bounds.compress(has_match, axis=1)
            lengths[active] = length
        return lengths
