"""Whitespace tokenization, word hashing and n-gram hashing, vectorized over chunks of texts."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmill.llm.kernels.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, ranges

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# Words up to this length use a vectorized hash, eight bytes per step; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row ``sizes``, excluding each slice's first row, sum to less than ``max_size``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // max_size)) + 1
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([0, *boundaries, len(batch)])
        if end > start
    )


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), chunk_bytes
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class Words:
    """Texts split into words on space, tab, line feed, vertical tab, form feed and carriage return.

    Word ``i`` is ``buffer[starts[i]:ends[i]]``. Text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]``
    and bytes ``byte_offsets[t]`` to ``byte_offsets[t + 1] - 1``, both end-exclusive.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self.buffer, np.uint8)
        is_whitespace = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.byte_offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_GAMMA
            ^ uint64_view[self.starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            blocks = uint64_view[
                self.starts[pending] + offset
            ] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ blocks.view(np.int64))
            pending = pending[remaining > 8]
        long_words = self.slices(pending, pending + 1)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        ).view(np.int64)
        return hashes

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range, including the whitespace between words."""
        return [
            self.buffer[low:high]
            for low, high in zip(
                self.starts[starts].tolist(), self.ends[ends - 1].tolist()
            )
        ]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of every sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return ranges(self.offsets[:-1], counts), counts


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each run of ``ngram_size`` consecutive word hashes."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    ngrams = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += word_hashes[offset : offset + count].view(np.uint64)
    return mix64(ngrams)
