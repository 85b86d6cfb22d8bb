"""Encode texts as 64-bit keys of the events that a language model predicts, with per-text offsets."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from reelmill.llm.kernels.arrays import Columns, sizes_to_offsets, ranges, find_runs
from reelmill.llm.kernels.text import Words

# This byte never occurs in UTF-8, so it serves as both start padding and end-of-text marker.
BOUNDARY = b"\xff"
_END_OF_WORDS = 0

# A task flushes its partial counts once it has buffered this many distinct keys.
_MAX_BUFFERED_KEYS = 1 << 20


def word_events(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ASCII-lowercased word and append an end-of-text key to each text."""
    words = Words([text.lower() for text in texts])
    return np.insert(
        words.hashes(), words.offsets[1:], _END_OF_WORDS
    ), sizes_to_offsets(words.counts + 1)


def byte_events(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack a key per ASCII-lowercased byte and end marker: a leading 1 bit, ``order`` context bytes, and the byte."""
    buffer = b"".join(
        [bytes(7), *(BOUNDARY * order + text.lower() + BOUNDARY for text in texts)]
    )
    windows = np.ndarray(len(buffer) - 7, ">i8", buffer, strides=(1,)).astype(np.int64)
    sizes = np.array([len(text) + 1 for text in texts])
    marker_bit = 1 << 8 * (order + 1)
    keys = np.delete(
        windows,
        ranges(sizes_to_offsets(sizes + order)[:-1], np.full(len(sizes), order)),
    )
    keys &= marker_bit - 1
    keys |= marker_bit
    return keys, sizes_to_offsets(sizes)


def aggregate_counts(key_batches: Iterable[np.ndarray]) -> Iterator[Columns]:
    """Yield distinct keys and their partial counts, aggregated over as many batches as fit in the buffer."""
    buffer = []
    for keys in key_batches:
        buffer.append(np.unique(keys, return_counts=True))
        if (
            sum(len(distinct_keys) for distinct_keys, _ in buffer)
            >= 3 * _MAX_BUFFERED_KEYS // 2
        ):
            buffer = [_merge_counts(buffer)]
            if len(buffer[0][0]) >= _MAX_BUFFERED_KEYS:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partial_counts: list[Columns]) -> Columns:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
