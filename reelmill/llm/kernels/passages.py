"""Split texts into passages so that identical windows share a shard, and remove duplicate ranges from texts.

A range is a document ID with the zero-based ``start`` and ``end`` of a run of its windows or words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.kernels.arrays import (
    Columns,
    sizes_to_offsets,
    ranges,
    find_runs,
    segment_sums,
)
from reelmill.llm.kernels.fm_index import SEPARATOR, FmIndex
from reelmill.llm.kernels.grams import HotNgrams
from reelmill.llm.kernels.text import Words, hash_ngrams

RANGE_COLUMNS = ["doc_id", "start", "end"]

_NO_ANCHOR = np.iinfo(np.int64).max


def get_anchor_length(window_size: int) -> int:
    """Return the anchor n-gram length: long enough to be rare, short enough for several windows to share an anchor."""
    return max(1, 2 * window_size // 5)


class Passages:
    """Runs of consecutive windows that share an anchor (minimizer): the minimum hash of a window's non-hot n-grams.

    The anchor depends only on the window's words. A window with only hot n-grams uses its own hash. Passage ``i`` has
    ``sizes[i]`` windows and begins at word ``firsts[i]`` of the chunk, which is word ``starts[i]`` of text ``rows[i]``.
    """

    def __init__(self, words: Words, hot_ngrams: HotNgrams, window_size: int):
        hashes = words.hashes()
        min_hashes = ngrams = hash_ngrams(hashes, get_anchor_length(window_size))
        ngrams[hot_ngrams.table.find(ngrams) >= 0] = _NO_ANCHOR
        covered = 1
        ngrams_per_window = window_size - get_anchor_length(window_size) + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step

        window_starts, counts = words.windows(window_size)
        rows = np.repeat(np.arange(len(counts)), counts)
        anchors = min_hashes[window_starts]
        is_hot = anchors == _NO_ANCHOR
        anchors[is_hot] = hash_ngrams(
            hashes[window_starts[is_hot, None] + np.arange(window_size)].ravel(),
            window_size,
        )[::window_size]
        run_starts, self.sizes = find_runs(rows, anchors)
        self.rows = rows[run_starts]
        self.anchors = anchors[run_starts]
        self.is_hot = is_hot[run_starts]
        self.firsts = window_starts[run_starts]
        self.starts = self.firsts - words.offsets[self.rows]
        # A passage can only contain duplicate windows if its anchor occurs in it more than once.
        ngram_counts = self.sizes + ngrams_per_window - 1
        is_anchor = ngrams[ranges(self.firsts, ngram_counts)] == np.repeat(
            self.anchors, ngram_counts
        )
        self.may_repeat_itself = (
            segment_sums(is_anchor, sizes_to_offsets(ngram_counts)) > 1
        )


def merge_ranges(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Columns:
    """Merge overlapping or adjacent ranges within each document and return them sorted."""
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    starts = np.sort(doc_indices << 32 | starts)
    ends = np.sort(doc_indices << 32 | ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return (
        unique_ids[starts[is_start] >> 32],
        starts[is_start] & 0xFFFFFFFF,
        ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def split_duplicates(
    doc_ids: np.ndarray, starts: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each passage's first occurrence, in corpus order, and of duplicates at later positions."""
    order = np.lexsort((starts, doc_ids))
    text_codes = texts.dictionary_encode().indices.to_numpy()
    first_indices = np.unique(text_codes[order], return_index=True)[1]
    first_rows = order[first_indices][text_codes]
    return order[np.sort(first_indices)], np.flatnonzero(
        (doc_ids != doc_ids[first_rows]) | (starts != starts[first_rows])
    )


def find_repeated_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and word offset of each window that also occurs earlier.

    The passages, which must be in corpus order, are indexed and then streamed through the FM-index. A window is a
    repeat if the matching statistic at its end, against the preceding text, reaches ``window_size``. Two searches
    resolve most of a passage: a mismatch in the first window rules out every window spanning it, and the last
    window's match confirms every window it contains.
    """
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    counts = word_lists.value_lengths().to_numpy()
    word_ids = (
        word_lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    stream = np.insert(word_ids, np.cumsum(counts), SEPARATOR)
    passage_starts = sizes_to_offsets(counts + 1)[:-1]
    index = FmIndex(stream)
    low = passage_starts + window_size
    high = passage_starts + counts

    def get_match_lengths(ends: np.ndarray, max_length: int) -> np.ndarray:
        return index.matching_statistics(stream, ends, ends, max_length)

    low += window_size - get_match_lengths(low, window_size)
    low, high = low[low <= high], high[low <= high]
    covered = np.maximum(get_match_lengths(high, 2 * window_size) - window_size + 1, 0)
    candidates = ranges(low, high - low + 1 - np.maximum(covered, 1))
    starts = (
        np.concatenate(
            [
                ranges(high - covered + 1, covered),
                candidates[get_match_lengths(candidates, window_size) == window_size],
            ]
        )
        - window_size
    )
    passage_indices = np.searchsorted(passage_starts, starts, "right") - 1
    return passage_indices, starts - passage_starts[passage_indices]


def remove_word_spans(
    texts: Sequence[bytes], spans: Sequence[list[dict] | None]
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Remove word spans and return the cleaned texts, their original word counts and their removed word counts.

    Each text's spans must be sorted. Whitespace following a span is removed with it.
    """
    words = Words(texts)
    cleaned_texts = list(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in (row for row, row_spans in enumerate(spans) if row_spans):
        word_starts = [
            *(
                words.starts[words.offsets[row] : words.offsets[row + 1]]
                - words.byte_offsets[row]
            ).tolist(),
            None,
        ]
        parts, cursor = [], 0
        for span in (span for span in spans[row] if span["start"] < words.counts[row]):
            end = min(span["end"], words.counts[row])
            parts.append(texts[row][cursor : word_starts[span["start"]]])
            cursor = len(texts[row]) if word_starts[end] is None else word_starts[end]
            removed_counts[row] += end - span["start"]
        cleaned_texts[row] = b"".join([*parts, texts[row][cursor:]])
    return cleaned_texts, words.counts, removed_counts
