"""Text statistics used to assess document quality."""

from collections.abc import Sequence

import numpy as np

from reelmill.llm.kernels.arrays import KeyHashTable, mix64
from reelmill.llm.kernels.text import Words, hash_ngrams

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW_WORDS = 3


def compute_text_counts(texts: Sequence[bytes]) -> list[Sequence[int]]:
    """Compute one column for each name in ``COUNT_COLUMNS``. Blank lines are ignored."""
    words = Words(texts)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return [
        words.counts,
        [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_by_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_by_text],
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by windows that repeat within each text. Windows are compared by 64-bit hash."""
    window_starts, counts = words.windows(_REPEAT_WINDOW_WORDS)
    keys = hash_ngrams(words.hashes(), _REPEAT_WINDOW_WORDS)[window_starts] ^ np.repeat(
        mix64(np.arange(len(counts))), counts
    )
    sorted_keys = np.sort(keys)
    repeat_starts = window_starts[
        KeyHashTable(
            np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        ).find(keys)
        >= 0
    ]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.offsets))
