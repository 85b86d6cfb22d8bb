"""Hashed term features for text classification."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.kernels.arrays import find_runs
from reelmill.llm.kernels.text import Words

TERM_BITS = 40
# A word's prefix serves as its stem, covering inflections and compounds, including those unseen in training.
STEM_BYTES = 4

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# UTF-8 encodings of Latin-1 punctuation and of general punctuation such as dashes and curly quotes.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]"), re.compile(
    rb"\xe2\x80[\x80-\xbf]"
)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, strip punctuation, and return its distinct word and stem hashes as values and offsets."""
    normalized = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ]
    for pattern in _MULTIBYTE_PUNCTUATION:
        normalized = [pattern.sub(b" ", text) for text in normalized]
    words = Words(normalized)
    mask = (1 << TERM_BITS) - 1
    rows = np.repeat(np.arange(len(normalized)), words.counts) << TERM_BITS
    keys = np.sort(
        np.concatenate(
            [rows | words.hashes() & mask, rows | ~words.hashes(STEM_BYTES) & mask]
        )
    )
    keys = keys[find_runs(keys)[0]]
    return keys & mask, np.searchsorted(
        keys, np.arange(len(normalized) + 1) << TERM_BITS
    )
