r"""Split texts into pretokens according to this pattern, without using a regex engine:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's limited lookahead. Each class defines a
state transition function. Composition is associative, so a parallel prefix scan computes the state at every position.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# LEAD is a space and LAST_WHITE is any other whitespace, when followed by non-whitespace. QUOTE_ONE and QUOTE_TWO are
# apostrophes followed by a one- or two-letter contraction suffix.
LETTER, NUMBER, OTHER, WHITE, LEAD, LAST_WHITE, QUOTE_ONE, QUOTE_TWO = CLASSES = range(
    8
)
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_WHITE,
    AFTER_LEAD,
    BETWEEN,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES = range(8)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# The pattern's contraction suffixes, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of ``char_class``, and whether that code point starts a pretoken."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (LEAD, LAST_WHITE):
        return (AFTER_LEAD if char_class == LEAD else BETWEEN), True
    if char_class in (QUOTE_ONE, QUOTE_TWO) and state not in (IN_OTHERS, AFTER_LEAD):
        return (ONE_TO_GO if char_class == QUOTE_ONE else TWO_TO_GO), True
    run_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, WHITE: IN_WHITE}.get(
        char_class, IN_OTHERS
    )
    return run_state, state not in (run_state, AFTER_LEAD)


def _classify_code_points() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    # Work in batches: creating a string for every code point at once would use 100x the memory of the result.
    for code_points in np.array_split(
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES), 64
    ):
        characters = pa.array(list(code_points.tobytes().decode("utf-32-le")))
        for char_class, predicate in (
            (LETTER, pc.utf8_is_alpha),
            (NUMBER, pc.utf8_is_numeric),
        ):
            classes[
                code_points[predicate(characters).to_numpy(zero_copy_only=False)]
            ] = char_class
    classes[_WHITE_SPACE] = WHITE
    return classes


class Pretokenizer:
    """A finite-state pretokenizer with lookup tables for character classes and composed transition functions.

    Function ``s`` always returns state ``s``, and function ``len(STATES) + c`` is the transition for class ``c``.
    """

    def __init__(self):
        self._classes = _classify_code_points()
        transitions = np.array(
            [
                [_next_state(state, char_class) for char_class in CLASSES]
                for state in STATES
            ],
            np.uint8,
        )
        self._next = transitions[..., 0]
        self._starts = transitions[..., 1].astype(bool)
        functions = [(state,) * len(STATES) for state in STATES] + list(
            map(tuple, self._next.T.tolist())
        )
        for function in functions:
            candidates = dict.fromkeys(
                map(tuple, self._next[list(function)].T.tolist())
            )
            functions += [
                candidate for candidate in candidates if candidate not in functions
            ]
        composed = [
            [functions.index(tuple(second[s] for s in first)) for second in functions]
            for first in functions
        ]
        self._composed = np.array(composed, np.uint16)

    def boundaries(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        """Return the byte offset of every pretoken in ``data``, a buffer of concatenated UTF-8 texts."""
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[np.searchsorted(byte_offsets, text_starts)] = is_text_boundary[
            -1
        ] = True
        classes = self._classify(code_points, is_text_boundary)
        start_indices = np.flatnonzero(is_text_boundary[:-1])

        scanned = classes.astype(np.uint16) + len(STATES)
        scanned[start_indices] = self._next[BETWEEN, classes[start_indices]]
        stride = 1
        # Earlier input cannot affect a constant function, so the scan stops once all functions are constant.
        while scanned.max(initial=0) >= len(STATES):
            scanned[stride:] = self._composed.take(
                scanned[:-stride] * len(self._composed) + scanned[stride:]
            )
            stride *= 2
        prev_states = np.roll(scanned, 1)
        prev_states[start_indices] = BETWEEN
        return byte_offsets.compress(
            self._starts.take(prev_states * len(CLASSES) + classes)
        )

    def _classify(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_whitespace = classes == WHITE
        is_last_whitespace = (
            is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_boundary[1:]
        )
        classes += is_last_whitespace * np.uint8(LAST_WHITE - WHITE)
        classes -= (is_last_whitespace & (code_points == ord(" "))) * np.uint8(
            LAST_WHITE - LEAD
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            classes[matches] = QUOTE_ONE if len(suffix) == 1 else QUOTE_TWO
        return classes
