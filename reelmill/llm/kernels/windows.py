"""Best-fit bin packing of token pieces into a bounded number of open windows (bins)."""

from bisect import bisect_left, insort
from itertools import count
from typing import NamedTuple

import pyarrow as pa

ID_BYTES = 4

_PACKED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class Piece(NamedTuple):
    """A slice of ``length`` consecutive token ids from a document, stored as little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        """Return the token slice ``[start, end)``, with positions relative to this piece."""
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return self._replace(
            start=self.start + start, length=len(ids) // ID_BYTES, ids=ids
        )


class SequencePacker:
    """Packs pieces into up to ``open_windows`` windows of ``capacity`` tokens. Sequence ids start at ``first_id``."""

    def __init__(
        self, capacity: int, open_windows: int, max_padding: int, first_id: int
    ):
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self._sequence_ids = count(first_id)
        self._ages = count()
        self._open: list[tuple[int, int, list[Piece]]] = (
            []
        )  # (free space, creation order, pieces), fullest first
        self._placed: list[tuple] = []

    def add(self, piece: Piece) -> None:
        """Emit the piece's full-length sequences and place the remainder in the fullest window that fits it."""
        remainder_start = piece.length - piece.length % self._capacity
        for start in range(0, remainder_start, self._capacity):
            self._emit([piece.part(start, start + self._capacity)])
        if remainder_start < piece.length:
            self._place(piece.part(remainder_start, piece.length))

    def _place(self, piece: Piece) -> None:
        best_fit = bisect_left(self._open, (piece.length,))
        if best_fit == len(self._open) >= self._open_windows:
            piece = self._emit_fullest(piece)
            best_fit = bisect_left(self._open, (piece.length,))
        free_space, creation_order, pieces = (
            self._open.pop(best_fit)
            if best_fit < len(self._open)
            else (self._capacity, next(self._ages), [])
        )
        pieces.append(piece)
        if free_space == piece.length:
            self._emit(pieces)
        else:
            insort(self._open, (free_space - piece.length, creation_order, pieces))

    def _emit_fullest(self, pending: Piece) -> Piece:
        """Emit the fullest window and return the unplaced part of ``pending``.

        If the window's padding would exceed ``max_padding``, fill it with a prefix of ``pending`` first.
        """
        free_space, _, pieces = self._open.pop(0)
        if free_space > self._max_padding:
            pieces.append(pending.part(0, free_space))
            pending = pending.part(free_space, pending.length)
        self._emit(pieces)
        return pending

    def _emit(self, pieces: list[Piece]) -> None:
        sequence_id, offset = next(self._sequence_ids), 0
        for piece in pieces:
            self._placed.append((*piece, sequence_id, offset))
            offset += piece.length

    def hand_over(self) -> None:
        """Emit open windows within ``max_padding`` and output the remaining pieces with a null sequence id."""
        for free_space, _, pieces in self._open:
            if free_space <= self._max_padding:
                self._emit(pieces)
            else:
                self._placed += [(*piece, None, None) for piece in pieces]
        self._open = []

    def close(self) -> None:
        """Redistribute the emptiest window until at most one exceeds ``max_padding``, then emit all windows."""
        while len(self._open) > 1 and self._open[-2][0] > self._max_padding:
            _, _, pieces = self._open.pop()
            self._open_windows = len(self._open)
            for piece in pieces:
                self._place(piece)
        for _, _, pieces in self._open:
            self._emit(pieces)
        self._open = []

    def drain(self) -> pa.RecordBatch:
        """Return the pieces output since the last call and clear the buffer."""
        rows, self._placed = self._placed, []
        return pa.record_batch(
            list(zip(*rows)) or [[]] * len(_PACKED_SCHEMA), schema=_PACKED_SCHEMA
        )
