"""Byte-pair encoding (BPE) of a chunk's pretokens, with a bounded cache of encoded pretokens."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.kernels.arrays import (
    KeyHashTable,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
)
from reelmill.llm.kernels.pretokens import Pretokenizer

# Larger than other chunk sizes because the cached pretokens are rehashed for every chunk.
CHUNK_BYTES = 2 << 20
MAX_CACHED_PRETOKENS = 150_000

_NO_MERGE = np.iinfo(np.int32).max
# Pretokens up to this length use the vectorized merge, which is quadratic in length; longer ones use a heap.
_SHORT_PRETOKEN_BYTES = 96


class Vocabulary:
    """A BPE vocabulary: the bytes of each token ID and the ``(rank, merged ID)`` of each mergeable ID pair.

    With ``whole_slices``, a pretoken found in the vocabulary becomes one token, even if merges cannot produce it.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Mapping[tuple[int, int], tuple[int, int]],
        whole_slices: bool,
    ):
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self.token_lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.splitter = Pretokenizer()
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = KeyHashTable(
            np.array([left << 32 | right for left, right in merges], np.int64)
        )
        ranks, merged_ids = np.array(list(merges.values()), np.int32).reshape(-1, 2).T
        self._ranks = np.append(ranks, np.int32(_NO_MERGE))
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids
        sizes = (
            self.merge(pa.array(list(ids), pa.large_binary())).value_lengths()
            if whole_slices
            else pa.array([])
        )
        self.unreachable = {
            token: [ids[token]]
            for token, size in zip(ids, sizes.to_pylist())
            if size > 1
        }

    def merge(self, pretokens: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each pretoken by merging its lowest-ranked pair (leftmost on ties) until no merge applies."""
        lengths = pc.binary_length(pretokens).to_numpy()
        starts = np.frombuffer(pretokens.buffers()[1], np.int64)[pretokens.offset :]
        byte_ids = self._byte_ids.take(np.frombuffer(pretokens.buffers()[2], np.uint8))
        results = self._merge_short(byte_ids, starts, lengths)
        for row in np.flatnonzero(lengths > _SHORT_PRETOKEN_BYTES):
            merged_ids = self._merge_long(
                byte_ids[starts[row] : starts[row + 1]].tolist()
            )
            results.append((np.array([row]), np.array([merged_ids], np.int32)))
        sizes = np.concatenate(
            [np.full(len(rows), ids.shape[1]) for rows, ids in results]
        )
        id_lists = to_list_array(
            np.concatenate([ids.ravel() for _, ids in results]), sizes_to_offsets(sizes)
        )
        return id_lists.take(np.argsort(np.concatenate([rows for rows, _ in results])))

    def decode(
        self, id_lists: pa.ListArray, offsets: pa.ListArray
    ) -> tuple[pa.BinaryArray, pa.BooleanArray]:
        """Decode each ID list to bytes and check that the deltas of its ``offsets`` match its token lengths."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        id_bounds = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        decoded = pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(tokens, id_bounds), b""),
            None,
        )
        flat_offsets, offset_bounds = flatten_list_array(offsets)
        token_lengths = np.split(
            self.token_lengths.take(ids, mode="clip"), id_bounds[1:-1]
        )
        rows = zip(token_lengths, np.split(flat_offsets, offset_bounds[1:-1]))
        aligned = [
            len(starts) == len(lengths)
            and np.array_equal(np.diff(starts), lengths[:-1])
            for lengths, starts in rows
        ]
        return decoded, pc.if_else(
            pc.and_(decoded.is_valid(), offsets.is_valid()), aligned, None
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks.take(
            self._pairs.find((left.astype(np.int64) << 32 | right).ravel())
        ).reshape(left.shape)

    def _merge_short(
        self, byte_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple]:
        """Merge pretokens with equal token counts as one matrix. Each merge moves a row to the next narrower matrix."""
        max_width = lengths[lengths <= _SHORT_PRETOKEN_BYTES].max(initial=1)
        rows, results = np.empty(0, np.int64), []
        ids = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = byte_ids.take(starts[new_rows, None] + np.arange(width))
            new_ranks = np.full_like(new_ids, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, new_ranks])

            column = ranks.argmin(axis=1)
            positions = np.arange(len(rows)) * width + column
            can_merge = ranks.take(positions) != _NO_MERGE
            results.append((rows[~can_merge], ids[~can_merge]))
            rows = rows[can_merge]
            column = column[can_merge]
            positions = positions[can_merge]
            ids.put(positions, self._merged.take(ranks.take(positions)))
            keep_mask = np.repeat(can_merge, width)
            keep_mask[positions + 1] = False
            ids = ids.ravel()[keep_mask]
            ranks = ranks.ravel()[keep_mask]

            positions = np.arange(len(rows)) * (width - 1) + column
            ranks[positions] = _NO_MERGE
            changed = np.concatenate(
                [positions[column > 0] - 1, positions[column < width - 2]]
            )
            ranks[changed] = self._rank(ids.take(changed), ids.take(changed + 1))
            ids = ids.reshape(len(rows), width - 1)
            ranks = ranks.reshape(len(rows), width - 1)
        return results

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(key, 1 << 32): rank
            for key, rank in zip(self._pairs.keys[:-1].tolist(), self._ranks.tolist())
        }

    def _merge_long(self, byte_ids: list[int]) -> list[int]:
        pair_ranks = self._rank_by_pair
        ids = [None, *byte_ids, None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (pair_ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in pair_ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_ranks.get((ids[pos], ids[next_pos[pos]])) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (pair := (ids[left], ids[next_pos[left]])) in pair_ranks:
                    heapq.heappush(heap, (pair_ranks[pair], left))
        return [token for token in ids if token is not None]


class BpeEncoder:
    """Encodes texts one chunk at a time, caching the token IDs of the most frequent pretokens."""

    def __init__(
        self, vocabulary: Vocabulary, cached_slices: int = MAX_CACHED_PRETOKENS
    ):
        self._vocabulary = vocabulary
        self._capacity = cached_slices
        self._slices = pa.array(list(vocabulary.unreachable), pa.large_binary())
        self._ids = pa.array(
            list(vocabulary.unreachable.values()), pa.list_(pa.int32())
        )
        self._uses = np.zeros(len(self._slices), np.int64)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        bounds = np.append(
            self._vocabulary.splitter.boundaries(data, text_offsets), len(data)
        )
        pretokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        ids, pretoken_offsets = flatten_list_array(self._look_up(pretokens))
        return ids, pretoken_offsets[np.searchsorted(bounds, text_offsets)]

    def _look_up(self, pretokens: pa.LargeBinaryArray) -> pa.ListArray:
        num_cached = len(self._slices)
        encoded = pa.concat_arrays([self._slices, pretokens]).dictionary_encode()
        codes = encoded.indices.to_numpy()[num_cached:]
        ids = self._ids
        if len(encoded.dictionary) > num_cached:
            ids = pa.concat_arrays(
                [ids, self._vocabulary.merge(encoded.dictionary[num_cached:])]
            )
        counts = np.bincount(codes, minlength=len(ids))
        counts[:num_cached] += self._uses
        num_pinned = len(self._vocabulary.unreachable)
        retained = np.append(
            np.arange(num_pinned),
            num_pinned + np.sort(np.argsort(-counts[num_pinned:])[: self._capacity]),
        )
        self._slices, self._ids, self._uses = (
            encoded.dictionary.take(retained),
            ids.take(retained),
            counts[retained],
        )
        return ids.take(codes)
