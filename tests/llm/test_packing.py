"""Test that packing puts each token in exactly one piece and builds contiguous, nearly full sequences."""

from collections import Counter

import pytest

from reelmill.llm import bpe, packing
from reelmill.llm.kernels.windows import SequencePacker, Piece
from reelmill.llm.queries import TRAINING_TOKENIZER
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, generate_text
from tests.llm.libraries import concat_token_ids, encode_with_reference_tokenizer
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(TRAINING_TOKENIZER)


@pytest.mark.parametrize(
    "length, open_windows, max_padding", [(1024, 128, 8), (100, 3, 0), (64, 1, 10)]
)
def test_pieces_cover_documents_and_fill_sequences(
    documents, vocabulary, length, open_windows, max_padding
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " a" * (length - 1),
        " a" * length,
        *(generate_text(n, n * 3) for n in range(200)),
    ]
    rows = assign_doc_ids(texts)
    pieces = packing.pack_documents(
        documents(rows), vocabulary, length, 0, open_windows, max_padding
    ).collect()
    expected = dict(
        zip((doc_id for doc_id, _ in rows), encode_with_reference_tokenizer(texts))
    )
    assert concat_token_ids(pieces, "doc_id", "start") == expected
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)
    sequence_lengths = sorted(
        map(len, concat_token_ids(pieces, "sequence_id", "offset").values())
    )
    assert (
        length - max_padding <= sequence_lengths[1] and sequence_lengths[-1] <= length
    )


def test_leftovers_from_separate_merge_tasks_get_distinct_sequence_ids(
    documents, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "MERGED_PARTITIONS", 2)
    pieces = packing.pack_documents(
        documents([(doc_id, "tiny") for doc_id in range(30)]), vocabulary
    ).collect()
    assert (
        len(pieces) == 30
        and len(concat_token_ids(pieces, "sequence_id", "offset")) == 2
    )


def test_packs_duplicate_rows_and_rows_with_null_ids(documents, vocabulary):
    pieces = packing.pack_documents(
        documents([(1, "a"), (1, "a"), (None, "a"), (None, None)]), vocabulary
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 2): 2,
        (None, 2): 1,
        (None, 1): 1,
    }
    assert len(concat_token_ids(pieces, "sequence_id", "offset")) == 1


def test_packer_uses_best_fit_and_evicts_fullest_window_first():
    packer = SequencePacker(capacity=10, open_windows=2, max_padding=10, first_id=0)
    for doc_id, length in enumerate((5, 7, 2, 6)):
        packer.add(Piece(doc_id, 0, length, length, bytes(4 * length)))
    assert packer.drain()["doc_id"].to_pylist() == [1, 2]


def test_sequences_are_padded_unless_length_is_power_of_two(table):
    rows = [(1, 1, 2, b"bbbbcccc"), (1, 0, 1, b"aaaa"), (2, 0, 2, b"ddddeeee")]
    sequences = packing.assemble_sequences(
        table("sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY", rows),
        5,
        7,
    )
    assert_rows_equal(
        sequences,
        [(1, 3, [0, 1], b"aaaabbbbcccc" + b"\7\0\0\0" * 2), (2, 2, [0], b"ddddeeee")],
    )


def test_empty_table(documents, vocabulary):
    assert (
        packing.assemble_sequences(
            packing.pack_documents(documents([]), vocabulary)
        ).count()
        == 0
    )
