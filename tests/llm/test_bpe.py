"""Test that BPE encoding matches the reference tokenizer and that decoding is lossless."""

import base64
import sys
import tracemalloc

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import bpe
from reelmill.llm.kernels.merging import BpeEncoder
from reelmill.llm.kernels.pretokens import Pretokenizer
from reelmill.llm.queries import MULTILINGUAL_RANKS, TRAINING_TOKENIZER
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, generate_text
from tests.llm.libraries import PRETOKENIZER_PATTERN, build_tiktoken_encoding
from tests.support import assert_rows_equal

TOKENIZER_EDGE_CASES = [
    *(
        "it's we'll I'd 'tis ''s 'S '",
        "re",
        "'l",
        "l",
        "a  b \n c\n\nd  ",
        " x",
        "1'd2½ ٣'ve",
        "<|endoftext|>",
    ),
    *(
        " " * 5000 + "a",
        "ab" * 3000,
        "=" * 97,
        "日本語" * 500,
        generate_text(1, 300).replace(" ", ""),
        generate_text(2, 50_000),
    ),
]
TEXTS_STRATEGY = st.lists(
    st.text("'stredvml S1é日.! \n\u00a0", max_size=30) | st.text(max_size=20),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def test_ids_and_offsets_match_tiktoken_and_round_trip(documents, vocabulary, library):
    rows = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    expected_ids = [library.encode_ordinary(text or "") for _, text in rows]
    expected_offsets = [
        np.cumsum([0, *map(len, library.decode_tokens_bytes(ids))])[:-1].tolist()
        for ids in expected_ids
    ]
    encoded_df = bpe.encode(documents(rows), vocabulary)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, *encoding)
            for (doc_id, _), *encoding in zip(rows, expected_ids, expected_offsets)
        ],
    )
    expected_decoded = [
        (doc_id, ids, (text or "").encode(), True)
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(bpe.decode(encoded_df, vocabulary), expected_decoded)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_encoding_matches_tiktoken_on_arbitrary_texts(vocabulary, library, texts):
    assert encode_texts(BpeEncoder(vocabulary), texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("'stredvml S1é日.! \n\u00a0", max_size=40))
def test_pretokenizer_boundaries_match_regex(vocabulary, text):
    expected = [
        len(text[: match.start()].encode())
        for match in regex.finditer(PRETOKENIZER_PATTERN, text)
    ]
    assert (
        vocabulary.splitter.boundaries(text.encode(), np.array([0])).tolist()
        == expected
    )


def test_code_point_classification_matches_tiktoken(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x32400),
        *range(0x32400, sys.maxunicode, 997),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode_texts(BpeEncoder(vocabulary), [text]) == [
        library.encode_ordinary(text)
    ]


def test_cache_overflow_does_not_change_encoding(vocabulary, library):
    encoder = BpeEncoder(vocabulary, cached_slices=20)
    for text in (generate_text(seed % 3, 200, vocabulary=100) for seed in range(7)):
        assert encode_texts(encoder, [text]) == [library.encode_ordinary(text)]


def test_token_unreachable_by_merges_is_used_on_exact_match(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "tiny.tiktoken").write_bytes(b"".join(lines))
    encoder = BpeEncoder(
        bpe.load_vocabulary("tiny.tiktoken", str(tmp_path)), cached_slices=0
    )
    assert encode_texts(encoder, ["abcd"]) + encode_texts(encoder, ["abc"]) == [
        list(b"abcd"),
        [256],
    ]


def test_invalid_token_ids_decode_to_null(table, vocabulary):
    df = table(
        "doc_id BIGINT, ids ARRAY<INT>",
        [(1, None), (2, [0, None]), (3, [-1]), (4, [10**6]), (5, [])],
    )
    assert_rows_equal(
        bpe.decode(df, vocabulary).drop("ids"),
        [(5, b"", None), *((doc_id, None, None) for doc_id in range(1, 5))],
    )


def test_offsets_locate_token_slice_and_detect_vocabulary_mismatch(
    documents, vocabulary
):
    text = generate_text(0, 50)
    tokens_df = bpe.encode(documents([(1, text)]), vocabulary)
    tokens_df = tokens_df.selectExpr(
        "doc_id", "slice(ids, 10, 30) AS ids", "slice(offsets, 10, 30) AS offsets"
    )
    result = bpe.decode(tokens_df, vocabulary).first()
    assert (
        result.aligned
        and text.encode().index(result.decoded) == tokens_df.first().offsets[0]
    )
    assert (
        bpe.decode(tokens_df, bpe.load_vocabulary(TRAINING_TOKENIZER)).first().aligned
        is False
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().decoded
        == "a\ufffdb".encode()
    )


def test_empty_table(documents, vocabulary):
    assert bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary).count() == 0


def test_pretokenizer_initialization_has_low_peak_memory():
    tracemalloc.start()
    try:
        Pretokenizer()
        assert tracemalloc.get_traced_memory()[1] < 25_000_000
    finally:
        tracemalloc.stop()
