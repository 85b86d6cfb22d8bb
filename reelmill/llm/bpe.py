"""Byte-level BPE encoding and decoding with a given vocabulary. Neither needs a shuffle.

Texts are split into pre-tokens by a scan over code-point classes (``kernels.pretokens``), and each distinct
pre-token is merged only once while it stays in the task's cache (``kernels.merging``). The vocabulary is loaded on
the driver and serialized with the tasks, so executors need no copy of its file.
"""

import base64
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import select_text_columns
from reelmill.llm.kernels.arrays import to_list_array, sizes_to_offsets
from reelmill.llm.kernels.merging import CHUNK_BYTES, BpeEncoder, Vocabulary
from reelmill.llm.kernels.text import chunks, split_batch, to_utf8_bytes

_DECODE_BATCH_TOKENS = 1 << 19

# Bytes that map to their own code point in a tokenizer file. The others map to U+0100, U+0101 and so on, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` ranks file or a byte-level BPE tokenizer's ``.json`` file.

    ``directory`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    return (
        _vocabulary_from_tokenizer(json.loads(path.read_bytes()))
        if path.suffix == ".json"
        else _vocabulary_from_ranks(path.read_bytes())
    )


def _vocabulary_from_ranks(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line)
    ids = {
        token: int(rank)
        for token_b64, rank in lines
        if (token := base64.b64decode(token_b64))
    }
    merges = {
        (ids[token[:split_at]], ids[token[split_at:]]): (rank, rank)
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    }
    return Vocabulary(ids, merges, whole_slices=True)


def _vocabulary_from_tokenizer(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if (
        tokenizer["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that leave the text as it is are supported"
        )
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
    }
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)
    }
    ids = {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return Vocabulary(ids, merges, whole_slices=model.get("ignore_merges", False))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize every row into ``(doc_id, ids, offsets)``, including duplicate rows and rows with a null id.

    ``offsets`` holds each token's starting byte offset, so any run of ids decodes to a known range of the text.
    An empty text has no ids. Special token strings are encoded as ordinary text.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(vocabulary)
        for chunk in chunks(batches, CHUNK_BYTES):
            ids, doc_offsets = encoder.encode(to_utf8_bytes(chunk["text"]))
            token_starts = sizes_to_offsets(vocabulary.token_lengths.take(ids))
            offsets = (
                token_starts[:-1]
                - np.repeat(token_starts[doc_offsets[:-1]], np.diff(doc_offsets))
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": to_list_array(ids, doc_offsets),
                    "offsets": to_list_array(offsets, doc_offsets),
                }
            )

    return select_text_columns(docs).mapInArrow(
        encode_chunks, "doc_id BIGINT, ids ARRAY<INT>, offsets ARRAY<INT>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of ``doc_id``, ``ids`` and optional ``offsets`` into ``(doc_id, ids, decoded, aligned)``.

    ``decoded`` is binary, because a run of ids may end inside a character. It is null if ``ids`` is null or
    contains an invalid token id. ``aligned`` indicates whether the decoded token lengths match the offsets, which
    detects a vocabulary mismatch. It is null if there are no offsets or ``decoded`` is null.
    """

    def decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch,
                batch["ids"].value_lengths().fill_null(0).to_numpy(),
                _DECODE_BATCH_TOKENS,
            ):
                decoded, aligned = vocabulary.decode(chunk["ids"], chunk["offsets"])
                yield chunk.drop_columns("offsets").append_column(
                    "decoded", decoded
                ).append_column("aligned", aligned)

    offsets = (
        F.col("offsets")
        if dict(encoded.dtypes).get("offsets") == "array<int>"
        else F.lit(None)
    )
    rows = encoded.select(
        F.col("doc_id").cast("long"),
        F.col("ids").cast("array<int>"),
        offsets.cast("array<int>"),
    )
    schema = "doc_id BIGINT, ids ARRAY<INT>, decoded BINARY, aligned BOOLEAN"
    return rows.toDF("doc_id", "ids", "offsets").mapInArrow(decode_chunks, schema)
