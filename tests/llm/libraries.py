"""Helpers for getting token IDs from reference tokenizer libraries and from packed pieces."""

import base64
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from reelmill.llm.queries import MULTILINGUAL_RANKS, TRAINING_TOKENIZER

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_tiktoken_encoding():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER))
    )
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def concat_token_ids(pieces, key_col, offset_col):
    """Concatenate token IDs per ``key_col`` in ``offset_col`` order, asserting that the pieces are contiguous."""
    ids_by_key = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == len(ids_by_key[piece[key_col]])
            and piece.length * 4 == len(piece.ids) > 0
        )
        ids_by_key[piece[key_col]] += np.frombuffer(piece.ids, "<u4").tolist()
    return ids_by_key
