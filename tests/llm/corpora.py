"""Synthetic text data for tests."""

import random

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "spans",
    "score",
    "toxic",
    "ids",
    "bucket",
    "start",
    "n_words",
    "group",
    "has_digit",
    "key",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS ",
    "no\u00a0break\u2003space\x1cand\x85more\x00nul",
    "Ünï ÇÖDE 日本語のテキスト 😀😀 e\u0301 İ",
    "x" * 30_000,
    "\ufeffmark at the start\n\nmark at the start\n\n",
]


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Return ``count`` random words of one to eleven letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        "".join("etaoinshrd"[int(digit)] for digit in str(n)) + "lmlmlml"[: n % 8]
        for n in word_ids
    ]


def generate_text(seed: int, count: int, vocabulary: int = 5000) -> str:
    """Return ``count`` random words joined by spaces."""
    return " ".join(words(seed, count, vocabulary))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random edits to ``text``, each replacing, deleting or duplicating a word."""
    rng, tokens = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + 1] = rng.choice(
            [[f"new{seed}x{edit_index}"], [], [tokens[position]] * 2]
        )
    return " ".join(tokens)


def assign_doc_ids(
    texts: list[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair texts with unique IDs in random order, including negative values and the int64 limits."""
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 100_000), len(texts))][
        : len(texts)
    ]
    rng.shuffle(ids)
    return list(zip(ids, texts))
