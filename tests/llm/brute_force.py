"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

Rows = list[tuple[int, str | None]]


def words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def jaccard_classes(
    rows: Rows, shingle_size: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    words_by_id = {doc_id: words(text, lower=True) for doc_id, text in rows}
    shingles = {
        doc_id: {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
            if w
        }
        for doc_id, w in words_by_id.items()
    }
    roots, link_counts = {doc_id: doc_id for doc_id in shingles}, Counter()
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            link_counts.update((a, b))
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], link_counts[doc_id])
        for doc_id, _ in rows
    ]


def remove_repeated_substrings(rows: Rows, window: int = 20) -> dict[int, list[bytes]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        tokens, duplicate_positions = words(text), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        ]
    return deduplicated


def text_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(zip(tokens, tokens[1:], tokens[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(tokens) - 2)
        if trigram_counts[tuple(tokens[i : i + 3])] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def strict_spans(text: str | None) -> list[tuple[int, int, str]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit << position % 2, 10))
                for position, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (*m.span(), kind)
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    denominator = counts.total() + len(counts) + 1
    tokenized = ([*words(text, lower=True), None] for text in texts)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for tokens in tokenized
    ]


class Ppm:
    """Reference PPM model (escape method C with exclusion) that backs off to shorter contexts for each symbol."""

    def __init__(self, training_texts: list[str | None], order: int):
        self.order = order
        self.following = defaultdict(Counter)
        for context, symbol in (
            event for text in training_texts for event in self.events(text)
        ):
            for start in range(order + 1):
                self.following[context[start:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context: bytes, symbol: int) -> float:
        probability, excluded = 1.0, set()
        for symbol_counts in filter(
            None,
            (self.following.get(context[start:]) for start in range(self.order + 1)),
        ):
            denominator = sum(
                count
                for candidate, count in symbol_counts.items()
                if candidate not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return probability * symbol_counts[symbol] / denominator
            probability *= len(symbol_counts) / denominator
            excluded |= set(symbol_counts)
        return probability / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.chance(*event)) * count
            for event, count in Counter(self.events(text)).items()
        )
