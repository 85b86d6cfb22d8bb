"""Substring deduplication removes exactly the words covered by a window that occurred earlier."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import repeats, substrings
from reelmill.llm.kernels.fm_index import SEPARATOR, FmIndex, WaveletTree
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def build_mixed_corpus():
    """Build a corpus of shared passages near the window size, duplicates, texts of each short period and edge cases."""
    shared_passage_texts = [
        f"{generate_text(seed, seed % 30)} {generate_text(size, size)} {generate_text(-seed - 999, 9)}"
        for size in (19, 20, 21, 60)
        for seed in range(100 * size, 100 * size + 25)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(1, 3000), seed, 20 * seed) for seed in range(6)
    ]
    periodic = [
        " ".join([generate_text(70 + period, period)] * (2 + 20 // period))
        for period in range(1, 26)
    ]
    variants = [
        generate_text(60, 60).replace(" ", " \n"),
        generate_text(60, 60).upper(),
        "ha " * 5000,
    ]
    return assign_doc_ids(
        [
            *shared_passage_texts,
            *near_duplicates,
            near_duplicates[0],
            *periodic,
            *variants,
            *EDGE_CASE_TEXTS,
        ]
    )


def assert_matches_brute_force(docs, rows, window=20):
    expected = brute_force.remove_repeated_substrings(rows, window)
    actual = substrings.remove_repeats(docs, window).collect()
    assert {row.doc_id: brute_force.words(row.text) for row in actual} == expected
    word_counts = {doc_id: len(brute_force.words(text)) for doc_id, text in rows}
    assert all(
        row.n_words
        == word_counts[row.doc_id]
        == row.n_removed + len(expected[row.doc_id])
        for row in actual
    )


def test_matches_brute_force(documents):
    assert_matches_brute_force(documents(build_mixed_corpus()), build_mixed_corpus())


def test_matches_brute_force_with_hot_ngrams_and_small_shards(
    documents, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeats, "HOT_OCCURRENCES", 8)
    monkeypatch.setattr(repeats, "BUCKET_RECORDS", 200)
    monkeypatch.setattr(substrings, "SHARD_WINDOWS", 300)
    assert_matches_brute_force(documents(build_mixed_corpus()), build_mixed_corpus())


@pytest.mark.parametrize("window, vocabulary", [(1, 900), (4, 8), (12, 2)])
def test_custom_window_sizes_with_small_vocabulary(documents, window, vocabulary):
    rows = assign_doc_ids([generate_text(seed, seed, vocabulary) for seed in range(70)])
    assert_matches_brute_force(documents(rows), rows, window)


def test_drop_repeats_preserves_columns_and_whitespace(documents):
    passage = generate_text(1, 20)
    unchanged_rows = [
        (1, f" {passage}\n"),
        (1, f" {passage}\n"),
        (None, passage),
        (5, None),
        (6, ""),
    ]
    docs = documents(
        [
            *unchanged_rows,
            (2, f"Before:\n{passage}  after\t."),
            (3, passage),
            (3, passage),
        ]
    )
    deduped_df = substrings.drop_repeats(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [*unchanged_rows, (2, "Before:\nafter\t."), (3, ""), (3, "")],
    )


def test_removed_spans_apply_to_all_texts_with_same_doc_id(documents):
    rows = [(1, generate_text(1, 40)), (2, generate_text(1, 40)), (2, "a short one")]
    assert_rows_equal(
        substrings.remove_repeats(documents(rows)).drop("text"),
        [(1, 40, 0), (2, 40, 40), (2, 3, 3)],
    )


def test_empty_table(documents):
    assert substrings.remove_repeats(documents([])).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=40), min_size=1, max_size=6
    )
)
def test_matching_statistics_are_longest_earlier_matches(passages):
    text = bytes(symbol for passage in passages for symbol in (*passage, SEPARATOR))
    symbols = np.array(list(text))
    ends = np.arange(1, len(text))

    def longest_match_length(end):
        suffixes = (
            text[start:end]
            for start in range(text.rfind(SEPARATOR, 0, end) + 1, end + 1)
        )
        return next(len(suffix) for suffix in suffixes if suffix in text[: end - 1])

    assert FmIndex(symbols).matching_statistics(symbols, ends, ends, 40).tolist() == [
        longest_match_length(end) for end in ends
    ]


def test_wavelet_tree_uses_less_memory_than_input():
    values = np.random.default_rng(0).integers(0, 1 << 16, 100_000, np.int32)
    assert WaveletTree(values).nbytes < 0.8 * values.nbytes
