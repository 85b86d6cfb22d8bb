"""Test that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from reelmill.llm import jaccard, repeats
from reelmill.llm.components import find_connected_components
from reelmill.llm.kernels.shingles import Tile, shingle_sets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def build_mixed_corpus():
    """Build a corpus with exact duplicates and near-duplicates on both sides of the threshold.

    It also includes chains of overlapping texts, shared boilerplate and edge cases.
    """
    base_texts = [
        generate_text(seed, size)
        for seed, size in enumerate((6, 30, 60, 100, 100, 250, 4000))
    ]
    near_duplicates = [
        apply_random_edits(base, seed, seed % 5 * (1 + len(base) // 2000))
        for base in base_texts
        for seed in range(12)
    ]
    sliding_windows = [
        " ".join(words(50, 400)[start : start + 80]) for start in range(0, 320, 6)
    ]
    prefixes = [" ".join(words(51, size)) for size in range(3, 140, 3)]
    boilerplate = [
        f"{generate_text(100 + seed, seed // 2)} {generate_text(52, 40)}"
        for seed in range(60)
    ]
    format_variants = [
        base_texts[2].upper(),
        base_texts[2].replace(" ", "\n\t"),
        "two words",
        "ÜNÏ ÇÖDE",
        "ünï çöde",
    ]
    return assign_doc_ids(
        [
            *base_texts,
            *near_duplicates,
            *sliding_windows,
            *prefixes,
            *boilerplate,
            *format_variants,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


def test_similarity_join_matches_brute_force(documents):
    rows = build_mixed_corpus()
    assert_rows_equal(
        jaccard.similarity_join(documents(rows)), brute_force.jaccard_classes(rows)
    )


def test_hot_ngrams_and_small_tiles_do_not_change_results(
    documents, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeats, "HOT_OCCURRENCES", 8)
    monkeypatch.setattr(repeats, "MAX_HOT_GRAMS", 150)
    monkeypatch.setattr(repeats, "BUCKET_RECORDS", 2000)
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 7)
    skewed_rows = [
        (200_000 + seed, apply_random_edits(generate_text(60, 120), seed, seed % 4))
        for seed in range(140)
    ]
    docs = documents(build_mixed_corpus() + skewed_rows)
    expected = brute_force.jaccard_classes(build_mixed_corpus() + skewed_rows)
    assert_rows_equal(jaccard.similarity_join(docs), expected)
    assert_rows_equal(
        jaccard.drop_near_duplicates(docs).select("doc_id"),
        {row[2:3] for row in expected},
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(
    spark, documents, monkeypatch
):
    """The cluster has 200 million links, but each member only needs to share a tile with each of the two outliers."""
    tile_assignments = []
    original_compare = jaccard._compare
    text = generate_text(1, 60)
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda df, *args: tile_assignments.append(df) or original_compare(df, *args),
    )
    cluster_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{text} ' || id AS text"
    )
    outliers_df = documents(
        [(-1, f"{text} {generate_text(2, 12)}"), (-2, f"{text} {generate_text(3, 14)}")]
    ).select("doc_id", "text")
    component_counts = (
        jaccard.similarity_join(cluster_df.union(outliers_df))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_rows_equal(component_counts, [(-1, 20_000, 20_001), (-2, 0, 1)])
    assert (
        tile_assignments[0].selectExpr("sum(below + within + above)").first()[0]
        < 41_000
    )


@pytest.mark.parametrize("size, percent", [(1, 60), (2, 35), (2, 100)])
def test_custom_shingle_size_and_threshold_on_highly_overlapping_sets(
    documents, size, percent
):
    rows = assign_doc_ids(
        [
            generate_text(seed, 1 + seed % 12, vocabulary=14 // size**2)
            for seed in range(150)
        ]
    )
    expected = brute_force.jaccard_classes(rows, size, percent)
    assert_rows_equal(jaccard.similarity_join(documents(rows), size, percent), expected)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(documents):
    eight_shingles, ten_shingles, thirteen_shingles = (
        " ".join(words(1, size)) for size in (12, 14, 17)
    )
    rows = [
        (1, eight_shingles),
        (2, ten_shingles),
        (2, ten_shingles),
        (3, thirteen_shingles),
        (None, ten_shingles),
        (4, "a"),
        (4, "b c"),
    ]
    expected = [
        (1, 8, 1, 1),
        (2, 10, 1, 1),
        (2, 10, 1, 1),
        (3, 13, 3, 0),
        (None, 10, None, 0),
        *[(4, 1, 4, 0)] * 2,
    ]
    assert_rows_equal(jaccard.similarity_join(documents(rows)), expected)


def test_deduplication_keeps_one_unmodified_document_per_component(documents):
    text = generate_text(1, 100)
    expected_rows = [
        (3, text),
        (5, generate_text(2, 100)),
        (6, None),
        (7, ""),
        (None, text),
    ]
    docs = documents(
        [
            *expected_rows,
            (3, text),
            (4, text),
            (4, text),
            (9, apply_random_edits(text, 1, 1)),
        ]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(expected_rows)
    )


def test_empty_table(documents):
    assert jaccard.similarity_join(documents([])).count() == 0


def test_bitmaps_bound_exact_overlaps_and_prune_dissimilar_documents():
    texts = [
        apply_random_edits(generate_text(1, 200), seed, seed) for seed in range(20)
    ] + [generate_text(seed, 200) for seed in range(2, 9)]
    shingles = shingle_sets([text.encode() for text in texts], 5)
    tile = Tile(shingles)
    indices = np.arange(len(shingles))
    for i in indices:
        exact_overlaps = [len(set(shingles[i]) & set(other)) for other in shingles]
        assert tile.overlaps(i, indices).tolist() == exact_overlaps
        assert (tile.overlap_bounds(i, indices) >= exact_overlaps).all()
    assert tile.overlap_bounds(0, indices[20:]).max() < 0.8 * len(shingles[0])


def test_connected_components_of_path_star_and_cycle_graphs(table):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    components_df = find_connected_components(
        table("node BIGINT, root BIGINT", [(max(edge), min(edge)) for edge in edges])
    )
    expected = {0: range(1, 200), 300: [*range(301, 400), 999], 500: [501, 502]}
    assert_rows_equal(
        components_df,
        [(node, root) for root, nodes in expected.items() for node in nodes],
    )
