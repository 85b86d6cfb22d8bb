"""Test that top-k vector search is exact and only prunes vectors that the score bounds exclude."""

import math

import numpy as np
import pytest

from reelmill.llm import search
from reelmill.llm.kernels.pivots import PivotTable
from tests.support import assert_rows_equal

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, vector STRING, score STRING"


def clamp_to_int64(value):
    return max(-(2**63), min(value, 2**63 - 1))


def brute_force_top_k(rows, k):
    valid_rows = [
        (vec_id, embedding)
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and None not in embedding
        and np.isfinite(embedding).all()
    ]
    vectors = [
        (vec_id, [clamp_to_int64(math.floor(256 * x)) for x in embedding])
        for vec_id, embedding in valid_rows
    ]
    best_scores = {}
    for query_id, query in (row for row in vectors if row[0] % 5 == 0):
        for vec_id, vector in (row for row in vectors if row[0] != query_id):
            score = clamp_to_int64(sum(a * b for a, b in zip(query, vector)))
            best_scores.setdefault(query_id, {})[vec_id] = max(
                score, best_scores.get(query_id, {}).get(vec_id, score)
            )
    top_hits = {
        query_id: sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        for query_id, scores in best_scores.items()
    }
    return [
        (query_id, rank, *hit)
        for query_id, hits in top_hits.items()
        for rank, hit in enumerate(hits, 1)
    ]


def run_top_k_search(table, rows, **search_options):
    vectors = search.quantize(table(SCHEMA, [(*row, "extra", "extra") for row in rows]))
    return search.top_k(vectors.filter("vec_id % 5 = 0"), vectors, **search_options)


@pytest.mark.parametrize("dimensions, block_rows", [(2, 8192), (16, 50)])
def test_matches_brute_force_with_ties_and_edge_case_vectors(
    table, dimensions, block_rows
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(400, dimensions)) * rng.uniform(0, 2, (400, 1))
    ).tolist()
    edge_cases = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.nan],
        [math.inf, 0.0],
        [-math.inf],
        [0.0] * dimensions,
        [-0.001] * 20,
    ]
    rows = list(enumerate([*vectors, *[vectors[0]] * 200, *edge_cases * 5], -20))
    rows += [
        (None, vectors[1]),
        rows[3],
        rows[3],
        rows[5],
        (rows[6][0], vectors[5]),
        (rows[10][0], vectors[7]),
    ]
    assert_rows_equal(
        run_top_k_search(table, rows, block_rows=block_rows), brute_force_top_k(rows, 5)
    )


def test_large_scores_are_exact_and_clamped_on_int64_overflow(table):
    rows = [
        (0, [1e9, 1.0]),
        (1, [1e3, 0.004]),
        (2, [1e3, 0.0]),
        (3, [1e9, 0.0]),
        (4, [-1e9, 0.0]),
        (5, [1.0, 1.0]),
    ]
    rows += [(6, [3e38, -3e38]), (10, [0.004, -3e38])]
    assert_rows_equal(run_top_k_search(table, rows, k=9), brute_force_top_k(rows, 9))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(table, rows):
    assert run_top_k_search(table, rows).count() == 0


def test_pivots_prune_most_vectors_in_clustered_data():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(0, 100, (40, 32)).repeat(100, axis=0) + rng.normal(0, 5, (4000, 32))
    ).astype(np.int64)
    pivots = PivotTable(np.arange(4000), vectors, 32)
    for query in vectors[::100]:
        assert (
            pivots.search(query, 5, None)[1].tolist()
            == sorted(vectors @ query, reverse=True)[:5]
        )
    assert pivots.evaluated < 0.1 * 40 * 4000
