"""Tests that array-based pair aggregation gives exact counts without shuffling one row per pair."""

import pyarrow as pa
import pytest

from reelmill.operators import co_likes, pair_arrays
from tests import brute_force
from tests.support import assert_rows_equal, generate_skewed_likes

ID_CONVERTERS = {
    "INT": lambda movie: movie - 50,
    "BIGINT": lambda movie: (-1) ** (movie % 2) * (2**62 + movie),
    "STRING": str,
}


@pytest.mark.parametrize("id_type", ID_CONVERTERS)
def test_counts_are_exact_across_batches_and_id_types(table, monkeypatch, id_type):
    monkeypatch.setattr(pair_arrays, "HELD_PAIRS", 100)
    likes = [
        (user, ID_CONVERTERS[id_type](movie))
        for user, movie in generate_skewed_likes(0)
    ]
    counts_df = co_likes.count_tile_pairs(
        co_likes.tiles(table(f"user_id BIGINT, movie_id {id_type}", likes), None)
    )
    assert [dtype for _, dtype in counts_df.dtypes] == [
        id_type.lower(),
        id_type.lower(),
        "bigint",
    ]
    assert_rows_equal(
        counts_df,
        [(a, b, n) for (a, b), n in brute_force.pair_counts(likes).items() if a < b],
    )


def test_pairs_are_packed_into_one_row_per_bucket_per_batch():
    basket = list(range(300))
    tiles = pa.record_batch(
        {
            "anchors": [basket, [], [7]],
            "others": [basket, [1], [7]],
            "diagonal": [True] * 3,
        }
    )
    bucketed_pairs = pa.Table.from_batches(pair_arrays.deal(8, [tiles, tiles]))
    assert len(bucketed_pairs) == 16
    counts = pa.Table.from_batches(
        pair_arrays.add_up(8, bucketed_pairs.sort_by("bucket").to_batches(3))
    )
    assert counts["n_users"].to_pylist() == [2] * (300 * 299 // 2)
