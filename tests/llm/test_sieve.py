"""Test that a Bloom filter join matches a regular join and keeps most unmatched rows out of the shuffle."""

import pytest

from reelmill.llm import sieve
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_matches_regular_join_with_null_and_duplicate_keys(table, as_if_large, how):
    left_df = table(
        "text STRING, doc_id BIGINT",
        [(f"text {doc_id}", doc_id) for doc_id in (*range(-50, 50), 3, 4, None, None)],
    )
    right_df = table(
        "doc_id INT, mark INT",
        [(doc_id, 1) for doc_id in (*range(-60, 60, 3), 6, None)],
    )
    joined_df = sieve.bloom_filter_join(left_df, right_df, ["doc_id"], how)
    expected_df = left_df.join(right_df, "doc_id", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, collect_sorted_rows(expected_df))


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_null_keys(
    spark,
):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, df.filter("doc_id IS NULL OR doc_id % 10 = 0"), "doc_id", buckets=2
    )
    match_count, non_null_count, candidate_count = candidates_df.selectExpr(
        "count_if(doc_id % 10 = 0)", "count(doc_id)", "count(*)"
    ).first()
    assert (
        match_count == 4000 and non_null_count == candidate_count < 4000 + 0.07 * 36_000
    )
    assert unmatched_df.count() == 60_000 - candidate_count


def test_saturated_bloom_filter_does_not_change_results(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(sieve, "MAX_BUCKETS", 1)
    unmatched_df = sieve.bloom_filter_join(
        spark.range(400_000), spark.range(0, 400_000, 2), ["id"], "left_anti"
    )
    assert tuple(unmatched_df.selectExpr("count(*)", "min(id % 2)").first()) == (
        200_000,
        1,
    )


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        sieve.bloom_filter_join(spark.range(1), spark.range(1), ["id"], "full")
