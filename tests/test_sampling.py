"""Tests that samples and splits are unbiased, deterministic and independent of partitioning and row order."""

import math
from collections import Counter

from pyspark.sql import functions as F

from reelmill.operators import sampling
from reelmill.plans import inputs, preparation
from tests.support import collect_sorted_rows


def _is_within_binomial_tolerance(count, n, probability):
    return (
        abs(count - n * probability)
        <= 5 * math.sqrt(n * probability * (1 - probability)) + 1
    )


def test_split_and_folds_have_expected_sizes(spark, medium_tables):
    rows = collect_sorted_rows(preparation.train_validation_split(spark, medium_tables))
    for subset in (rows, rows[:1000], rows[-500:]):
        counts = Counter(row[1:] for row in subset)
        assert set(counts) == {
            ("validation", None),
            *(("train", fold) for fold in range(5)),
        }
        assert all(
            _is_within_binomial_tolerance(n, len(subset), 0.2 if fold is None else 0.16)
            for (_, fold), n in counts.items()
        )


def test_sample_keeps_about_80_percent_of_rows_unchanged(spark, medium_tables):
    input_rows = set(collect_sorted_rows(inputs.measures(spark, medium_tables)))
    sample = collect_sorted_rows(preparation.sample_fraction(spark, medium_tables))
    assert len(set(sample) & input_rows) == len(
        sample
    ) and _is_within_binomial_tolerance(len(sample), len(input_rows), 0.8)


def test_initial_centroids_are_seven_distinct_points(spark, small_tables):
    points = {
        row.point_id: row.x for row in inputs.points(spark, small_tables).collect()
    }
    sample = preparation.sample_start_points(spark, small_tables).collect()
    assert sorted(row[:2] for row in sample) == [
        (cluster, dim) for cluster in range(7) for dim in range(1, 11)
    ]
    assert len({row.point_id for row in sample}) == 7
    assert all(row.value == points[row.point_id][row.dim - 1] for row in sample)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(500)
    shuffled_df = input_df.repartition(7).sortWithinPartitions(F.desc("id"))
    for sampler in (
        lambda df, seed: sampling.sample_fraction(df, "id", seed=seed),
        lambda df, seed: sampling.sample_exactly(df, "id", 7, seed),
        lambda df, seed: sampling.with_fold(
            sampling.with_split(df, "id", seed=seed), "id", 5, seed
        ),
    ):
        assert (
            collect_sorted_rows(sampler(input_df, 1))
            == collect_sorted_rows(sampler(shuffled_df, 1))
            != collect_sorted_rows(sampler(input_df, 2))
        )


def test_sample_and_split_are_independent(spark):
    _, validation_df = sampling.train_and_validation(
        sampling.sample_fraction(spark.range(5000), "id"), "id"
    )
    assert _is_within_binomial_tolerance(validation_df.count(), 5000, 0.16)


def test_exact_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    assert sorted(
        row.draw for row in sampling.sample_exactly(spark.range(3), "id", 7).collect()
    ) == [1, 2, 3]
