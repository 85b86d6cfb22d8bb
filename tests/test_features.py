"""Tests for categorical encoding, feature scaling, outlier detection and column profiling."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from reelmill.jobs.regression import quarantine_outliers
from reelmill.learning import categories
from reelmill.learning.categories import CategoryCodes
from reelmill.learning.scaling import Scaler
from reelmill.operators import cleaning, digits, outliers, profiles
from reelmill.sources.store import TableStore
from reelmill.sources.tables import load
from tests.support import assert_rows_equal, collect_sorted_rows


def test_columns_are_renamed_and_invalid_casts_become_null(table):
    df = table("a STRING, b STRING", [("1", "x"), ("one", "y")])
    assert_rows_equal(
        cleaning.conform_columns(df, {"my label": ("a", "INT")}), [(1,), (None,)]
    )


@pytest.mark.parametrize("many", [False, True])
def test_category_codes_match_string_indexer(spark, table, tmp_path, monkeypatch, many):
    if many:
        monkeypatch.setattr(categories, "LOCAL_CATEGORIES", 10)
        monkeypatch.setattr(categories, "INLINE_CATEGORIES", 5)
    rng = random.Random(0)
    schema = "id INT, a STRING, b STRING"
    train_df = table(
        schema, [(i, rng.choice("xyz"), f"v{rng.randrange(40)}") for i in range(200)]
    )
    test_df = train_df.union(
        table(schema, [(-1, None, "unseen"), (-2, "unseen", None)])
    )
    CategoryCodes.fit(train_df, ["a", "b"]).save(str(tmp_path / "codes"))
    codes = CategoryCodes.load(spark, str(tmp_path / "codes"), ["a", "b"])
    indexer = StringIndexer(
        inputCols=["a", "b"], outputCols=["i", "j"], handleInvalid="keep"
    ).fit(train_df)
    expected = collect_sorted_rows(
        indexer.transform(test_df).selectExpr("id", "a", "b", "int(i)", "int(j)")
    )
    assert_rows_equal(codes.encode(test_df), expected)
    vectors = {
        row.id: tuple(row.features) for row in codes.with_vector(test_df).collect()
    }
    assert vectors == {row[0]: row[3:] for row in expected}


@pytest.mark.parametrize(("centre", "scaled"), [(False, 5.0), (True, 3.0)])
def test_scaler_uses_training_statistics(table, centre, scaled):
    schema = "a DOUBLE, b DOUBLE"
    scaler = Scaler.fit(
        table(schema, [(2.0, 0.1), (4.0, 0.1), (6.0, 0.1)]), ["a", "b"], centre
    )
    row = (
        scaler.transform(table(schema, [(10.0, 9.0)]), ["s", "t"])
        .withColumn("v", scaler.vector())
        .first()
    )
    assert (row.s, row.t) == tuple(row.v) == (scaled, 0.0)


def test_flags_only_extreme_values_and_ignores_constant_columns(table):
    df = table("a DOUBLE, b DOUBLE", [(0.0, 0.1)] * 29 + [(100.0, 0.1)])
    flagged_df = outliers.flag_outliers(df, outliers.fit_bounds(df, ["a", "b"]))
    assert_rows_equal(flagged_df.distinct(), [(0.0, 0.1, 0, 0), (100.0, 0.1, 1, 0)])


def test_undefined_bounds_flag_nothing(table):
    df = table("a DOUBLE", [(3.0,)])
    assert_rows_equal(
        outliers.flag_outliers(df, outliers.fit_bounds(df, ["a"])), [(3.0, 0)]
    )


def test_outliers_are_detected_per_group(table, as_if_large):
    df = table(
        "kind STRING, v DOUBLE",
        [("many", 0.0)] * 29 + [("many", 100.0), ("alone", 1e6)],
    )
    assert_rows_equal(
        outliers.find_group_outliers(df, "v", ["kind"]), [("many", 100.0, 29 / 30**0.5)]
    )


def test_removed_outliers_are_quarantined(spark, odd_tables, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert quarantine_outliers(store, load(spark, odd_tables, "regress_train")) == 1
    assert [row.c0 for row in store.read("outliers").collect()] == ["3"]
    assert store.read("inliers").count() == 40


def test_approximate_deciles_are_within_rank_error(table):
    rng, n = np.random.default_rng(0), 30_000
    columns = {
        "smooth": np.sort(rng.lognormal(size=n)),
        "tied": rng.poisson(0.7, n).astype(float),
    }
    df = table("smooth DOUBLE, tied DOUBLE", zip(*columns.values()))
    deciles = collect_sorted_rows(profiles.approximate_deciles(df, list(columns)))
    assert len(deciles) == 18
    for feature, decile, value in deciles:
        assert value in columns[feature]
        assert (columns[feature] < value).sum() <= (decile / 10 + 0.001) * n + 1
        assert (columns[feature] <= value).sum() >= (decile / 10 - 0.001) * n - 1
    assert profiles.approximate_deciles(df.filter("false"), list(columns)).isEmpty()


def test_digit_profile_of_cubes(spark):
    counts = [3127, 3667, 3294, 2814, 2762, 2653, 2713, 2787, 2639, 2521]
    expected = [
        (digit, 300, n, Decimal(20_236_502_250_000)) for digit, n in enumerate(counts)
    ]
    assert_rows_equal(
        digits.digit_profile(digits.generate_powers(spark, 3000), "value"), expected
    )


def test_digit_profile_is_exact_beyond_64_bits(spark):
    values = [i**11 for i in range(1001)]
    all_digits = "".join(map(str, values))
    last_digits = [value % 10 for value in values]
    expected = [
        (digit, last_digits.count(digit), all_digits.count(str(digit)), sum(values))
        for digit in range(10)
    ]
    assert_rows_equal(
        digits.digit_profile(digits.generate_powers(spark, 1001, exponent=11), "value"),
        expected,
    )
