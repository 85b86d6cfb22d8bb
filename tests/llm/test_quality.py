"""Test text statistics, outlier-robust per-group estimates and quality filtering."""

import numpy as np
import pytest

from reelmill.llm import quality
from reelmill.llm.robust import MinimumCovarianceDeterminant, chi_square_quantile
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, generate_text
from tests.support import assert_rows_equal


def test_counts_match_brute_force(documents):
    texts = [
        "a b c a b c d",
        "a a a a",
        "a b c",
        "x\ny\nx\n \n \nx\r\nx",
        "#1 *$%&|<> é|",
    ]
    texts += [generate_text(1, 30_000, vocabulary=40)]
    rows = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, *texts]),
        (None, "no id"),
        (7, "a b c"),
        (7, "a b c"),
    ]
    stats_df = quality.text_statistics(documents(rows)).drop("lang", "source")
    assert_rows_equal(
        stats_df, [(doc_id, *brute_force.text_counts(text)) for doc_id, text in rows]
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(0.975, 1),
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.999, 5),
    ]
    assert quantiles == pytest.approx([5.024, 1.386, 20.515], abs=1e-3)


def test_estimates_are_robust_to_20_percent_outliers(table, as_if_large):
    rng = np.random.default_rng(0)
    true_params = {1: ([0, 0], [[1, 0.9], [0.9, 1]]), 2: ([50, -3], [[4, -1], [-1, 1]])}
    rows = []
    for group, (mean, covariance) in true_params.items():
        outliers = rng.normal(
            np.add(mean, [2, -2] if group == 1 else [9, 5]), 0.2, (800, 2)
        )
        rows += [
            (group, x)
            for x in np.vstack(
                [rng.multivariate_normal(mean, covariance, 3200), outliers]
            ).tolist()
        ]
    estimates = (
        MinimumCovarianceDeterminant([1e-3, 1e-3])
        .fit(table("group BIGINT, x ARRAY<DOUBLE>", rows))
        .collect()
    )
    assert len(estimates) == 2
    for estimate in estimates:
        cholesky_factor = np.zeros((2, 2))
        cholesky_factor[np.tril_indices(2)] = estimate.factor
        assert estimate.centre == pytest.approx(true_params[estimate.group][0], abs=0.1)
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            np.array(true_params[estimate.group][1]), rel=0.1
        )


def test_outliers_are_detected_per_source(documents):
    def generate_table_row(seed):
        return generate_text(seed, 60 + seed % 90).replace(" ", " | ")

    prose_rows = [(doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(100)]
    prose_rows.append(
        (
            100,
            "\n".join(
                [generate_text(0, 13), generate_text(1, 60), generate_text(0, 13)]
            ),
        )
    )
    table_rows = [(doc_id, generate_table_row(doc_id)) for doc_id in range(1000, 1100)]
    outlier_rows = [
        (200, generate_table_row(0)),
        (201, generate_text(1, 300).replace(" ", "", 220)),
        (1200, generate_text(2, 100)),
    ]
    docs = documents(
        prose_rows + table_rows + outlier_rows,
        source=lambda doc_id: "tables" if doc_id >= 1000 else None,
    )
    assert_rows_equal(
        quality.assess_quality(docs).filter("NOT kept").select("doc_id", "base_failed"),
        [(doc_id, False) for doc_id, _ in outlier_rows],
    )


def test_small_sources_are_pooled_and_identical_texts_are_not_outliers(documents):
    rows = [(doc_id, generate_text(0, 100)) for doc_id in range(40)]
    rows += [
        (40, generate_text(0, 100).replace(" ", "$$ ")),
        (99, "$ a b " + generate_text(1, 60)),
    ]
    docs = documents(
        rows, lang=lambda doc_id: None if doc_id < 99 else "rare", source=str
    )
    quality_df = quality.assess_quality(docs).selectExpr(
        "doc_id", "kept", "distance IS NULL"
    )
    assert_rows_equal(
        quality_df, [(doc_id, doc_id != 40, doc_id == 99) for doc_id, _ in rows]
    )


def test_base_rules_at_boundary_values(documents):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    rows = [
        (1, generate_text(0, 49)),
        (2, generate_text(0, 50)),
        (3, half_repeated),
        (4, half_repeated.replace(generate_text(2, 2), "one")),
        (None, None),
    ]
    quality_df = quality.assess_quality(documents(rows + rows[:2])).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        quality_df,
        [
            (doc_id, doc_id not in (2, 3), doc_id in (2, 3))
            for doc_id, _ in rows + rows[:2]
        ],
    )


def test_empty_table(documents):
    assert quality.assess_quality(documents([])).count() == 0
