"""Tests for k-means on cached point blocks, checked against brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.jobs.clustering import cluster_point_files, cluster_table, select_clusters
from reelmill.learning import blocks
from reelmill.learning.kmeans import lloyd, restarts
from reelmill.learning.kmeans import point_set as point_sets
from reelmill.learning.kmeans.point_set import point_set
from reelmill.operators import clusters
from reelmill.plans import clustering, inputs
from reelmill.sources.journal import Journal
from reelmill.sources.tables import MEASURES, load
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    read_sorted_lines,
    write_tables,
)

POINTS = np.random.default_rng(0).normal(size=(300, 3))


@pytest.fixture
def frame(table):
    return lambda x: table(
        "id INT, x ARRAY<DOUBLE>", enumerate(np.asarray(x, dtype=float).tolist())
    )


@pytest.fixture
def points(frame):
    return lambda x: point_set(frame(x), "id", F.col("x"), len(x[0]))


def _scale_to_unit_variance(x):
    return x / x.std(axis=0, ddof=1)


def test_single_iteration_matches_hand_computed_values(points):
    with points([(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)]) as dataset:
        step = lloyd.evaluate(
            dataset, np.array([(0.0, 0.0), (10.0, 0.0), (100.0, 100.0)])
        )
    assert step.sizes.tolist() == [3, 2, 0] and step.costs.tolist() == [30, 4, 0]
    assert step.updated() == pytest.approx(np.array([(5 / 3, 1), (10, 1), (100, 100)]))
    weighted_centres = np.array(
        [(2.310491, 1.386294), (10.986123, 1.098612), (100, 100)]
    )
    assert step.updated("log_weighted") == pytest.approx(weighted_centres)


@pytest.mark.parametrize("far", [1e9, 1e200])
def test_assignment_is_exact_for_extreme_coordinates(points, frame, far):
    x = np.array([*POINTS[:20, :2], (far, 0.0), (far, 1.0), (far, 1.5), (-far, 0.0)])
    centres = np.array([(far, 0.0), (far, 2.0), (0.0, 0.0)])
    with np.errstate(over="ignore"):
        expected = brute_force.squared_distances(x, centres).argmin(axis=1)
    assert_rows_equal(
        clusters.assign_nearest(frame(x), centres).select("id", "cluster"),
        enumerate(expected.tolist()),
    )
    with points(x) as dataset:
        assert (
            lloyd.evaluate(dataset, centres).sizes.tolist()
            == np.bincount(expected).tolist()
        )


def test_assignment_to_many_centres(frame):
    distances = brute_force.squared_distances(POINTS, POINTS[:60])
    expected = zip(range(300), distances.argmin(axis=1).tolist(), distances.min(axis=1))
    assert_rows_equal(
        clusters.assign_nearest(frame(POINTS), POINTS[:60]).drop("x"), expected
    )


def test_partial_sums_can_be_aggregated_on_executors(points, monkeypatch):
    monkeypatch.setattr(blocks, "DIRECT_SUM_LIMIT", 0)
    monkeypatch.setattr(point_sets, "BLOCK_POINTS", 64)
    with points(POINTS) as dataset:
        assert lloyd.run_lloyd(dataset, POINTS[:4], 3) == pytest.approx(
            brute_force.fit_lloyd_kmeans(POINTS, POINTS[:4], 3)
        )


def test_interrupted_run_resumes_from_checkpoint(spark, points, tmp_path, monkeypatch):
    centres_by_pass = []
    evaluate_all = lloyd.evaluate_all

    def interrupt_on_fifth_pass(dataset, models, **kwargs):
        centres_by_pass.append(models[0])
        if len(centres_by_pass) == 5:
            raise InterruptedError
        return evaluate_all(dataset, models, **kwargs)

    monkeypatch.setattr(lloyd, "evaluate_all", interrupt_on_fifth_pass)
    with points(POINTS) as dataset:
        with pytest.raises(InterruptedError):
            lloyd.run_lloyd(
                dataset,
                POINTS[:5],
                8,
                progress=Journal(spark, str(tmp_path)),
                save_every=3,
            )
        centres = lloyd.run_lloyd(
            dataset, POINTS[:5], 8, progress=Journal(spark, str(tmp_path))
        )
        with pytest.raises(ValueError, match="different run"):
            lloyd.run_lloyd(
                dataset, POINTS[5:10], 8, progress=Journal(spark, str(tmp_path))
            )
    assert centres_by_pass[5] == pytest.approx(
        brute_force.fit_lloyd_kmeans(POINTS, POINTS[:5], 3)
    )
    assert centres == pytest.approx(brute_force.fit_lloyd_kmeans(POINTS, POINTS[:5], 8))


def test_finds_small_distant_cluster_despite_many_duplicates(frame):
    x = np.vstack([np.zeros((3000, 3)), POINTS + 20, POINTS[:2] + 5000])
    assert sorted(restarts.fit_kmeans(frame(x), "id", F.col("x"), 3, k=3).sizes) == [
        2,
        300,
        3000,
    ]


def test_k_is_capped_at_distinct_point_count(frame):
    df = frame([(0.1, 0.7)] * 2000 + [(0.3, 0.7)] * 5 + [(9.0, 9.0)])
    fit = restarts.fit_kmeans(df, "id", F.col("x"), 2, k=5)
    assert sorted(fit.sizes) == [1, 5, 2000] and fit.cost == pytest.approx(0)
    assert [
        row.k
        for row in restarts.sweep_cluster_counts(df, "id", F.col("x"), 2).collect()
    ] == [2, 3]


def test_batched_silhouette_scores_match_brute_force(points):
    x = np.vstack([POINTS, [(50.0, 0.0, 0.0)]])
    models = [x[:2], x[[0, 0, 1, 2, -1]]]
    with points(x) as dataset:
        scores = restarts.compute_silhouette_scores(
            dataset, lloyd.evaluate_all(dataset, models)
        )
    assignments = [
        brute_force.squared_distances(x, centres).argmin(axis=1) for centres in models
    ]
    assert scores == pytest.approx(
        [brute_force.silhouette_scores(x, labels).mean() for labels in assignments]
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_per_class_silhouette_scores_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points_pdf = inputs.points(spark, data_dir).dropna().toPandas()
    x = np.stack(points_pdf.x)
    labels = points_pdf.truth.to_numpy()
    scores = brute_force.silhouette_scores(x, labels)
    expected = [
        (
            c,
            int(mask.sum()),
            brute_force.within_cluster_sum_of_squares(x[mask], labels[mask]),
            scores[mask].mean(),
            scores.mean(),
        )
        for c, mask in ((c, labels == c) for c in set(labels.tolist()))
    ]
    assert_rows_equal(clustering.silhouette_and_cost(spark, data_dir), expected)


def test_degenerate_silhouettes(table):
    df = table("truth INT, x ARRAY<DOUBLE>", [(1, [0.1])] * 3 + [(2, [0.1])] * 7)
    assert_rows_equal(
        clusters.silhouette_and_cost(df, "truth", 1),
        [(1, 3, 0.0, 0.0, 0.0), (2, 7, 0.0, 0.0, 0.0)],
    )
    assert_rows_equal(
        clusters.silhouette_and_cost(df.where("truth = 1"), "truth", 1),
        [(1, 3, 0.0, None, None)],
    )


def test_class_centres_rejects_too_many_classes(table):
    df = table("truth INT, x ARRAY<DOUBLE>", [(i, [0.0]) for i in range(3)])
    assert clusters.class_centres(df, "truth", 1, max_clusters=3)[0] == [0, 1, 2]
    with pytest.raises(ValueError, match="too many"):
        clusters.class_centres(df, "truth", 1, max_clusters=2)


def test_silhouette_with_many_classes(frame):
    labels = np.arange(300) % 40
    scores_df = clusters.silhouette_and_cost(
        frame(POINTS).selectExpr("x", "id % 40 AS truth"), "truth", 3
    )
    assert scores_df.first().overall == pytest.approx(
        brute_force.silhouette_scores(POINTS, labels).mean()
    )


@pytest.mark.parametrize("place", ["first", "last", "repartitioned"])
@pytest.mark.parametrize("far", [1e15, -1e9])
def test_silhouette_is_numerically_stable_with_outliers_in_any_position(
    frame, place, far
):
    outliers = POINTS[:5] + [far, 0, 0]
    x = np.vstack([POINTS, outliers] if place == "last" else [outliers, POINTS])
    models = [np.vstack([outliers[:1], POINTS[:k]]) for k in (1, 5, 25)] + [
        np.vstack([outliers, POINTS[:2]])
    ]
    with point_set(
        frame(x).repartition(7) if place == "repartitioned" else frame(x),
        "id",
        F.col("x"),
        3,
    ) as dataset:
        for centres in models:
            distances = brute_force.squared_distances(x, centres)
            [approx_fit] = lloyd.evaluate_all(dataset, [centres], exact_costs=False)
            assert approx_fit.cost == pytest.approx(distances.min(axis=1).sum())
            expected = brute_force.silhouette_scores(x, distances.argmin(axis=1)).mean()
            assert restarts.compute_silhouette_scores(dataset, [approx_fit])[
                0
            ] == pytest.approx(expected, abs=1e-3)


def test_unscaled_fit_has_near_optimal_cost(spark, medium_tables):
    features_pdf = (
        inputs.unlabelled_measures(spark, medium_tables).toPandas().set_index("c0")
    )
    assignments_pdf = (
        clustering.kmeans_fit(spark, medium_tables)
        .toPandas()
        .set_index("id")
        .loc[features_pdf.index]
    )
    x = features_pdf.to_numpy()
    cost = assignments_pdf.dist2.sum()
    assert cost == pytest.approx(
        brute_force.within_cluster_sum_of_squares(
            x, assignments_pdf.cluster.to_numpy()
        ),
        rel=0.001,
    )
    assert cost <= 1.01 * brute_force.best_kmeans_cost(x, 5)


def test_approx_kmeans_returns_near_optimal_centres_and_exact_costs(
    spark, medium_tables
):
    x = np.stack(inputs.points(spark, medium_tables).toPandas().x)
    centres_pdf = clustering.approx_kmeans(spark, medium_tables).toPandas()
    distances = brute_force.squared_distances(
        x, centres_pdf.pivot(index="cluster", columns="dim").value.to_numpy()
    )
    assignments = distances.argmin(axis=1)
    stats_pdf = centres_pdf.groupby("cluster").first()
    assert stats_pdf.n.tolist() == np.bincount(assignments).tolist()
    assert stats_pdf.cost.tolist() == pytest.approx(
        np.bincount(assignments, distances.min(axis=1))
    )
    assert stats_pdf.cost.sum() <= 1.05 * brute_force.best_kmeans_cost(x, 7)


def test_sweep_is_numerically_stable_with_leading_outliers(frame):
    x = np.vstack(
        [POINTS[:5] + [1e15, 0, 0], POINTS + 30 * np.eye(3).repeat(100, axis=0)]
    )
    result = restarts.sweep_cluster_counts(
        frame(x), "id", F.col("x"), 3, counts=[4]
    ).first()
    labels = np.repeat(range(4), [5, 100, 100, 100])
    assert result.mean_silhouette == pytest.approx(
        brute_force.silhouette_scores(x, labels).mean()
    )


def test_sweep_matches_independent_fits(spark, medium_tables):
    x = (
        inputs.unlabelled_measures(spark, medium_tables)
        .toPandas()[list(MEASURES)]
        .to_numpy()
    )
    curves_pdf = (
        clustering.k_sweep(spark, medium_tables).toPandas().set_index(["features", "k"])
    )
    assert (
        len(x) >= 2000
        and len(curves_pdf) == 50
        and (curves_pdf.min_cost <= curves_pdf.mean_cost).all()
    )
    for scaling, features in {"raw": x, "scaled": _scale_to_unit_variance(x)}.items():
        for k in (2, 5, 12, 26):
            fits = brute_force.run_kmeans_restarts(features, k, restarts=5)
            assert curves_pdf.min_cost[scaling, k] <= 1.1 * min(
                fit.min(axis=1).sum() for fit in fits
            )
            scores = [
                brute_force.silhouette_scores(features, fit.argmin(axis=1))
                for fit in fits
            ]
            assert curves_pdf.mean_silhouette[scaling, k] == pytest.approx(
                np.mean(scores), abs=0.15
            )


def test_agreement_returns_complete_contingency_table(spark, small_tables):
    contingency_pdf = clustering.cluster_agreement(spark, small_tables).toPandas()
    assert (
        len(contingency_pdf) == 25
        and contingency_pdf.n.sum()
        == inputs.unlabelled_measures(spark, small_tables).count()
    )
    assert contingency_pdf.groupby("cluster_raw").share.sum().tolist() == pytest.approx(
        [1] * 5
    )


def test_agreement_compares_raw_with_scaled_features(spark, tmp_path):
    """The first feature dominates raw distances; the other six, independent of it, dominate scaled distances."""
    noise = np.random.default_rng(0).normal(0, 0.01, (500, 7))
    x = np.column_stack(
        [np.arange(500) % 5 * 1e6, (np.eye(5, 6) + np.eye(5, 6, 1)).repeat(100, axis=0)]
    )
    data_dir = write_tables(
        tmp_path,
        cluster_rows=[(str(i), *row) for i, row in enumerate((x + noise).tolist())],
    )
    assert {
        (row.n, row.share)
        for row in clustering.cluster_agreement(spark, data_dir).collect()
    } == {(20, 0.2)}


def test_cluster_selection_finds_k_from_csv_to_csv(spark, tmp_path):
    x = np.random.default_rng(0).normal(size=(240, 7)) + 40 * np.random.default_rng(
        1
    ).normal(size=(4, 7)).repeat(60, 0)
    lines = [f"r{i},{','.join(map(str, row))}" for i, row in enumerate(x)]
    (tmp_path / "in.csv").write_text("\n".join([*lines, "short,1"]))
    report = select_clusters(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    result_pdf = (
        report.letters.toPandas().set_index("id").loc[[f"r{i}" for i in range(240)]]
    )
    assert (
        set(result_pdf.k) == {4}
        and len(set(zip(result_pdf.letter, np.arange(240) // 60))) == 4
    )
    [silhouette] = set(result_pdf.silhouette)
    assert silhouette == pytest.approx(
        brute_force.silhouette_scores(
            _scale_to_unit_variance(x), np.arange(240) // 60
        ).mean()
    )
    assert read_sorted_lines(tmp_path / "out") == sorted(
        f"{row_id},{label}" for row_id, label in result_pdf.letter.items()
    )
    assert (
        report.curves.count() == 25
        and report.curves.orderBy(F.desc("mean_silhouette")).first().k == 4
    )


def test_cluster_selection_requires_two_distinct_points(spark, tmp_path):
    rows = [(str(i), *[1.0] * 7) for i in range(5)]
    assert clustering.cluster_selection_job(
        spark, write_tables(tmp_path / "one", cluster_rows=rows)
    ).isEmpty()
    rows.append(("other", *[2.0] * 7))
    result_df = clustering.cluster_selection_job(
        spark, write_tables(tmp_path / "two", cluster_rows=rows)
    )
    assert_rows_equal(
        result_df.groupBy("letter", "k", "silhouette").count().drop("letter"),
        [(2, 5 / 6, 1), (2, 5 / 6, 5)],
    )


def test_movie_clustering_has_near_optimal_cost(spark, medium_tables):
    movies_pdf = clustering.cluster_movies(spark, medium_tables).toPandas()
    x = _scale_to_unit_variance(
        np.column_stack(
            [np.log(movies_pdf.n + 1), movies_pdf.mean_rating, movies_pdf.like_share]
        )
    )
    assert movies_pdf.n.sum() == inputs.rating_history(spark, medium_tables).count()
    assert brute_force.within_cluster_sum_of_squares(
        x, movies_pdf.letter.to_numpy()
    ) <= 1.02 * brute_force.best_kmeans_cost(x, 5)


def test_clustering_job_from_csv_to_csv(spark, small_tables, tmp_path):
    input_df = load(spark, small_tables, "cluster_rows")
    input_df.write.csv(str(tmp_path / "in"))
    report = cluster_table(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    valid_pdf = (
        inputs.unlabelled_measures(spark, small_tables).toPandas().set_index("c0")
    )
    labels = report.letters.toPandas().set_index("id").letter[valid_pdf.index]
    x = _scale_to_unit_variance(valid_pdf.to_numpy())
    assert read_sorted_lines(tmp_path / "out") == sorted(
        f"{row_id},{label}" for row_id, label in labels.items()
    )
    assert (
        set(labels) == set("abcde")
        and report.incomplete_rows == input_df.count() - len(valid_pdf) > 0
    )
    assert brute_force.within_cluster_sum_of_squares(
        x, labels.to_numpy()
    ) <= 1.01 * brute_force.best_kmeans_cost(x, 5)


def test_point_job_matches_brute_force_from_same_initial_centres(spark, tmp_path):
    labels = (POINTS[:, 0] > 0) * 4
    lines = ["\t".join(map(str, [*x, label])) for x, label in zip(POINTS, labels)]
    # The two malformed lines are synthetic test data.
    (tmp_path / "points.tsv").write_text("\n".join([*lines, "1\t2\t3", "nonsense"]))
    report = cluster_point_files(spark, str(tmp_path), k=3, iterations=4, dimensions=3)
    start_line_ids = {row.cluster: row.start_line_id for row in report.table.collect()}
    centres = brute_force.fit_lloyd_kmeans(
        POINTS, POINTS[[start_line_ids[cluster] - 1 for cluster in range(3)]], 4
    )
    assignments = brute_force.squared_distances(POINTS, centres).argmin(axis=1)
    expected = [
        (
            c,
            label,
            int((labels[assignments == c] == label).sum()),
            start_line_ids[c],
            np.bincount(labels[assignments == c]).argmax(),
        )
        for c in range(3)
        for label in (0, 4)
    ]
    assert_rows_equal(report.table, expected)
    assert [row[2] for row in collect_sorted_rows(report.centres)] == pytest.approx(
        centres.ravel()
    )
    assert report.lines == {"valid": 300, "header": 0, "rejected": 2}
    assert cluster_point_files(spark, str(tmp_path), k=2, dimensions=2).table.isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        clustering.silhouette_and_cost,
        clustering.approx_kmeans,
        clustering.point_clustering_job,
        clustering.kmeans_fit,
        clustering.k_sweep,
        clustering.clustering_job,
        clustering.cluster_selection_job,
        clustering.cluster_movies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert collect_sorted_rows(query(spark, empty_tables)) == []
