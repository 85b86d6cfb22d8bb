"""Tests that streaming jobs produce the same results as batch jobs after a restart."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmill.learning.kmeans.lloyd import init_centres_by_id
from reelmill.learning.trees.classifier import TreeClassifier
from reelmill.operators.cleaning import filter_complete_points
from reelmill.operators.rankings import with_titles
from reelmill.plans import (
    clustering_sql,
    evaluation_sql,
    inputs,
    recommendations_sql,
    streams,
    streams_sql,
)
from reelmill.sources.journal import Journal
from reelmill.sources.lines import stream_lines
from reelmill.sources.store import TableStore
from reelmill.sources.tables import CATEGORIES, MEASURES, SCHEMAS, load, table_path
from reelmill.streaming import monitoring, online_kmeans, ratings, scoring
from reelmill.streaming.feeds import read_parquet_stream, backfill
from reelmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, append_to_table
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, collect_sorted_rows


def remove_last_checkpoint_commit(root: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(root).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def run_with_restart(spark, small_tables, tmp_path):
    """Return a function that streams a shuffled table to a job in two halves, simulating a crash in between."""

    def run(table_name, start_query):
        input_dir = tmp_path / "inbox"
        root = str(tmp_path / "job")
        rows = pq.read_table(table_path(small_tables, table_name))
        input_dir.mkdir()
        for batch_id, indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(rows)), 2)
        ):
            remove_last_checkpoint_commit(root)
            pq.write_table(rows.take(indices), input_dir / f"{batch_id}.parquet")
            start_query(
                read_parquet_stream(spark, str(input_dir), SCHEMAS[table_name], 1), root
            ).awaitTermination()
        return root

    return run


@pytest.mark.parametrize("files", [1, 8])
def test_backfill_delivers_every_row_in_several_batches(
    spark, small_tables, tmp_path, files
):
    df = load(spark, small_tables, "movies")
    input_dir = str(tmp_path / "stored")
    df.repartition(files).write.parquet(input_dir)
    query = append_to_table(
        backfill(spark, input_dir, df.schema, batches=3),
        str(tmp_path),
        "copy",
        AVAILABLE_NOW_TRIGGER,
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "copy"))
    ) == collect_sorted_rows(df)


def test_scores_match_batch_after_restart(spark, small_tables, run_with_restart):
    scores_df = TableStore(
        spark, run_with_restart("ratings", ratings.maintain_scores)
    ).read("scores")
    assert_matches_sql(scores_df, small_tables, streams_sql.SCORES_WITH_LAST_RATING)


def test_monthly_rankings_match_batch_after_restart(
    spark, small_tables, run_with_restart
):
    rankings_df = TableStore(
        spark, run_with_restart("ratings", ratings.maintain_monthly_charts)
    ).read("charts")
    joined_df = with_titles(rankings_df, load(spark, small_tables, "movies"))
    joined_df = joined_df.select("month", "rank", "movie_id", "title", "n", "score")
    assert_matches_sql(joined_df, small_tables, streams_sql.MONTHLY_TOP_MOVIES)


def test_partners_recover_from_failure_before_commit(
    spark, small_tables, run_with_restart, monkeypatch
):
    def fail_append(journal, record):
        raise InterruptedError

    def fail_once_then_restart(stream_df, root):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Journal, "append", fail_append)
            ratings.maintain_partners(stream_df, root).awaitTermination()
        return ratings.maintain_partners(stream_df, root)

    partners_df = TableStore(
        spark, run_with_restart("ratings", fail_once_then_restart)
    ).read("partners")
    assert_matches_sql(partners_df, small_tables, recommendations_sql.HISTORY_PARTNERS)


def test_classifier_metrics_match_batch_after_restart(
    spark, small_tables, run_with_restart
):
    store = TableStore(
        spark, run_with_restart("classifier_log", monitoring.monitor_classifiers)
    )
    assert_matches_sql(
        store.read("quality"), small_tables, evaluation_sql.CLASSIFIER_METRICS
    )


def test_cluster_drift_matches_batch_after_restart(
    spark, small_tables, run_with_restart
):
    centroids = init_centres_by_id(
        inputs.points(spark, small_tables), "point_id", 7, 10
    )
    root = run_with_restart(
        "points",
        lambda df, job_root: monitoring.monitor_clusters(
            filter_complete_points(df, 10), centroids, job_root
        ),
    )
    assert_matches_sql(
        TableStore(spark, root).read("drift"),
        small_tables,
        clustering_sql.CLUSTER_DRIFT,
    )


def test_text_files_are_ingested_exactly_once_across_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    for name, text in {
        "a.csv": "userId,movieId\n1,2,3,x\nbad\n",
        "b.csv": "1, 2, 3.0,\n1,2,4,\nbad\n",
    }.items():
        remove_last_checkpoint_commit(root)
        (input_dir / name).write_text(text)
        for query in ratings.ingest_ratings(stream_lines(spark, str(input_dir)), root):
            query.awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{root}/ratings"), [(1, 2, 3.0, None), (1, 2, 4.0, None)]
    )
    quarantined_df = spark.read.parquet(f"{root}/quarantine").selectExpr(
        "right(file_name, 5)", "line"
    )
    assert_rows_equal(quarantined_df, [("a.csv", "bad"), ("b.csv", "bad")])


def test_class_scoring_reuses_initial_model_after_restart(
    spark, small_tables, run_with_restart
):
    train_df = inputs.categorical_examples(spark, small_tables)
    train_dfs = iter([train_df, train_df.withColumn("label", 1 - train_df.label)])
    root = run_with_restart(
        "class_predict",
        lambda df, root: scoring.score_classes(next(train_dfs), df, root),
    )
    expected_df = TreeClassifier.fit(train_df, CATEGORIES).transform(
        load(spark, small_tables, "class_predict")
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/predictions"),
        collect_sorted_rows(expected_df.select("c0", "probability", "prediction")),
    )


def test_backfilled_class_scores_match_batch_predictions(spark, small_tables):
    tree = TreeClassifier.fit(
        inputs.categorical_examples(spark, small_tables), CATEGORIES
    )
    expected_df = tree.transform(load(spark, small_tables, "class_predict")).select(
        "c0", "probability", "prediction"
    )
    assert_rows_equal(
        streams.stream_class_scoring(spark, small_tables),
        collect_sorted_rows(expected_df),
    )


def test_backfilled_online_kmeans_cost_is_near_optimal(spark, medium_tables):
    result_pdf = streams.stream_online_kmeans(spark, medium_tables).toPandas()
    x = np.stack(inputs.points(spark, medium_tables).toPandas().x)
    centroids = result_pdf.pivot(index="cluster", columns="dim")
    assert centroids.value.shape == (7, 10) and centroids.n[1].sum() == len(x)
    cost = (
        brute_force.squared_distances(x, centroids.value.to_numpy()).min(axis=1).sum()
    )
    assert cost <= 1.1 * brute_force.best_kmeans_cost(x, 7)


def test_late_rating_rewrites_only_its_month_partition(spark, table, tmp_path):
    input_dir = str(tmp_path / "inbox")
    root = tmp_path / "job"
    seen_partitions = set()
    for months in (range(1, 13), [5]):
        batch = [(1, 1, 4.0, datetime(2020, month, 9)) for month in months]
        table(SCHEMAS["ratings"], batch).write.parquet(input_dir, "append")
        ratings.maintain_monthly_charts(
            read_parquet_stream(spark, input_dir, SCHEMAS["ratings"]), str(root)
        ).awaitTermination()
        new_partitions = set(root.glob("monthly_scores/*/_month=*")) - seen_partitions
        assert len(new_partitions) == 1 if months == [5] else len(new_partitions) > 2
        seen_partitions |= new_partitions
    assert_rows_equal(
        TableStore(spark, str(root)).read("charts").where("n > 1").select("month", "n"),
        [("2020-05", 2)],
    )


def test_monthly_totals_use_no_state_store_and_are_summed_on_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelmill.sources.store.MAX_PARTS", 2)
    input_dir = str(tmp_path / "inbox")
    root = str(tmp_path / "job")
    rated_at = datetime(2020, 5, 9)
    for movie, rating in ((1, 5.0), (2, 4.5), (1, 0.5)):
        table(SCHEMAS["ratings"], [(1, movie, rating, rated_at)]).coalesce(
            1
        ).write.parquet(input_dir, "append")
    query = ratings.maintain_monthly_charts(
        read_parquet_stream(spark, input_dir, SCHEMAS["ratings"], 1), root, k=1
    )
    query.awaitTermination()
    store = TableStore(spark, root)
    assert not query.lastProgress.stateOperators
    assert_rows_equal(
        store.read("monthly_scores"), [("2020-05", 1, 2, 5.5), ("2020-05", 2, 1, 4.5)]
    )
    assert_rows_equal(
        store.read("charts").select("month", "rank", "movie_id"), [("2020-05", 1, 2)]
    )


def test_regression_scoring_reuses_initial_model_after_restart(
    spark, small_tables, run_with_restart
):
    train_df = inputs.numeric_examples(spark, small_tables)
    train_dfs = iter([train_df, train_df.withColumn("label", -train_df.label)])
    root = run_with_restart(
        "regress_predict",
        lambda df, root: scoring.score_values(next(train_dfs), df, root),
    )
    train_pdf = train_df.toPandas()
    x = train_pdf[list(MEASURES)]
    coefficients = np.linalg.lstsq(x.assign(intercept=1), train_pdf.label)[0]
    expected = []
    for row_id, row in (
        load(spark, small_tables, "regress_predict")
        .toPandas()
        .set_index("c0")[x.columns]
        .iterrows()
    ):
        status = "outlier" if ((row - x.mean()).abs() > 5 * x.std()).any() else "ok"
        is_finite = np.isfinite(row).all()
        expected.append(
            (row_id, status, np.append(row, 1) @ coefficients)
            if is_finite
            else (row_id, "incomplete", None)
        )
    assert_rows_equal(spark.read.parquet(f"{root}/predictions"), expected)


def test_regression_predictions_are_null_without_unique_solution(spark, odd_tables):
    scored_df = streams.stream_regression_scoring(spark, odd_tables)
    expected_statuses = [
        ("null", "incomplete"),
        ("infinite", "incomplete"),
        ("nan", "outlier"),
    ]
    assert_rows_equal(
        scored_df.where("status <> 'ok'").drop("prediction"), expected_statuses
    )
    assert_rows_equal(scored_df.groupBy("prediction").count(), [(None, 14)])


def test_online_kmeans_processes_each_point_exactly_once(
    spark, small_tables, run_with_restart
):
    def start_training(stream_df, root):
        return online_kmeans.learn_centres(
            filter_complete_points(stream_df, 10), "point_id", 10, root
        )

    result_pdf = online_kmeans.current_centres(
        TableStore(spark, run_with_restart("points", start_training)), 10
    ).toPandas()
    x = np.stack(inputs.points(spark, small_tables).toPandas().x)
    centroids = result_pdf.pivot(index="cluster", columns="dim").value.to_numpy()
    sizes = result_pdf.groupby("cluster").n.first()
    assert sizes.sum() == len(x) and sizes @ centroids == pytest.approx(x.sum(axis=0))
    assert brute_force.squared_distances(x, centroids).min(
        axis=1
    ).sum() <= 1.05 * brute_force.best_kmeans_cost(x, 7)


def test_late_arriving_cluster_gets_its_own_centroid(spark, table, tmp_path):
    input_dir = str(tmp_path / "inbox")
    root = str(tmp_path / "job")
    noise = np.random.default_rng(0).normal(size=100)
    for offset in (0, 50, 60):
        table("id INT, x ARRAY<DOUBLE>", enumerate(zip(noise + offset))).coalesce(
            1
        ).write.parquet(input_dir, "append")
    stream_df = read_parquet_stream(spark, input_dir, "id INT, x ARRAY<DOUBLE>", 1)
    online_kmeans.learn_centres(stream_df, "id", 1, root, k=3).awaitTermination()
    centroids_df = online_kmeans.current_centres(TableStore(spark, root), 1).select(
        "value", "n"
    )
    assert_rows_equal(
        centroids_df, [(noise.mean() + offset, 100) for offset in (0, 50, 60)]
    )
