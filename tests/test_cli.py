"""The CLI runs jobs and reports success or failure through its exit code."""

import shutil

import pytest

from reelmill.cli import main
from reelmill.jobs.ratings import read_output
from reelmill.jobs.refresh import get_current_scores
from reelmill.plans import rankings
from reelmill.sources.store import TableStore
from reelmill.sources.tables import SCHEMAS, load, table_path
from tests.support import assert_rows_equal, collect_sorted_rows, read_sorted_lines


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "ratings.csv").write_text("1,10,4,0\n1,20,5,0\n")
    return str(tmp_path / "ratings.csv")


def test_success_and_failure_exit_codes(spark, delivery, tmp_path):
    assert main(["average-ratings", delivery, str(tmp_path / "out")], spark) == 0
    assert (
        main(
            ["average-ratings", str(tmp_path / "absent"), str(tmp_path / "other")],
            spark,
        )
        == 1
    )
    assert read_sorted_lines(tmp_path / "out.avg") == ["10\t4.0", "20\t5.0"]


def test_report_tables_are_printed(spark, capsys):
    assert main(["cube-digits", "--n", "3000"], spark) == 0
    assert "20236502250000" in capsys.readouterr().out


def test_printed_and_written_reports_are_not_truncated(
    spark, small_tables, tmp_path, capsys
):
    command = [
        "best-movies",
        table_path(small_tables, "ratings"),
        table_path(small_tables, "movies"),
        "--k",
        "60",
    ]
    assert (
        main(command, spark)
        == main([*command, "--output", str(tmp_path / "out")], spark)
        == 0
    )
    header, *lines = capsys.readouterr().out.splitlines()
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        header.split("\t") == output_df.columns
        and len(lines) == output_df.count() > 150
    )


def test_accepts_typed_ratings_and_rejects_mismatched_schemas(
    spark, small_tables, tmp_path
):
    assert (
        main(
            [
                "average-ratings",
                table_path(small_tables, "ratings"),
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    expected_df = rankings.movie_scores(spark, small_tables).select(
        "movie_id", "mean_rating"
    )
    assert_rows_equal(
        read_output(spark, str(tmp_path / "out"), "avg"),
        collect_sorted_rows(expected_df),
    )
    for job in ("average-ratings", "cluster"):
        assert (
            main(
                [job, table_path(small_tables, "movies"), str(tmp_path / "wrong")],
                spark,
            )
            == 1
        )
    assert main(["audit", table_path(small_tables, "ratings")], spark) == 1
    assert not list(tmp_path.glob("wrong*"))


def test_seed_ingest_and_merge_jobs_share_one_store(spark, table, delivery, tmp_path):
    history_path = str(tmp_path / "history.parquet")
    store_dir = str(tmp_path / "store")
    table(
        SCHEMAS["ratings"],
        [(1, 10, 1.0, None), (2, 10, 2.0, None), (None, 10, 5.0, None)],
    ).write.parquet(history_path)
    assert main(["ingest", delivery, store_dir, "--kind", "ratings"], spark) == 0
    for job in ("seed-ratings", "seed-scores"):
        assert [main([job, history_path, store_dir], spark) for _ in range(2)] == [0, 1]
    assert (
        main(["merge-ratings", delivery, store_dir], spark)
        == main(["refresh-scores", delivery, store_dir], spark)
        == 0
    )
    store = TableStore(spark, store_dir)
    assert store.read("ratings").count() == 2
    assert_rows_equal(
        store.read("current_ratings").drop("rated_at", "source"),
        [(1, 10, 4.0), (1, 20, 5.0), (2, 10, 2.0)],
    )
    assert_rows_equal(
        get_current_scores(store).select("movie_id", "n_before", "n"),
        [(10, 2, 3), (20, 0, 1)],
    )


def test_incremental_jobs_start_from_an_empty_store(spark, delivery, tmp_path):
    store_dir = str(tmp_path / "store")
    (tmp_path / "movies.csv").write_text("10,First,x\n10,Second,y\n")
    assert (
        main(["merge-catalogue", str(tmp_path / "movies.csv"), store_dir], spark) == 0
    )
    for job in ("merge-ratings", "refresh-scores", "refresh-partners"):
        assert main([job, delivery, store_dir], spark) == 0
    store = TableStore(spark, store_dir)
    assert_rows_equal(store.read("movies"), [(10, "Second", "y", "inserted")])
    assert_rows_equal(
        store.read("current_ratings").select("movie_id", "rating"),
        [(10, 4.0), (20, 5.0)],
    )
    assert_rows_equal(
        get_current_scores(store).select("movie_id", "damped"), [(10, 2.0), (20, 2.5)]
    )
    assert_rows_equal(store.read("partners"), [(10, 20, 1), (20, 10, 1)])


def test_ingested_ratings_feed_downstream_streaming_jobs(spark, delivery, tmp_path):
    input_dir = tmp_path / "inbox"
    ingested_dir = tmp_path / "typed"
    input_dir.mkdir()
    shutil.copy(delivery, input_dir)
    assert main(["stream-ingest", str(input_dir), str(ingested_dir)], spark) == 0
    for job in ("scores", "charts", "partners"):
        assert (
            main(
                [f"stream-{job}", str(ingested_dir / "ratings"), str(tmp_path / job)],
                spark,
            )
            == 0
        )
        assert_rows_equal(
            TableStore(spark, str(tmp_path / job)).read(job).select("movie_id"),
            [(10,), (20,)],
        )


@pytest.mark.parametrize(
    ("job", "tables"), [("stream-classes", "class"), ("stream-values", "regress")]
)
def test_scoring_streams_score_every_input_row(
    spark, small_tables, tmp_path, job, tables
):
    input_df = load(spark, small_tables, f"{tables}_predict")
    input_dir = str(tmp_path / "in")
    job_dir = str(tmp_path / "job")
    input_df.write.parquet(input_dir)
    assert (
        main(
            [job, table_path(small_tables, f"{tables}_train"), input_dir, job_dir],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{job_dir}/predictions").count() == input_df.count()


@pytest.mark.parametrize(
    ("job", "table"),
    [("stream-quality", "classifier_log"), ("stream-centres", "points")],
)
def test_monitoring_streams_commit_batch_id(spark, small_tables, tmp_path, job, table):
    load(spark, small_tables, table).write.parquet(str(tmp_path / "in"))
    assert main([job, str(tmp_path / "in"), str(tmp_path / "job")], spark) == 0
    assert TableStore(spark, str(tmp_path / "job")).notes["batch_id"] == 0


def test_outliers_are_quarantined(spark, odd_tables, tmp_path):
    assert (
        main(
            ["remove-outliers", table_path(odd_tables, "regress_train"), str(tmp_path)],
            spark,
        )
        == 0
    )
    assert TableStore(spark, str(tmp_path)).read("outliers").count() == 1


def test_query_command_lists_queries_and_writes_output(
    spark, small_tables, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["query", "--help"], spark)
    assert "sample_fraction: A repeatable 80% sample" in capsys.readouterr().out
    assert (
        main(
            ["query", "sigma_bounds", small_tables, "--output", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7
