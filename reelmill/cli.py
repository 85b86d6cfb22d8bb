"""Run a job. Exits with status 0 on success and 1 on failure."""

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill import plans
from reelmill.functions.draws import DEFAULT_SEED
from reelmill.jobs import (
    classification,
    clustering,
    delivery,
    ingest,
    merge,
    ratings,
    refresh,
    regression,
)
from reelmill.jobs.staged_recommendation import run_stages
from reelmill.learning.kmeans.lloyd import ITERATIONS
from reelmill.operators import digits
from reelmill.operators.cleaning import filter_complete_points
from reelmill.operators.co_likes import LIKE_THRESHOLD
from reelmill.operators.outliers import SIGMAS
from reelmill.session import build_session
from reelmill.sources import formats
from reelmill.sources.lines import read_lines, stream_lines
from reelmill.sources.store import TableStore
from reelmill.sources.tables import (
    CATEGORY_SCHEMA,
    MEASURE_SCHEMA,
    POINT_DIMENSIONS,
    SCHEMAS,
    read_feature_table,
    read_parquet,
)
from reelmill.streaming import monitoring, online_kmeans, scoring
from reelmill.streaming import ratings as rating_streams
from reelmill.streaming.feeds import read_parquet_stream
from reelmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, await_all
from reelmill.workspace import scratch_scope

log = logging.getLogger("reelmill")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected job, and print or write the full report if it returns one."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    job = arguments.pop("job")
    report_path = arguments.pop("report", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = spark or build_session()
        with scratch_scope(spark):
            result = job(spark, **arguments)
            if isinstance(result, DataFrame):
                _write_report(result, report_path)
    except Exception:
        log.exception("%s failed", command)
        return 1
    log.info("%s succeeded", command)
    return 0


def _write_report(report_df: DataFrame, output_path: str | None) -> None:
    if output_path:
        report_df.write.parquet(output_path)
        return
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report_df.columns)
    writer.writerows(report_df.toLocalIterator())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *path_args: str, **defaults: float
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=_get_job_summary(job), description=_get_job_summary(job)
        )
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(path_arg)
        for option, default in defaults.items():
            command.add_argument(
                f"--{option}",
                type=type(default),
                default=default,
                help=f"default {default}",
            )
        if job.__annotations__["return"] is DataFrame:
            command.add_argument(
                "--output",
                dest="report",
                help="a new Parquet folder; otherwise all rows are printed",
            )
        return command

    add_command("average-ratings", ratings.average_ratings, "ratings", "output_prefix")
    add_command(
        "recommend",
        ratings.recommend_movies,
        "ratings",
        "output_prefix",
        threshold=LIKE_THRESHOLD,
    )
    add_command("recommend-in-stages", _recommend_in_stages, "ratings", "store")
    add_command("best-movies", _best_movies, "ratings", "catalogue", k=10)
    add_command("audit", _audit, "ratings")
    add_command("ingest", _ingest, "delivery", "store").add_argument(
        "--kind", choices=ingest.PARSERS, required=True
    )
    add_command("seed-ratings", _seed_ratings, "history", "store")
    add_command("seed-scores", _seed_scores, "history", "store")
    add_command("seed-catalogue", _seed_catalogue, "catalogue", "store")
    add_command(
        "deliver-ratings", delivery.deliver_ratings, "history", "delivery", "store"
    )
    add_command("merge-ratings", _merge_ratings, "delivery", "store")
    add_command("merge-catalogue", _merge_catalogue, "delivery", "store")
    add_command("refresh-scores", _refresh_scores, "delivery", "store")
    add_command("refresh-partners", _refresh_partners, "delivery", "store")
    add_command("pair-counts", _pair_counts, "store")
    point_options = {
        "k": 7,
        "iterations": ITERATIONS,
        "seed": DEFAULT_SEED,
        "dimensions": POINT_DIMENSIONS,
    }
    add_command("cluster-points", _cluster_points, "location", **point_options)
    add_command(
        "cluster",
        clustering.cluster_table,
        "location",
        "output",
        k=5,
        seed=DEFAULT_SEED,
    )
    add_command(
        "select-clusters", _select_clusters, "location", "letters", seed=DEFAULT_SEED
    )
    add_command(
        "classify",
        classification.classify_table,
        "labelled",
        "unlabelled",
        "output",
        seed=DEFAULT_SEED,
    )
    add_command(
        "regress",
        regression.regress_table,
        "labelled",
        "unlabelled",
        "output",
        seed=DEFAULT_SEED,
    )
    add_command(
        "compare-regressors", _compare_regressors, "labelled", seed=DEFAULT_SEED
    )
    add_command("remove-outliers", _remove_outliers, "labelled", "store", sigmas=SIGMAS)
    add_command("cube-digits", _cube_digits, n=3000)

    queries = plans.catalogue()
    query = add_command("query", _run_query)
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_get_job_summary(func)}" for name, func in queries.items()
    )

    stream_commands = [
        add_command("stream-ingest", _stream_ingest, "inbox", "root"),
        add_command("stream-scores", _stream_scores, "inbox", "root"),
        add_command("stream-charts", _stream_charts, "inbox", "root", k=10),
        add_command("stream-partners", _stream_partners, "inbox", "root"),
        add_command("stream-classes", _stream_classes, "labelled", "inbox", "root"),
        add_command("stream-values", _stream_values, "labelled", "inbox", "root"),
        add_command("stream-quality", _stream_quality, "inbox", "root"),
        add_command(
            "stream-centres",
            _stream_centres,
            "inbox",
            "root",
            k=7,
            dimensions=POINT_DIMENSIONS,
        ),
    ]
    for command in stream_commands:
        command.add_argument(
            "--every",
            dest="trigger",
            metavar="INTERVAL",
            type=lambda interval: {"processingTime": interval},
            default=AVAILABLE_NOW_TRIGGER,
            help="keep running at an interval such as '1 minute', instead of ending once caught up",
        )
    return parser


def _get_job_summary(job: Callable) -> str:
    return job.__doc__.splitlines()[0].replace("``", "")


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory containing the standard tables."""
    return plans.catalogue()[name](spark, data_dir)


def _recommend_in_stages(spark: SparkSession, ratings: str, store: str) -> DataFrame:
    """Find each movie's most co-liked partner in three checkpointed stages; rerun to resume if interrupted."""
    return run_stages(TableStore(spark, store), ratings)


def _best_movies(spark: SparkSession, **arguments) -> DataFrame:
    """Print the top movies by mean, damped and popularity score."""
    return ratings.best_movies(spark, **arguments).rows


def _audit(spark: SparkSession, ratings: str) -> DataFrame:
    """Print the valid, header and invalid line counts for each ratings file."""
    return formats.audit(formats.parse_ratings(read_lines(spark, ratings))).orderBy(
        "file_name", "status"
    )


def _ingest(spark: SparkSession, delivery: str, store: str, kind: str) -> None:
    """Load text files into a typed table, quarantining invalid lines."""
    ingest.ingest(TableStore(spark, store), kind, read_lines(spark, delivery, kind))


def _require_unseeded_store(spark: SparkSession, store: str, table: str) -> TableStore:
    table_store = TableStore(spark, store)
    if table in table_store:
        raise ValueError(
            f"{store} has a table {table} already, which seeding would replace"
        )
    return table_store


def _seed_ratings(spark: SparkSession, history: str, store: str) -> None:
    """Start the stored ratings, which merge-ratings updates, from a rating history."""
    merge.init_ratings_table(
        _require_unseeded_store(spark, store, merge.CURRENT_RATINGS),
        formats.read_ratings(spark, history),
    )


def _seed_scores(spark: SparkSession, history: str, store: str) -> None:
    """Start the stored movie totals, which refresh-scores updates, from a rating history."""
    refresh.init_totals_table(
        _require_unseeded_store(spark, store, "totals"),
        formats.read_ratings(spark, history),
    )


def _seed_catalogue(spark: SparkSession, catalogue: str, store: str) -> None:
    """Start the stored catalogue, which merge-catalogue updates, from a typed table."""
    merge.init_catalogue_table(
        _require_unseeded_store(spark, store, "movies"),
        read_parquet(spark, catalogue, SCHEMAS["movies"]),
    )


def _merge_ratings(spark: SparkSession, delivery: str, store: str) -> None:
    """Upsert ratings files into the stored ratings, keeping each user's latest rating of a movie."""
    merge.merge_ratings(TableStore(spark, store), formats.read_ratings(spark, delivery))


def _merge_catalogue(spark: SparkSession, delivery: str, store: str) -> None:
    """Upsert catalogue files into the stored catalogue."""
    parsed_df = formats.parse_movies(
        read_lines(spark, delivery, "movies", in_order=True)
    )
    merge.merge_catalogue(TableStore(spark, store), formats.valid_rows(parsed_df))


def _refresh_scores(spark: SparkSession, delivery: str, store: str) -> None:
    """Incrementally update the stored movie totals from unprocessed ratings files."""
    refresh.add_rating_files(TableStore(spark, store), read_lines(spark, delivery))


def _refresh_partners(spark: SparkSession, delivery: str, store: str) -> None:
    """Update the stored baskets, pair counts and best partners with the likes from ratings files."""
    table_store = TableStore(spark, store)
    with table_store.commit():
        refresh.merge_partners(table_store, formats.read_ratings(spark, delivery))


def _pair_counts(spark: SparkSession, store: str) -> DataFrame:
    """Print the number of common likers of every pair that refresh-partners or stream-partners has stored."""
    return refresh.read_pair_counts(TableStore(spark, store))


def _select_clusters(
    spark: SparkSession, location: str, letters: str, seed: int
) -> DataFrame:
    """Select the cluster count by silhouette score, write id,letter lines, and print the metrics for each k."""
    return clustering.select_clusters(spark, location, letters, seed).curves


def _cluster_points(spark: SparkSession, **arguments) -> DataFrame:
    """Run k-means on tab-separated points and print the contingency table of clusters and true classes."""
    return clustering.cluster_point_files(spark, **arguments).table.orderBy(
        "cluster", "truth"
    )


def _compare_regressors(spark: SparkSession, **arguments) -> DataFrame:
    """Tune linear, tree and boosted regressors and print their ranking, including blended ensembles."""
    return regression.compare_regressors(spark, **arguments).ranking


def _remove_outliers(
    spark: SparkSession, labelled: str, store: str, sigmas: float
) -> None:
    """Split labelled numeric rows into a training table and an outlier table."""
    labelled_df = read_feature_table(spark, labelled, MEASURE_SCHEMA)
    regression.quarantine_outliers(TableStore(spark, store), labelled_df, sigmas)


def _cube_digits(spark: SparkSession, n: int) -> DataFrame:
    """Print the exact sum and the digit counts of the first n cubes."""
    return digits.digit_profile(digits.generate_powers(spark, n), "value")


def _stream_ingest(
    spark: SparkSession, inbox: str, root: str, trigger: Trigger
) -> None:
    """Stream ratings CSV files into a typed table, dropping duplicate records."""
    await_all(rating_streams.ingest_ratings(stream_lines(spark, inbox), root, trigger))


def _stream_scores(spark: SparkSession, inbox: str, **options) -> None:
    """Update each movie's scores from a stream of ratings."""
    rating_streams.maintain_scores(
        _read_input_stream(spark, inbox, "ratings"), **options
    ).awaitTermination()


def _stream_charts(spark: SparkSession, inbox: str, **options) -> None:
    """Update the monthly movie popularity rankings from a stream of ratings."""
    rating_streams.maintain_monthly_charts(
        _read_input_stream(spark, inbox, "ratings"), **options
    ).awaitTermination()


def _stream_partners(spark: SparkSession, inbox: str, **options) -> None:
    """Update each movie's most co-liked partner from a stream of ratings."""
    rating_streams.maintain_partners(
        _read_input_stream(spark, inbox, "ratings"), **options
    ).awaitTermination()


def _stream_classes(spark: SparkSession, labelled: str, inbox: str, **options) -> None:
    """Classify a stream of categorical rows with a stored decision tree."""
    examples_df = classification.filter_valid_examples(
        read_feature_table(spark, labelled, CATEGORY_SCHEMA)
    )
    scoring.score_classes(
        examples_df, _read_input_stream(spark, inbox, "class_predict"), **options
    ).awaitTermination()


def _stream_values(spark: SparkSession, labelled: str, inbox: str, **options) -> None:
    """Score a stream of numeric rows with a stored linear model."""
    examples_df = regression.usable_examples(
        read_feature_table(spark, labelled, MEASURE_SCHEMA)
    )
    scoring.score_values(
        examples_df, _read_input_stream(spark, inbox, "regress_predict"), **options
    ).awaitTermination()


def _stream_quality(spark: SparkSession, inbox: str, **options) -> None:
    """Update each classifier's confusion matrix and F-score from a stream of prediction logs."""
    monitoring.monitor_classifiers(
        _read_input_stream(spark, inbox, "classifier_log"), **options
    ).awaitTermination()


def _stream_centres(
    spark: SparkSession, inbox: str, dimensions: int, **options
) -> None:
    """Run online k-means on a stream of points."""
    points_df = filter_complete_points(
        _read_input_stream(spark, inbox, "points"), dimensions
    )
    online_kmeans.learn_centres(
        points_df, "point_id", dimensions, **options
    ).awaitTermination()


def _read_input_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, inbox, SCHEMAS[table])
