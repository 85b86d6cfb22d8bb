"""Tests that input files are read and outputs are written without data loss."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from reelmill.jobs.ingest import ingest
from reelmill.sources import formats
from reelmill.sources.lines import read_lines
from reelmill.sources.outputs import read_keyed, write_keyed, write_predictions
from reelmill.sources.store import TableStore
from reelmill.sources.tables import CLUSTER_SCHEMA, load, read_feature_table
from tests import odd_rows
from tests.support import assert_rows_equal, collect_sorted_rows, read_sorted_lines


def test_text_lines_are_numbered_by_file_and_position(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {i}" for i in range(300)]
    (tmp_path / "a.csv").write_text("\r\n".join(lines[:20]))
    (tmp_path / "b.csv").write_text("\n".join(lines[20:290]) + "\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[290:]).encode()))
    assert_rows_equal(
        read_lines(spark, str(tmp_path), in_order=True).drop("file_name"),
        enumerate(lines, start=1),
    )


def test_each_rating_line_gets_first_matching_status(table):
    # The malformed lines are synthetic test data.
    expected = {
        " 1 , 2 , 3.5 , later": "valid",
        "  ": "blank",
        "userId,movieId": "header",
        "1,2,3": "field_count",
        "x,y,z,1,2": "field_count",
        "u1,m2,r,0": "bad_user",
        "1,m2,r,0": "bad_movie",
        "1,2,-3,0": "bad_rating",
    }
    parsed_df = formats.parse_ratings(table("line STRING", zip(expected)))
    assert_rows_equal(parsed_df.select("line", "status"), expected.items())


def test_epoch_seconds_are_read_as_utc(table):
    parsed_df = formats.parse_ratings(
        table("line STRING", [("1,2,3,1710037800",), ("1,2,3,9999999999",)])
    )
    assert_rows_equal(
        parsed_df.select("rated_at"),
        [(datetime(2024, 3, 10, 2, 30),), (datetime(2286, 11, 20, 17, 46, 39),)],
    )


def test_quoted_titles_keep_commas_and_quotes(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,"A, The (1995)",x\n2,"Say ""Hi"", ok",y\n3,,z\n'
    )
    expected = [(1, "A, The (1995)", "x"), (2, 'Say "Hi", ok', "y"), (3, None, "z")]
    assert_rows_equal(formats.read_catalogue(spark, str(tmp_path)), expected)


def test_feature_csv_parses_invalid_numbers_as_null(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "a,1,2,3,4,5,6,7\nb,1,n/a,3,,5\nc,1.5d,2f,0x1p3,NaN,1e999, 6 ,-.7e1\n"
    )
    expected = [
        ("a", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0),
        ("b", 1.0, None, 3.0, None, 5.0, None, None),
    ]
    expected.append(("c", None, None, None, None, None, 6.0, -7.0))
    assert_rows_equal(
        read_feature_table(spark, str(tmp_path), CLUSTER_SCHEMA), expected
    )


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, odd_tables, tmp_path):
    lines_df = load(spark, odd_tables, "rating_lines")
    store = TableStore(spark, str(tmp_path))
    counts = ingest(store, "ratings", lines_df)
    valid_rows = collect_sorted_rows(store.read("ratings"))
    quarantined = store.read("ratings_quarantine").collect()
    assert counts == {
        "valid": len(valid_rows),
        "header": 2,
        "rejected": len(quarantined),
    }
    assert sum(counts.values()) == len(odd_rows.RATING_LINES)
    assert all(
        row[:3] == odd_rows.TABLES["rating_lines"][row.line_id] for row in quarantined
    )
    assert ingest(TableStore(spark, str(tmp_path)), "ratings", lines_df) == counts
    assert (
        collect_sorted_rows(TableStore(spark, str(tmp_path)).read("ratings"))
        == valid_rows
    )


@pytest.mark.parametrize(
    ("keys", "values", "rows", "lines"),
    [
        (
            "a BIGINT",
            "b DOUBLE",
            [(1, 1 / 3), (-2, 1e-9)],
            ["-2\t1.0E-9", "1\t0.3333333333333333"],
        ),
        (
            "a BIGINT",
            "b ARRAY<BIGINT>",
            [(1, [5, 9, 10]), (2, [7])],
            ["1\t5,9,10", "2\t7"],
        ),
        ("a BIGINT, b BIGINT", "c BIGINT", [(1, 2**62, 3)], [f"1,{2**62}\t3"]),
    ],
)
def test_keyed_text_round_trips_exactly(
    spark, table, tmp_path, keys, values, rows, lines
):
    df = table(f"{keys}, {values}", rows)
    output_dir = tmp_path / "out"
    write_keyed(df, str(output_dir), df.columns[:-1], df.columns[-1:])
    assert read_sorted_lines(output_dir) == lines
    assert_rows_equal(
        read_keyed(spark, str(output_dir), keys, values), rows, tolerance=0
    )


def test_predictions_round_trip_exactly(table, tmp_path):
    ids = ["plain", " padded ", "", 'a,"b"', "two\nlines", "back\\slash", "#hash", "霧"]
    rows = [*((row_id, 1 / 7) for row_id in ids), ("missing", None)]
    written_df = write_predictions(
        table("c0 STRING, p DOUBLE", rows), str(tmp_path / "out"), "c0", "p"
    )
    assert_rows_equal(written_df, rows, tolerance=0)
    assert {"plain,0.14285714285714285", "missing,"} <= set(
        read_sorted_lines(tmp_path / "out")
    )


def test_existing_output_is_not_overwritten(table, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(AnalysisException):
        write_predictions(
            table("id STRING, p DOUBLE", [("a", 1.0)]), str(tmp_path), "id", "p"
        )
    assert (tmp_path / "precious").read_text() == "keep me"


def test_special_character_ids_round_trip_at_start_of_file(table, tmp_path, configure):
    # These IDs are synthetic test data.
    rows = [
        (row_id, 0.5)
        for row_id in ["\ufeff1", "\0", "a\r\nb", "\r", "#2", " ", "\u2028", '"', '\\"']
    ] + [("", None)]
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    assert_rows_equal(
        write_predictions(
            table("c0 STRING, p DOUBLE", rows), str(tmp_path / "out"), "c0", "p"
        ),
        rows,
    )
