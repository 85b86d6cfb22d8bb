"""Parsers that convert DataFrames of raw text lines into typed rows.

Each parser retains every line and adds typed columns and a ``status``: ``valid``, ``header``, or a
rejection reason. The typed columns are only meaningful for valid lines. Spark's CSV reader is unsuitable
here because it silently repairs or drops the malformed lines that need to be reported.
"""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from reelmill.functions import fields
from reelmill.functions.fields import (
    CLASS_LABEL_PATTERN,
    DECIMAL_PATTERN,
    IDENTIFIER_PATTERN,
    RATING_PATTERN,
    matches,
    padded,
)
from reelmill.functions.numeric import all_elements_finite, all_finite
from reelmill.sources.lines import read_lines
from reelmill.sources.tables import SCHEMAS, is_parquet, missing_columns, read_parquet

VALID = "valid"
HEADER = "header"

# The first field of a header line in ratings files and in catalogue files.
HEADER_NAMES = ("userId", "movieId")

_RATING_LINE = f"{padded(IDENTIFIER_PATTERN)},{padded(IDENTIFIER_PATTERN)},{padded(RATING_PATTERN)},[^,]*+"
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_POINT_LINE = f"(?:{padded(DECIMAL_PATTERN)}\t)++{padded(CLASS_LABEL_PATTERN)}"
_CSV_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_MOVIE_LINE = (
    rf'^({IDENTIFIER_PATTERN}|"{IDENTIFIER_PATTERN}"),({_CSV_FIELD}),({_CSV_FIELD})\z'
)

_FIELD_READERS = {
    StringType(): fields.text_field,
    DoubleType(): fields.decimal_field,
    IntegerType(): fields.label_field,
}


def is_header(line: Column) -> Column:
    """Detect a header by its content, since concatenated files can also have headers mid-file."""
    return F.trim(F.substring_index(line, ",", 1)).isin(*HEADER_NAMES)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating,time`` lines. An unparseable timestamp becomes null without rejecting the line."""
    line = F.col("line")
    user_id, movie_id, rating, timestamp = (
        F.get("parts", position) for position in range(4)
    )
    status = (
        F.when(matches(line, _RATING_LINE), VALID)
        .when(fields.is_blank(line), "blank")
        .when(is_header(line), HEADER)
        .when(F.size("parts") != 4, "field_count")
        .when(~matches(user_id, padded(IDENTIFIER_PATTERN)), "bad_user")
        .when(~matches(movie_id, padded(IDENTIFIER_PATTERN)), "bad_movie")
        .otherwise("bad_rating")
    )
    return lines.withColumn("parts", F.split(line, ",", 5)).select(
        *lines.columns,
        status.alias("status"),
        user_id.try_cast("bigint").alias("user_id"),
        movie_id.try_cast("bigint").alias("movie_id"),
        rating.try_cast("double").alias("rating"),
        fields.parse_epoch_seconds(timestamp).alias("rated_at"),
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse ``id,title,genres`` lines. Quoted fields may contain commas and escaped (doubled) quotes."""
    line = F.col("line")
    status = (
        F.when(line.rlike(_MOVIE_LINE), VALID)
        .when(is_header(line), HEADER)
        .otherwise("malformed")
    )
    capture_groups = enumerate(["movie_id", "title", "genres"], start=1)
    split_lines = lines.withColumns(
        {column: F.regexp_extract(line, _MOVIE_LINE, i) for i, column in capture_groups}
    )
    return split_lines.select(
        *lines.columns,
        status.alias("status"),
        fields.unquote_csv_field(F.col("movie_id"))
        .try_cast("bigint")
        .alias("movie_id"),
        fields.unquote_csv_field(F.col("title")).alias("title"),
        fields.unquote_csv_field(F.col("genres")).alias("genres"),
    )


def parse_points(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Parse tab-separated coordinates ``x`` and a trailing label ``truth``, requiring ``width`` dimensions if set."""
    line = F.col("line")
    points = lines.withColumn("parts", F.split(line, "\t")).select(
        *lines.columns,
        F.expr("try_cast(slice(parts, 1, size(parts) - 1) AS ARRAY<DOUBLE>) AS x"),
        F.expr("try_cast(element_at(parts, -1) AS INT) AS truth"),
    )
    status = F.when(
        ~(matches(line, _POINT_LINE) & all_elements_finite(F.col("x"))), "malformed"
    )
    if width is not None:
        status = status.when(F.size("x") != width, "field_count")
    return points.withColumn("status", status.otherwise(VALID))


def parse_declared(lines: DataFrame, schema: str) -> DataFrame:
    """Parse comma-separated fields by position into the STRING, DOUBLE and INT columns of ``schema``.

    A missing, empty or unparseable field becomes null without affecting other columns, and extra fields
    are ignored, so every non-blank line is valid.
    """
    columns = StructType.fromDDL(schema).fields
    typed_columns = [
        _FIELD_READERS[column.dataType](F.get("parts", position)).alias(column.name)
        for position, column in enumerate(columns)
    ]
    status = F.when(fields.is_blank(F.col("line")), "blank").otherwise(VALID)
    split_lines = lines.withColumn("parts", F.split("line", ",", len(columns) + 1))
    return split_lines.select(*lines.columns, status.alias("status"), *typed_columns)


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows parsed from valid lines, with their ``line_id``."""
    return parsed.filter(F.col("status") == VALID).drop("file_name", "line", "status")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that are neither valid nor headers, with their source, raw text and ``status``."""
    output_columns = [
        column
        for column in ("line_id", "file_name", "line", "status")
        if column in parsed.columns
    ]
    return parsed.filter(~F.col("status").isin(VALID, HEADER)).select(*output_columns)


class LineCounter:
    """Counts parsed lines during the first action on ``lines``, avoiding an extra scan of the input."""

    def __init__(self, parsed: DataFrame):
        status = F.col("status")
        self._parsed = parsed
        self._observation = Observation()
        self._counts = [
            F.count_if(status == VALID).alias("valid"),
            F.count_if(status == HEADER).alias("header"),
            F.count_if(~status.isin(VALID, HEADER)).alias("rejected"),
        ]
        self.lines = parsed.observe(self._observation, *self._counts)

    def result(self) -> dict[str, int]:
        """Return the ``valid``, ``header`` and ``rejected`` line counts. Call only after an action on ``lines``."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark discards metrics observed upstream of an empty shuffle, so recompute them.
            return self._parsed.agg(*self._counts).first().asDict()


def audit(parsed: DataFrame) -> DataFrame:
    """Return the line count and first ``line_id`` per file and status."""
    return parsed.groupBy("file_name", "status").agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def scan_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings with a ``status`` from CSV files, a Parquet archive of raw lines, or a typed Parquet table.

    A typed row is valid if both ids are non-null and the rating is finite. Other Parquet schemas are rejected.
    """
    if is_parquet(path) and not missing_columns(spark, path, SCHEMAS["ratings"]):
        is_complete = F.expr(
            "user_id IS NOT NULL AND movie_id IS NOT NULL"
        ) & all_finite(["rating"])
        ratings = spark.read.schema(SCHEMAS["ratings"]).parquet(path)
        return ratings.withColumn(
            "status", F.when(is_complete, VALID).otherwise("incomplete")
        )
    return parse_ratings(read_lines(spark, path).select("line"))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Return only the valid ratings from :func:`scan_ratings`."""
    return valid_rows(scan_ratings(spark, path))


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the movie catalogue from a typed Parquet table or CSV files."""
    if is_parquet(path):
        return read_parquet(spark, path, SCHEMAS["movies"])
    return valid_rows(parse_movies(read_lines(spark, path))).drop("line_id")
