"""Schemas and readers for the standard tables (``<data_dir>/<name>.parquet``) and tables with the same layout."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from reelmill.functions.fields import decimal_field

# Feature table columns are named by position: the row id, the features, then the target.
ROW_ID = "c0"
MEASURES = tuple(f"c{i}" for i in range(1, 8))
TARGET = "c8"
CATEGORIES = tuple(f"c{i}" for i in range(1, 23))
CLASS = "c23"
POINT_DIMENSIONS = 10

CLUSTER_SCHEMA = ", ".join(
    [f"{ROW_ID} STRING", *(f"{column} DOUBLE" for column in MEASURES)]
)
MEASURE_SCHEMA = f"{CLUSTER_SCHEMA}, {TARGET} DOUBLE"
CATEGORY_SCHEMA = ", ".join(
    f"{column} STRING" for column in (ROW_ID, *CATEGORIES, CLASS)
)

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "upload_lines": "line_id BIGINT, kind STRING, file_name STRING, line STRING",
    "points": "point_id BIGINT, x ARRAY<DOUBLE>, truth INT",
    "cluster_rows": CLUSTER_SCHEMA,
    "class_train": CATEGORY_SCHEMA,
    "class_predict": CATEGORY_SCHEMA,
    "regress_train": MEASURE_SCHEMA,
    "regress_predict": MEASURE_SCHEMA,
    "classifier_log": "case_id BIGINT, model STRING, score DOUBLE, label INT",
    "regressor_log": "case_id BIGINT, model STRING, estimate DOUBLE, target DOUBLE",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def is_parquet(path: str) -> bool:
    """Return whether the path ends in ``.parquet``. All other paths are treated as text files."""
    return path.rstrip("/").endswith(".parquet")


def missing_columns(spark: SparkSession, path: str, schema: str) -> list[str]:
    """Return the columns of ``schema`` that are missing from a Parquet table."""
    actual_cols = {column.lower() for column in spark.read.parquet(path).columns}
    return [
        column
        for column in StructType.fromDDL(schema).names
        if column not in actual_cols
    ]


def read_parquet(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet with an explicit schema. Only ``optional`` columns may be missing, and are then read as nulls."""
    if missing := [
        column
        for column in missing_columns(spark, path, schema)
        if column not in optional
    ]:
        raise ValueError(
            f"{path} is not the kind of table expected here: it lacks {', '.join(missing)}"
        )
    return spark.read.schema(schema).parquet(path)


def read_feature_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet or headerless CSV with an explicit schema. The target column is optional.

    Numeric CSV fields are parsed with the same strict rules as in ingestion, and invalid values become null.
    """
    if is_parquet(path):
        return read_parquet(
            spark,
            path,
            schema,
            optional=[CLASS if schema == CATEGORY_SCHEMA else TARGET],
        )
    parsed_schema = StructType.fromDDL(schema)
    raw_df = spark.read.csv(
        path,
        ", ".join(f"{column} STRING" for column in parsed_schema.names),
        escape='"',
    )
    numeric_cols = (
        field.name for field in parsed_schema if field.dataType == DoubleType()
    )
    return raw_df.withColumns(
        {column: decimal_field(F.col(column)) for column in numeric_cols}
    )
