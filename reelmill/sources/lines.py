"""Read text deliveries as DataFrames of raw lines: ``line_id``, ``file_name`` and ``line``.

A delivery is either a directory of text files or a Parquet archive of their lines. Both are read into the
same schema, so files, archives and streams share one set of parsers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.ordering import number_rows
from reelmill.sources.tables import SCHEMAS, is_parquet, read_parquet


def read_lines(
    spark: SparkSession, path: str, kind: str = "ratings", in_order: bool = False
) -> DataFrame:
    """Read a delivery. Ratings have a dedicated archive; other file types share one, filtered by ``kind``.

    By default, text file lines get unique ids without a shuffle. With ``in_order`` they are numbered from 1
    by file name and position, which requires a sort; use it when the result depends on the ids.
    """
    if is_parquet(path):
        archive = read_parquet(
            spark,
            path,
            SCHEMAS["rating_lines" if kind == "ratings" else "upload_lines"],
        )
        return (
            archive
            if kind == "ratings"
            else archive.filter(F.col("kind") == kind).drop("kind")
        )
    lines = spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
    if in_order:
        lines = lines.withColumnRenamed("line_id", "scan_id")
        lines = number_rows(lines, ["file_name", "split_start", "scan_id"], "line_id")
    return lines.select("line_id", "file_name", "line")


def stream_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files as they arrive in the directory ``path``."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(
        path
    )
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line")
