"""Typed streaming sources: files arriving in a directory, or a backfill of an existing table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.workspace import new_scratch_path


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the existing and newly arriving Parquet files in ``path`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def backfill(
    spark: SparkSession, path: str, schema: str | StructType, batches: int = 3
) -> DataFrame:
    """Replay all rows of a Parquet table, unchanged, as a stream of about ``batches`` micro-batches.

    A micro-batch reads whole files, so a table with too few files is first split into a scratch copy with enough.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_scratch_path(spark, "backfill")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, max(1, math.ceil(len(df.inputFiles()) / batches))
    )
