"""Corpus table loading and helpers shared by the text operators."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.sources.tables import table_path

# Word delimiters, for use in a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Maximum bytes per Arrow batch sent to Python, and maximum documents per Parquet reader batch.
BATCH_BYTES = 1 << 20
BATCH_DOCUMENTS = 256


def limit_batch_sizes(spark: SparkSession) -> None:
    """Cap the session's Arrow and Parquet batch sizes to suit whole documents. Existing lower limits are kept.

    Spark's defaults suit narrow rows. With documents they produce batches of tens of megabytes. Each task holds
    several off-heap copies, in the JVM and in Python, and neither process releases all of that memory.
    """
    limits = {
        "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
        "spark.sql.parquet.columnarReaderBatchSize": BATCH_DOCUMENTS,
    }
    for conf_key, limit in limits.items():
        number, unit = re.fullmatch(
            r"(\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
        ).groups()
        spark.conf.set(conf_key, min(limit, int(number) * 1024 ** "bkmgtp".index(unit)))


def release_worker_memory(spark: SparkSession) -> None:
    """Release unused memory held by the Python workers, which are reused across tasks.

    Best effort: every core is likely to run a cleanup task, but a worker that gets none keeps its memory.
    """

    def release_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        # NumPy uses the same allocator as this pool.
        pa.system_memory_pool().release_unused()
        return batches

    num_tasks = 2 * spark.sparkContext.defaultParallelism
    spark.range(0, num_tasks, numPartitions=num_tasks).mapInArrow(
        release_memory, "id BIGINT"
    ).collect()


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and any ``extra_columns``, to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns
    )


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all input columns, which ``select("row.*")`` unpacks."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
