"""Shared helpers for duplicate text detection: finding hot word n-grams and co-locating records by bucket."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.kernels.grams import HotNgrams
from reelmill.workspace import get_max_parallelism

# Minimum occurrences for an n-gram to count as hot. The MAX_HOT_GRAMS most frequent ones are sent to every task,
# so any other n-gram accounts for only a few millionths of all occurrences. The selection never affects results.
HOT_OCCURRENCES = 1000
MAX_HOT_GRAMS = 500_000

# Target number of records per bucket. A task holds one bucket in memory at a time.
BUCKET_RECORDS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def select_hot_grams(ngram_counts: DataFrame) -> HotNgrams:
    """Collect the hot n-grams from a DataFrame with schema ``kernels.grams.NGRAM_COUNT_SCHEMA``."""
    totals = ngram_counts.groupBy("gram").agg(
        F.sum("times").alias("times"), F.min("doc_id").alias("doc_id")
    )
    hot_ngrams = (
        totals.filter(F.col("times") >= HOT_OCCURRENCES)
        .orderBy(F.desc("times"), "gram")
        .limit(MAX_HOT_GRAMS)
    )
    return HotNgrams(*(column.to_numpy() for column in hot_ngrams.toArrow().columns))


def bucket_count(
    spark: SparkSession, records: int, bucket_records: int | None = None
) -> int:
    """Return a bucket count large enough to bound the bucket size and use all available parallelism."""
    return max(
        math.ceil(records / (bucket_records or BUCKET_RECORDS)),
        2 * get_max_parallelism(spark),
    )


def map_bucket_partitions(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Repartition and sort so each ``bucket`` is contiguous, then apply ``func`` to each partition."""
    return (
        rows.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(func, schema)
    )
