"""Test the batch size limits that bound the off-heap memory of pipeline tasks."""

import pyarrow as pa
import pytest

import corpus_pipeline
from reelmill.llm import corpus

BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DOCUMENTS = "spark.sql.parquet.columnarReaderBatchSize"


def test_stage_limits_arrow_batches_to_one_megabyte(spark, configure, monkeypatch):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    configure({BYTES: "64m", DOCUMENTS: "4096"})
    monkeypatch.setattr(
        corpus_pipeline.jaccard,
        "drop_near_duplicates",
        lambda docs: docs.mapInArrow(measure_batches, "rows LONG, size LONG"),
    )
    docs = spark.range(0, 1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    row_count, max_batch_bytes = (
        corpus_pipeline.drop_near_duplicates(spark, docs, "")
        .selectExpr("sum(rows)", "max(size)")
        .first()
    )
    assert row_count == 1000 and max_batch_bytes < 1_100_000


def test_stricter_batch_limits_are_preserved(spark, configure):
    configure({BYTES: "64k", DOCUMENTS: "10"})
    corpus.limit_batch_sizes(spark)
    assert (spark.conf.get(BYTES), spark.conf.get(DOCUMENTS)) == ("65536", "10")
