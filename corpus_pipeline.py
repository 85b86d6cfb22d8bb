"""Build packed training sequences from raw documents: filter toxic content, deduplicate, redact PII and pack.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's output. All but the last preserve the document schema and recompute
``n_chars`` if the text changes. See each stage's operator for how it handles null or empty text, missing ids,
duplicate rows and empty tables. Every stage reduces the session's batch sizes to suit document-sized rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm import jaccard, queries, substrings
from reelmill.llm.corpus import limit_batch_sizes, load, release_worker_memory
from reelmill.session import build_session
from reelmill.workspace import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop the documents it flags."""
    _prepare_python_stage(spark)
    return queries.fit_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    _prepare_python_stage(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words. Documents that become empty are retained."""
    _prepare_python_stage(spark)
    return _recompute_n_chars(substrings.drop_repeats(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with entity type placeholders. Runs as pure SQL on the executors."""
    limit_batch_sizes(spark)
    return _recompute_n_chars(queries.fit_pii_detector(spark).redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, including their ids, into 1,024-token sequences."""
    _prepare_python_stage(spark)
    return queries.training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _prepare_python_stage(spark: SparkSession) -> None:
    """Limit batch sizes and free worker memory so off-heap usage doesn't accumulate across stages sharing executors."""
    limit_batch_sizes(spark)
    release_worker_memory(spark)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    with scratch_scope(session := build_session()):
        run(session, arguments.data_dir).write.parquet(arguments.output)
