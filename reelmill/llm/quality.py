"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds do not generalize across languages and sources. Instead, each group gets its own robust estimate of
location and covariance (see ``robust``), which resists bias from the outliers being detected. The text is scanned once.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import select_text_columns
from reelmill.llm.kernels.statistics import COUNT_COLUMNS, compute_text_counts
from reelmill.llm.kernels.text import chunks, to_utf8_bytes
from reelmill.llm.robust import MinimumCovarianceDeterminant, chi_square_quantile
from reelmill.workspace import materialize, broadcast_if_small

# Maps each feature expression (transformed to be roughly normal) to its minimum standard deviation, or noise floor.
# Repetition ratios are smoothed towards zero, since one duplicate line is weak evidence in a short document.
FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.12,
    "sqrt(n_repeat_words / (n_words + 100))": 0.1,
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the following counts for each row (all zero for empty text).

    - ``n_words``: words.
    - ``word_chars``: code points within words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: lines containing at least one word.
    - ``n_dup_lines``: lines counted in ``n_lines`` that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            metadata = chunk.drop_columns("text")
            yield pa.record_batch(
                [*metadata.columns, *compute_text_counts(to_utf8_bytes(chunk["text"]))],
                [*metadata.column_names, *COUNT_COLUMNS],
            )

    schema = ", ".join(
        [
            "doc_id BIGINT, lang STRING, source STRING",
            *(f"{name} BIGINT" for name in COUNT_COLUMNS),
        ]
    )
    return select_text_columns(
        docs, F.col("lang").cast("string"), F.col("source").cast("string")
    ).mapInArrow(compute_counts, schema)


def assess_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    quantile: float = 0.9999,
    min_group_size: int = 30,
) -> DataFrame:
    """Return :func:`text_statistics` plus ``base_failed``, the squared Mahalanobis ``distance`` and ``kept``.

    A document fails the base check if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of them are repeated. All other rows, including duplicates, are used to fit the estimates, and are kept
    unless their distance exceeds the given chi-square ``quantile``. A null language or source is a regular value.

    Sources with fewer than ``min_group_size`` documents in a language are pooled within that language. Pools that are
    still too small are merged across languages. If that group is also too small, its documents are kept with a null
    distance.
    """
    failure_condition = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    stats_df = materialize(
        text_statistics(docs).withColumn("base_failed", F.expr(failure_condition)),
        "text-statistics",
    )
    features_df = _assign_groups(stats_df.filter("NOT base_failed"), min_group_size)
    features_df = materialize(
        features_df.withColumn("x", F.array(*map(F.expr, FEATURES))), "text-features"
    )

    estimator = MinimumCovarianceDeterminant(list(FEATURES.values()))
    distances_df = estimator.distances(
        features_df,
        estimator.fit(features_df.filter("group IS NOT NULL").select("group", "x")),
    )
    scored_df = distances_df.select(*stats_df.columns, "distance").unionByName(
        stats_df.filter("base_failed"), True
    )
    is_inlier = F.zeroifnull("distance") <= chi_square_quantile(quantile, len(FEATURES))
    return scored_df.withColumn("kept", ~F.col("base_failed") & is_inlier)


def _assign_groups(df: DataFrame, min_group_size: int) -> DataFrame:
    """Add a ``group`` key for the most specific group with at least ``min_group_size`` rows, or null if none exists."""
    group_key = F.xxhash64(F.to_json(F.struct("lang", "source")))
    group_sizes = df.groupBy(
        group_key.alias("own"), F.xxhash64("lang").alias("language")
    ).count()
    pool_sizes = (
        group_sizes.filter(F.col("count") < min_group_size)
        .groupBy("language")
        .agg(F.sum("count").alias("pooled"))
    )
    fallback_size = (
        pool_sizes.filter(F.col("pooled") < min_group_size)
        .agg(F.sum("pooled"))
        .first()[0]
        or 0
    )
    group = F.when(F.col("count") >= min_group_size, F.col("own")).when(
        F.col("pooled") >= min_group_size, F.col("language")
    )
    group = group.when(F.lit(fallback_size >= min_group_size), 0)
    group_lookup = group_sizes.join(pool_sizes, "language", "left").select(
        "own", group.alias("group")
    )
    return (
        df.withColumn("own", group_key)
        .join(broadcast_if_small(materialize(group_lookup, "quality-groups")), "own")
        .drop("own")
    )
